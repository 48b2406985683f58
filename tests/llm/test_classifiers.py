"""Tests for the language and toxicity models: numerics, held-out accuracy and edge cases."""

import math
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from lexmast.llm import language, queries, toxicity
from lexmast.llm.crf import forward_backward
from lexmast.llm.rows import in_fold
from tests.llm import corpus


def _assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        weights = np.exp(
            scores[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, bounds), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.fixture(scope="module")
def language_model(spark, larger_sample_dir):
    return language.fit(
        queries.read(spark, larger_sample_dir, "documents").filter(~in_fold(4, 2))
    )


def test_language_accuracy_on_held_out_documents(spark, larger_sample_dir):
    true_langs = dict(
        corpus.read_table_rows(larger_sample_dir, "documents", "doc_id", "lang")
    )
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    assert len(rows) == len(true_langs)
    assert all(
        row.held_out == (_assign_fold(row.doc_id, 4) == 2) and 0 < row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_labels_words_in_code_switched_text(spark, larger_sample_dir, language_model):
    rows = corpus.read_table_rows(
        larger_sample_dir, "documents", "doc_id", "text", "lang"
    )
    segments = [
        [(word.lower(), lang) for word in text.split()[40:48] if word.isalpha()]
        for doc_id, text, lang in rows
        if _assign_fold(doc_id, 4) == 2
    ]
    words, true_langs = zip(*[pair for segment in segments for pair in segment])
    documents = corpus.make_dataframe(spark, [(1, " ".join(words))])
    (predictions,) = documents.select(language_model.label_words("text")).first()
    assert tuple(pred.word for pred in predictions) == words
    assert (
        np.mean([pred.lang == lang for pred, lang in zip(predictions, true_langs)])
        > 0.95
    )
    assert language_model.field.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    documents = corpus.make_dataframe(
        spark, [*corpus.make_edge_case_rows(), (70, "😀 — ½"), (71, "中")], 20
    )
    rows = documents.select("text", language_model.identify("text")).collect()
    assert len(rows) == documents.count()
    for text, prediction in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert has_letter == (prediction.lang != "und") == (0 < prediction.score <= 1)
    filtered_df = language.filter_by_language(documents, language_model, min_score=0)
    assert filtered_df.dtypes == documents.dtypes
    assert filtered_df.count() == sum(
        prediction.lang != "und" for _, prediction in rows
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "no label"), (2, None, "aa")], "und"),
        ([(*row, "aa") for row in corpus.make_edge_case_rows()], "aa"),
    ],
)
def test_language_fit_handles_edge_case_rows(spark, rows, expected):
    model = language.fit(corpus.make_dataframe(spark, rows))
    (prediction,) = (
        corpus.make_dataframe(spark, [(1, "words")])
        .select(model.identify("text"))
        .first()
    )
    assert prediction.lang == expected


@pytest.mark.parametrize("value", [1.0, 2.5])
def test_learner_matches_ftrl_proximal_update_rule(value):
    learner = toxicity.Learner(alpha=0.5, beta=1, l1=0.7, l2=0.3, epochs=6)
    example = toxicity.Example(np.array([0, 2]), np.full(2, value))
    z = n = weight = 0.0
    for _ in range(learner.epochs):
        gradient = (1 / (1 + math.exp(-2 * weight * value)) - 1) * value
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n += gradient**2
        weight = (
            0
            if abs(z) <= 0.7
            else -(z - math.copysign(0.7, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.3)
        )
    np.testing.assert_allclose(
        learner.fit([example], [1], 3), [weight, 0, weight], rtol=1e-5
    )


def test_toxicity_accuracy_on_held_out_documents(spark, larger_sample_dir):
    true_labels = dict(
        corpus.read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic")
    )
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert all(
        r.held_out == (_assign_fold(r.doc_id, 3) == 1)
        and r.predicted == (r.score >= 0.7)
        for r in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() >= 0.7 and (clean_scores >= 0.7).mean() < 0.02


def test_sharded_training_learns_sparse_word_order_model(spark):
    # The phrases are synthetic. Only a skip-gram feature separates the two classes.
    def make_text(n):
        word_pair = ("blorp", "snarg") if n % 2 else ("snarg", "blorp")
        return f"{corpus.generate_text(n, 20)} {word_pair[0]} w{n} {word_pair[1]} {corpus.generate_text(-n, 20)}"

    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(600)], "doc_id long, toxic int"
    )
    documents = corpus.make_dataframe(spark, [(n, make_text(n)) for n in range(700)])
    model = toxicity.fit(documents, labels, shard_bytes=100_000)
    assert len(model.features) < 200
    scores = (
        documents.filter("doc_id >= 600")
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert all((score >= 0.7) == bool(n % 2) for n, score in scores)
    padded_df = corpus.make_dataframe(spark, [(1, "filler " * 100_000 + make_text(1))])
    assert padded_df.select(model.score("text")).first()[0] >= 0.7


def test_distinguishes_repeated_abuse_from_single_mention(spark):
    # The insult is synthetic. It appears in both classes, so only its frequency separates them.
    def make_text(n):
        words = corpus.generate_text(n, 60).split()
        for position in range(5, 55, 8 if n % 2 else 50):
            words[position] = "blorp"
        return " ".join(words)

    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(600)], "doc_id long, toxic int"
    )
    documents = corpus.make_dataframe(spark, [(n, make_text(n)) for n in range(700)])
    score_col = toxicity.fit(documents, labels).score("text")
    scores = documents.filter("doc_id >= 600").select("doc_id", score_col).collect()
    assert np.mean([(score >= 0.7) == bool(n % 2) for n, score in scores]) >= 0.9


def test_toxicity_handles_edge_case_rows(spark):
    documents = corpus.make_dataframe(spark, corpus.make_edge_case_rows(), 20)
    label_rows = [(n, 0) for n in range(11)] + [(5, 1), (3, None), (None, 1), (999, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    scores = dict(
        documents.select(
            "doc_id", toxicity.fit(documents, labels).score("text")
        ).collect()
    )
    assert scores[None] == scores[0] == scores[1] < 0.5 and all(
        0 <= s <= 1 for s in scores.values()
    )
    untrained_model = toxicity.fit(corpus.make_dataframe(spark, []), labels)
    assert {
        row[0] for row in documents.select(untrained_model.score("text")).collect()
    } == {0.5}
