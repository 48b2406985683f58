"""Tests for phrase search and decontamination against a brute-force sliding-window reference."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from lexmast.llm import decontamination, queries
from lexmast.llm.phrase_index import PhraseIndex
from tests.llm import corpus


def _tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _expected_report(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = _tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 20 * len(
            hit_positions
        ) >= len(words) > 0


def _make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


def test_handles_edge_case_documents_and_items(spark, tmp_path):
    item_words = corpus.generate_text(1, 40).split()
    items = [
        ("long", " ".join(item_words)),
        ("overlap", " ".join(item_words[20:]) + " more"),
        ("short", "TEXT twice"),
    ]
    items += [
        ("null", None),
        ("signs", "?!"),
        ("same", "la " * 14),
        (None, "first"),
        items[0],
    ]
    rows = corpus.make_edge_case_rows() + [
        (20, " ".join(item_words[:7])),
        (21, " ".join(item_words[7:19])),
        (22, "la " * 5_000),
    ]
    rows += [
        (
            30 + n,
            f"{corpus.generate_text(n + 5, 246 + n)} {'--'.join(item_words[:13]).upper()}",
        )
        for n in range(3)
    ]
    rows += [(40, " ".join(item_words * 2) + " more")]
    documents = corpus.make_dataframe(spark, rows, 1).sortWithinPartitions("doc_id")
    index = PhraseIndex.build(documents, f"{tmp_path}/index", segment_bytes=5_000)

    expected = list(_expected_report(rows, items))
    actual = decontamination.build_contamination_report(
        index, _make_items_df(spark, items)
    ).collect()
    assert Counter(repr(tuple(row)) for row in actual) == Counter(map(repr, expected))
    assert [row[-1] for row in expected[-4:-1]] == [True, True, False]

    clean_df = decontamination.drop_contaminated(
        documents, _make_items_df(spark, items)
    )
    assert clean_df.dtypes == documents.dtypes
    clean_ids = [
        doc_id
        for doc_id, *_, is_contaminated in expected
        if doc_id is not None and not is_contaminated
    ]
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(clean_ids)
    assert decontamination.build_contamination_report(
        index, _make_items_df(spark, [])
    ).filter("n_hit = 0").count() == len(rows)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_across_multiple_batches(spark, tmp_path, slop):
    rows = [(n, corpus.generate_text(n, 60, 6)) for n in range(30)]
    items = [(str(n), corpus.generate_text(100 + n, 1 + n % 5, 6)) for n in range(12)]

    def has_subsequence(words, phrase):
        remaining = iter(words)
        return all(word in remaining for word in phrase)

    expected = {
        (doc_id, item_id, position)
        for doc_id, words in ((i, _tokenize(text)) for i, text in rows)
        for item_id, phrase in ((i, _tokenize(text)) for i, text in items)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if has_subsequence(words[start:end], phrase)
        and not (
            has_subsequence(words[start + 1 : end], phrase)
            or has_subsequence(words[start : end - 1], phrase)
        )
        for position in range(start, end)
    }
    index = PhraseIndex.build(
        corpus.make_dataframe(spark, rows), f"{tmp_path}/index", segment_bytes=1_000
    )
    matches = index.search(
        _make_items_df(spark, items), slop=slop, batch_bytes=500
    ).collect()
    actual = [
        (row.doc_id, row.item_id, n)
        for row in matches
        for n in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, tmp_path, rows):
    index = PhraseIndex.build(corpus.make_dataframe(spark, rows), f"{tmp_path}/index")
    items = [("a", "some words")]
    report_df = decontamination.build_contamination_report(
        index, _make_items_df(spark, items)
    )
    assert report_df.collect() == list(_expected_report(rows, items))


def test_contamination_matches_reference_on_sample_data(spark, larger_sample_dir):
    rows = corpus.read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    items = [
        (str(i), t)
        for i, t in corpus.read_table_rows(
            larger_sample_dir, "benchmark", "item_id", "text"
        )
    ]
    expected = [
        (
            *fields,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, matched_ids, is_contaminated in _expected_report(rows, items)
    ]
    assert any(row[-1] for row in expected)
    report_df = queries.benchmark_contamination(spark, larger_sample_dir)
    assert sorted(report_df.collect()) == sorted(expected)
