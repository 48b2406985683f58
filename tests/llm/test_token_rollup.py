"""Test that incremental token totals match a full recomputation over the current documents."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lexmast.llm.token_rollup import TokenRollup
from lexmast.llm.tokens import DEFAULT_VOCABULARY, Tokenizer
from lexmast.sources.stored import Journal
from tests.comparing import assert_rows_equal
from tests.llm import corpus
from tests.traffic import rows_moved


def _expected_rollup(rows, tokenizer, vocabulary_name=DEFAULT_VOCABULARY):
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in rows:
        totals[source, lang] += (
            1,
            len(corpus.library_ids(text, vocabulary_name)),
            len((text or "").encode()),
        )
    return [
        (*group, tokenizer.version, *sums.tolist()) for group, sums in totals.items()
    ]


def test_totals_reflect_upserts_and_deletes(spark, tokenizer, tmp_path):
    rng, active_rows = random.Random(0), {}
    for batch in range(4):
        upserts = [
            (
                n,
                corpus.generate_text(batch + n, n),
                rng.choice(["aa", None]),
                rng.choice(["x", "y", None]),
            )
            for n in rng.sample(range(40), 15)
        ]
        deletes = [(n,) for n in rng.choices(range(45), k=10)]
        rollup = TokenRollup(spark, str(tmp_path))
        assert rollup.commit(
            str(batch),
            corpus.make_dataframe(spark, upserts),
            [tokenizer],
            corpus.make_dataframe(spark, deletes),
        )
        active_rows |= {row[0]: row for row in upserts}
        active_rows = {n: row for n, row in active_rows.items() if (n,) not in deletes}
        if batch == 2:
            rollup.compact()
        assert not rollup.commit(
            "0", corpus.make_dataframe(spark, upserts), [tokenizer]
        )
        assert_rows_equal(
            rollup.totals(), _expected_rollup(active_rows.values(), tokenizer)
        )
    assert rollup.batches() == ["0", "1", "2", "3"]


def test_totals_handle_edge_case_rows_across_tokenizer_versions(
    spark, tokenizer, tmp_path
):
    vocabulary_name = "byte_bpe_50k.json"
    new_tokenizer = Tokenizer(spark, corpus.vocabulary_path(vocabulary_name))
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("nothing", corpus.make_dataframe(spark, []), [tokenizer])
    assert rollup.totals().collect() == []
    rows = [(*row, "aa", "x") for row in corpus.make_edge_case_rows()]
    rollup.commit("load", corpus.make_dataframe(spark, rows), [tokenizer])
    rollup.commit("recount", corpus.make_dataframe(spark, rows), [new_tokenizer])
    rollup.commit("takedown", deletes=corpus.make_dataframe(spark, [(10,), (None,)]))
    active_rows = {row for row in rows if row[0] not in (10, None)}
    assert_rows_equal(
        rollup.totals(),
        _expected_rollup(active_rows, tokenizer)
        + _expected_rollup(active_rows, new_tokenizer, vocabulary_name),
    )


def test_inserts_do_not_scan_existing_records(spark, tokenizer, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = [(n, "one two", "aa", "x") for n in range(5_010)]
    rollup.commit("load", corpus.make_dataframe(spark, rows[:5_000]), [tokenizer])
    with rows_moved(spark) as metrics:
        rollup.commit("more", corpus.make_dataframe(spark, rows[5_000:]), [tokenizer])
    assert metrics["read"] < 500
    assert_rows_equal(rollup.totals(), _expected_rollup(rows, tokenizer))


def test_retry_after_failed_commit_counts_batch_exactly_once(
    spark, tokenizer, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = [(1, "one two", "aa", "x"), (2, "three", "aa", "x")]
    rollup.commit("first", corpus.make_dataframe(spark, rows[:1]), [tokenizer])

    def raise_os_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", raise_os_error)
        rollup.commit("second", corpus.make_dataframe(spark, rows[1:]), [tokenizer])
    assert_rows_equal(rollup.totals(), _expected_rollup(rows[:1], tokenizer))
    assert rollup.commit("second", corpus.make_dataframe(spark, rows[1:]), [tokenizer])
    assert_rows_equal(rollup.totals(), _expected_rollup(rows, tokenizer))
