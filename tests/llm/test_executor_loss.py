"""Tests that query results are recomputed identically after all executors are lost."""

import pytest

from lexmast.llm import queries
from tests.executors import kill_all_executors


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_digests,
        queries.near_duplicate_groups,
        queries.packed_pieces,
        queries.embedding_duplicate_groups,
        queries.benchmark_contamination,
        queries.document_licenses,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    before = sorted(result.collect())
    kill_all_executors(spark)
    assert before and sorted(result.collect()) == before
