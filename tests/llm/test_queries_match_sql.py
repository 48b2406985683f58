"""Test that queries match the schema and rows of their reference SQL, where one exists."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexmast.llm import queries, queries_sql
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import corpus


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "embedding_duplicate_groups", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, name):
    texts = [
        text for (text,) in corpus.read_table_rows(sample_dir, "documents", "text")
    ]
    texts += corpus.EDGE_CASE_TEXTS
    vectors = np.random.default_rng(0).normal(size=(300, 5)).tolist() + [
        None,
        [0] * 5,
        [1, None],
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "embeddings": pa.table(
            {
                "vec_id": range(len(vectors)),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
        "benchmark": pq.read_table(f"{sample_dir}/benchmark.parquet"),
    }
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
            connection.register(table_name, table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, str(tmp_path)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, rows_of(expected))
