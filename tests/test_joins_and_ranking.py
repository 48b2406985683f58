"""Test the join, ranking and sizing operators that mitigate data skew from hot keys."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from lexmast import settings
from lexmast.operators.joins import SALT_COLUMN, lookup_join, salt_hot_keys
from lexmast.operators.ranking import (
    add_row_number_from_chunks,
    add_group_row_number,
    top_n_per_group,
)
from lexmast.operators.sizing import collect_if_small
from tests.comparing import assert_rows_equal
from tests.traffic import rows_moved


@pytest.fixture
def rows(spark):
    """Return 900 skewed rows: every third row has key 0, and other keys have at most two rows each."""
    key = when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 3) + 1)
    return spark.range(900).select(key.alias("key"), "id")


@pytest.mark.parametrize("broadcast_rows", [1000, 5])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, rows, set_limits, broadcast_rows, how):
    set_limits(broadcast_rows, task_rows=50)
    lookup_df = spark.range(200).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert_rows_equal(
        lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(("width", "is_salted"), [(10, False), (1_000, True)])
def test_lookup_join_uses_salting_above_broadcast_byte_limit(
    spark, rows, width, is_salted
):
    lookup_df = spark.range(5).selectExpr(
        "id AS key", f"array(repeat('x', {width})) AS value"
    )
    with settings.defaults(spark, {settings.MAX_BROADCAST_BYTES: "2000"}):
        joined = lookup_join(rows, lookup_df, ["key"])
    assert (
        SALT_COLUMN in joined._jdf.queryExecution().analyzed().toString()
    ) == is_salted


@pytest.mark.parametrize("hot_key", [0, None])
def test_only_hot_keys_are_salted_and_replicated(rows, hot_key):
    rows = rows.replace(0, hot_key, ["key"])
    salted_df, replicated_df = salt_hot_keys(
        rows, rows.select("key").distinct(), ["key"], 50
    )
    assert max(Counter(salted_df.select("key", SALT_COLUMN).collect()).values()) < 80
    assert_rows_equal(
        replicated_df.groupBy("key").count().filter("count > 1"), [(hot_key, 6)]
    )


def test_group_row_numbers_span_range_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = add_group_row_number(rows.repartition(5), ["key"], ["id"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id)",
        "count(*) OVER (PARTITION BY key)",
    )
    assert_rows_equal(numbered, expected.collect())
    assert (
        numbered.filter("key = 0").select(spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 5])
def test_chunk_row_numbers_are_independent_of_broadcast_limit(
    spark, set_limits, broadcast_rows
):
    set_limits(broadcast_rows, task_rows=20)
    lines = spark.range(600).selectExpr(
        "id",
        "string(id div 70) AS file",
        "id div 9 AS split",
        "id + id div 9 * 1000 AS seq",
    )
    numbered = add_row_number_from_chunks(
        lines, ["file", "split"], "seq", restarting="line_no"
    )
    assert_rows_equal(
        numbered["id", "seq", "line_no"], [(n, n + 1, n % 70 + 1) for n in range(600)]
    )


def test_chunk_with_non_consecutive_ids_is_rejected(spark):
    with pytest.raises(Exception, match="not consecutive"):
        add_row_number_from_chunks(
            spark.range(0, 9, 2).selectExpr("id", "0 AS split"), ["split"], "id"
        )


def test_collect_if_small_respects_row_limit(spark, set_limits):
    set_limits(broadcast_rows=10, task_rows=50)
    assert isinstance(collect_if_small(spark.range(10)), pa.Table)
    assert isinstance(collect_if_small(spark.range(11)), DataFrame)


def test_large_top_n_prunes_rows_before_final_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).withColumn("key", col("id") % 1)
    with rows_moved(spark) as metrics:
        top_rows = top_n_per_group(df, ["key"], [desc("id")], 1_500).collect()
    assert sorted(top_rows) == sorted(
        (30_000 - rank, 0, rank) for rank in range(1, 1_501)
    )
    assert metrics["shuffled"] == 30_000 + 3 * 1_500
