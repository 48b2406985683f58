"""Row numbering and top-N operators that avoid sorting an entire group in a single task."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lexmast import settings
from lexmast.operators.joins import lookup_join
from lexmast.operators.sizing import materialize_and_count
from lexmast.scratch import checkpoint

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For small ``n``, Spark also applies the row number limit before the shuffle, so each task emits
    at most ``n`` rows per group regardless of group size. Above Spark's threshold, this function
    applies the per-partition limit explicitly.
    """

    def take_top_n(candidates, group_cols):
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = take_top_n(with_partition_id, [*keys, "_task"]).drop("_task")
    return take_top_n(df, keys)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key, the greatest by the ``order_by`` columns. Nulls sort lowest."""
    max_row = F.max(struct(*order_by, *df.drop(*keys, *order_by).columns)).alias(
        "_winner"
    )
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. The ``order_by`` key must be unique."""
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    return add_row_number_from_chunks(sorted_df, ["_range"], output_col).drop("_range")


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, along with ``group_size``.

    A large group spans several range partitions. The keys must not be null.
    """
    numbered = add_row_number(df, [*keys, *order_by], output_col)
    group_stats = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_size")
    )
    return lookup_join(numbered, group_stats, keys).select(
        *df.columns,
        (col(output_col) - col("_first") + 1).alias(output_col),
        "group_size",
    )


def running_count(condition: Column, chunk_cols: Sequence[str]) -> Column:
    """Return the inclusive running count of rows matching ``condition`` within each chunk.

    The condition must not be null, and a chunk's rows must be contiguous within one task, as in a
    file split. Spark has no shuffle-free running count, so this passes two values per row to a
    Python UDF.
    """

    @arrow_udf("long")
    def running_count_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_chunk_id, last_count = None, 0
        for batch in batches:
            is_match, chunk_ids = map(np.asarray, batch)
            totals = last_count + np.cumsum(is_match)
            is_first = np.append(
                chunk_ids[0] != last_chunk_id, chunk_ids[1:] != chunk_ids[:-1]
            )
            counts = totals - np.maximum.accumulate((totals - is_match) * is_first)
            last_chunk_id = chunk_ids[-1]
            last_count = counts[-1]
            yield pa.array(counts)

    # Mark the UDF as nondeterministic so that Spark does not push filters below it.
    return running_count_udf.asNondeterministic()(condition, xxhash64(*chunk_cols))


def add_row_number_from_chunks(
    df: DataFrame,
    chunk_cols: Sequence[str],
    index_col: str,
    restarting: str | None = None,
) -> DataFrame:
    """Convert ``index_col``, consecutive within each chunk, into a global 1-based row number.

    The input must be materialized. A chunk is a partition or a file split. If the number of chunks
    is within the broadcast limit, their sizes are collected to the driver and no input rows are
    shuffled. Otherwise, the offsets are computed on the executors.

    Args:
        chunk_cols: Columns that identify a chunk and define the chunk order.
        restarting: Name of an additional row number column that restarts for each value of
            ``chunk_cols[0]``.
    """
    size = count("*")
    is_consecutive = F.max(index_col) - F.min(index_col) + 1 == size
    error = raise_error(f"{index_col} is not consecutive within each chunk")
    chunks = df.groupBy(*chunk_cols).agg(
        F.min(index_col).alias("_first"),
        when(is_consecutive, size).otherwise(error).alias("_size"),
    )
    max_rows = settings.max_broadcast_rows(df.sparkSession)
    collected = chunks.limit(max_rows + 1).toArrow()
    offsets = (
        _compute_offsets(collected, chunk_cols)
        if len(collected) <= max_rows
        else _compute_offsets_by_range(chunks, chunk_cols)
    )
    row_number = col(index_col) + col("_shift")
    new_cols = {index_col: row_number} | (
        {restarting: row_number - col("_restart")} if restarting else {}
    )
    return (
        lookup_join(df, offsets, chunk_cols)
        .withColumns(new_cols)
        .drop("_shift", "_restart")
    )


def _compute_offsets(chunks: pa.Table, chunk_cols: Sequence[str]) -> pa.Table:
    """Compute each chunk's row number offsets on the driver.

    ``_shift`` converts the chunk's index into the global row number. ``_restart`` is the number of
    rows that precede the chunk's value of ``chunk_cols[0]``.
    """
    chunks = chunks.sort_by([(column, "ascending") for column in chunk_cols])
    first_index = chunks["_first"].to_numpy()
    size = chunks["_size"].to_numpy()
    rows_before = np.cumsum(size) - size
    group_start = pc.index_in(chunks[chunk_cols[0]], chunks[chunk_cols[0]]).to_numpy()
    return pa.table(
        {column: chunks[column] for column in chunk_cols}
        | {
            "_shift": rows_before + 1 - first_index,
            "_restart": rows_before[group_start],
        }
    )


def _compute_offsets_by_range(
    chunks: DataFrame, chunk_cols: Sequence[str]
) -> DataFrame:
    """Compute the same offsets as ``_compute_offsets`` with a distributed prefix sum.

    Combines a running sum within each range partition with one over the partition totals.
    """

    def sum_preceding_sizes(window):
        return F.sum("_size").over(window) - col("_size")

    chunks, n_chunks = materialize_and_count(chunks)
    n_partitions = math.ceil(n_chunks / settings.rows_per_task(chunks.sparkSession))
    chunks = chunks.repartitionByRange(n_partitions, *chunk_cols).withColumn(
        "_part", spark_partition_id()
    )
    chunks = checkpoint(chunks)
    partitions = chunks.groupBy("_part").agg(F.sum("_size").alias("_size"))
    partitions = partitions.select(
        "_part", sum_preceding_sizes(Window.orderBy("_part")).alias("_before")
    )
    rows_before = col("_before") + sum_preceding_sizes(
        Window.partitionBy("_part").orderBy(*chunk_cols)
    )
    offsets = lookup_join(chunks, partitions, ["_part"]).withColumn(
        "_before", rows_before
    )
    restarts = offsets.groupBy(chunk_cols[0]).agg(F.min("_before").alias("_restart"))
    shift = (col("_before") + 1 - col("_first")).alias("_shift")
    return lookup_join(offsets, restarts, chunk_cols[:1]).select(
        *chunk_cols, shift, "_restart"
    )
