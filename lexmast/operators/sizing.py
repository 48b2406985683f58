"""Sizing helpers that decide when to collect to the driver and how to partition an input."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexmast import settings
from lexmast.scratch import checkpoint

# An Arrow table if the rows are known to be within the broadcast limit, otherwise a DataFrame.
Rows = pa.Table | DataFrame

# Rows per block processed by a Python task. Wide rows reach the byte limit first.
BLOCK_ROWS = 250_000
_BLOCK_BYTES = 32 * 2**20

# Below this many rows, the startup overhead of a Python task exceeds its processing time.
_MIN_TASK_ROWS = 15_000

# A single task can still merge this many sketches or top-N lists quickly.
_MAX_SCAN_TASKS = 10_000


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return the materialized DataFrame with its row count."""
    df = checkpoint(df)
    return df, df.count()


def collect_if_small(rows: Rows) -> Rows:
    """Return an Arrow table if the rows fit the broadcast limit, else a checkpointed DataFrame."""
    if isinstance(rows, pa.Table):
        return rows
    df, n_rows = materialize_and_count(rows)
    return (
        df.toArrow() if n_rows <= settings.max_broadcast_rows(df.sparkSession) else df
    )


def to_dataframe(spark: SparkSession, rows: Rows) -> DataFrame:
    """Return the rows as a DataFrame, converting from Arrow if necessary."""
    return spark.createDataFrame(rows) if isinstance(rows, pa.Table) else rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def coalesce_large_scan(df: DataFrame) -> DataFrame:
    """Cap a scan's partition count, for steps where one task merges every partition's result."""
    return df.coalesce(
        max(_MAX_SCAN_TASKS, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of Python tasks to use for ``n_rows`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(n_rows / settings.rows_per_task(spark)))


def get_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the bucket count for a grouped shuffle, using several per task to reduce skew."""
    return 4 * get_task_count(spark, n_rows)


def rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into non-empty tables of about one block each."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= BLOCK_ROWS or n_bytes >= _BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
