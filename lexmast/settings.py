"""Configuration settings and argument validation.

Size thresholds select between in-memory and partitioned plans and limit streaming micro-batch size.
They are regular Spark configs and can be changed at runtime. They affect only how a query executes,
never its result.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_ROWS = "spark.lexmast.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.lexmast.maxBroadcastBytes"
ROWS_PER_TASK = "spark.lexmast.rowsPerTask"
BYTES_PER_BATCH = "spark.lexmast.bytesPerBatch"


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to collect and broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of string and array data in a broadcast lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(2**27)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key in one task; skewed keys above this limit are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, 256 MB per core by default.

    A micro-batch always includes at least one file.
    """
    default_bytes = 2**28 * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BYTES_PER_BATCH, str(default_bytes)))


@contextmanager
def defaults(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the given Spark configs, skipping any already set on the session."""
    missing_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def require_positive(**values: int | None) -> None:
    """Raise ``ValueError`` for the first argument less than 1, ignoring ``None`` values."""
    for name, value in values.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
