"""Utilities for reading and writing line-oriented text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from lexmast import settings
from lexmast.operators.ranking import running_count, add_row_number_from_chunks
from lexmast.scratch import checkpoint_to_parquet

# Sentinel ``parallelism`` value that lets Spark choose the number of output files.
ANY_FILE_COUNT = -1

# Columns that identify an input split, the part of a file read by a single task.
SPLIT_KEYS = ("file", "split_start")

# Spark's default file open cost is 4 MB. Parsing is much slower than reading, so with many small
# files the default would leave a large file unsplit, making its task a straggler.
_LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# Spark lists each subdirectory in a separate task, where startup overhead dominates the run time.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``line`` per row from a UTF-8 file, a glob pattern, or a directory (recursively)."""
    with settings.defaults(
        spark,
        {_LISTING_PARALLELISM_KEY: str(4 * spark.sparkContext.defaultParallelism)},
    ):
        return spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
            "value", "line"
        )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    parse_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read lines with ``SPLIT_KEYS``, a per-file ``line_no`` and a global ``seq``.

    Both numbers are 1-based, and ``seq`` follows file name order. No sort or shuffle is needed:
    each split numbers its own lines, then is offset by the row counts of the preceding splits. The
    input is read once and checkpointed, because a second scan could produce different splits if
    the cluster has been resized.

    Args:
        parse_fn: Applied before checkpointing to replace ``line`` with smaller columns. It must
            preserve all rows and all other columns.
    """
    lines_df = _read_splits(spark, path).withColumn(
        "seq", monotonically_increasing_id()
    )
    return add_row_number_from_chunks(
        checkpoint_parsed(parse_fn(lines_df)), SPLIT_KEYS, "seq", restarting="line_no"
    )


def read_lines_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read lines in a single lazy scan, skipping the first line of each file.

    ``seq`` is a struct that sorts in input order.
    """
    lines_df = _read_splits(spark, path).withColumn(
        "line_in_split", running_count(lit(True), SPLIT_KEYS)
    )
    is_header = (col("split_start") == 0) & (col("line_in_split") == 1)
    return lines_df.filter(~is_header).select(
        struct(*SPLIT_KEYS, "line_in_split").alias("seq"), "line"
    )


def checkpoint_parsed(df: DataFrame) -> DataFrame:
    """Checkpoint parsed rows so that the source text files are read only once."""
    with settings.defaults(df.sparkSession, _LOW_OPEN_COST_CONF):
        return checkpoint_to_parquet(df, "lines")


def require_valid_file_count(parallelism: int) -> None:
    """Raise ``ValueError`` unless ``parallelism`` is positive or ``ANY_FILE_COUNT``."""
    if parallelism < 1 and parallelism != ANY_FILE_COUNT:
        raise ValueError(
            f"parallelism must be at least 1, or {ANY_FILE_COUNT}, not {parallelism}"
        )


def limit_output_files(df: DataFrame, parallelism: int) -> DataFrame:
    """Repartition ``df`` so that writing it produces at most ``parallelism`` files.

    The shuffle is intentional: ``coalesce`` would also reduce upstream parallelism.
    """
    require_valid_file_count(parallelism)
    return df if parallelism == ANY_FILE_COUNT else df.repartition(parallelism)


def _read_splits(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        "line",
    )
