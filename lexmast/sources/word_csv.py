"""Read and write word counts as headerless ``word,count`` CSV, sorted ascending by word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from lexmast.sources.lines import (
    ANY_FILE_COUNT,
    read_numbered_lines,
    require_valid_file_count,
)


def write(
    counts_df: DataFrame, path: str, parallelism: int = 1, overwrite: bool = False
) -> None:
    """Write at most ``parallelism`` files that are globally sorted when read in file name order.

    Unless ``overwrite`` is true, an existing path raises an error and is left unchanged.
    """
    require_valid_file_count(parallelism)
    counts_df = counts_df.select("word", "count")
    if parallelism == ANY_FILE_COUNT:
        sorted_df = counts_df.orderBy("word")
    else:
        sorted_df = counts_df.repartitionByRange(
            parallelism, "word"
        ).sortWithinPartitions("word")
    sorted_df.write.csv(path, mode="overwrite" if overwrite else "errorifexists")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the word counts produced by ``write``."""
    return spark.read.csv(path, schema="word string, count long", mode="FAILFAST")


def read_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read``, but add a global ``line_no`` that follows file name order."""
    fields = split("line", ",")
    return read_numbered_lines(spark, path).select(
        fields[0].alias("word"),
        fields[1].cast("long").alias("count"),
        col("seq").alias("line_no"),
    )
