"""Clustering results: ``cluster_id,lat,lon`` lines without a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, split, when

from lexmast.functions.fields import parse_double, parse_int
from lexmast.sources.lines import limit_output_files, read_numbered_lines

COLUMNS = ["cluster_id", "lat", "lon"]


def write(
    points_df: DataFrame, path: str, parallelism: int = 1, by: Sequence[str] = ()
) -> None:
    """Write labelled points to at most ``parallelism`` files, overwriting existing output.

    If integer ``by`` columns are given, the output is partitioned by them and the file limit
    applies to each partition directory.
    """
    output_df = limit_output_files(points_df.select(*COLUMNS, *by), parallelism)
    output_df.write.partitionBy(*by).csv(path, mode="overwrite")


def read(
    spark: SparkSession, path: str, id_type: str = "int", by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``write`` in no particular order. Use ``scan`` for external files."""
    fields = [
        f"cluster_id {id_type}",
        "lat double",
        "lon double",
        *[f"{key} long" for key in by],
    ]
    return spark.read.csv(path, schema=", ".join(fields), mode="FAILFAST")


def scan(
    spark: SparkSession, path: str, header: bool = False, id_type: str = "int"
) -> DataFrame:
    """Number and parse every line, keeping the raw ``line`` only for malformed records.

    Fields after the third are ignored. If ``header`` is true, each file's first line is skipped.
    """

    def parse(df):
        parsed_df = df.withColumn(
            "_fields", split("line", ",", len(COLUMNS) + 1)
        ).withColumns(
            {
                "cluster_id": parse_int(get("_fields", 0), id_type),
                "lat": parse_double(get("_fields", 1)),
                "lon": parse_double(get("_fields", 2)),
            }
        )
        is_malformed = isnull("cluster_id") | isnull("lat") | isnull("lon")
        return parsed_df.withColumn("line", when(is_malformed, col("line"))).drop(
            "_fields"
        )

    lines_df = read_numbered_lines(spark, path, parse)
    return lines_df.filter(col("line_no") > 1) if header else lines_df
