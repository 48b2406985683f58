"""Parse tower exports once for reuse across clustering runs, and report rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lexmast.operators.joins import lookup_join
from lexmast.sources import files, tower_csv
from lexmast.sources.tables import overwrite_table


def run(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid lines as a typed table, with a 1-based ``seq`` in input order, and return it.

    Invalid lines are quarantined unchanged, with their file, line number and rejection reason. Both
    tables are overwritten, so reruns are idempotent.
    """
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path, quarantine_path)

    lines = tower_csv.scan(spark, input_path)
    outcome = col("outcome")
    invalid = lines.filter(~outcome.isin(tower_csv.OK, tower_csv.SKIPPED_HEADER))
    overwrite_table(
        invalid.select("file", "line_no", "outcome", "line"), quarantine_path
    )
    return overwrite_table(tower_csv.number_towers(lines), output_path)


def report_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Return the line count and first line number per export ``file`` and ``outcome``."""
    files.require_input_exists(spark, input_path)
    return _count_outcomes(tower_csv.scan(spark, input_path), "file")


def report_lines(lines: DataFrame) -> DataFrame:
    """Build the ``report_files`` report from rows of ``file_id``, ``line_no`` and ``line``."""
    headers = lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    is_header = col("line_no") == col("header_no")
    outcome = when(is_header, tower_csv.SKIPPED_HEADER).otherwise(col("outcome"))
    parsed = lookup_join(tower_csv.parse_lines(lines), headers, ["file_id"])
    return _count_outcomes(parsed.withColumn("outcome", outcome), "file_id")


def _count_outcomes(lines: DataFrame, file_col: str) -> DataFrame:
    return lines.groupBy(file_col, "outcome").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
