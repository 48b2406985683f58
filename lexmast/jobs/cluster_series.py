"""Convert clustering output files into one ordered, colored plot series per cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from lexmast.operators.plotting import assign_plot_series
from lexmast.sources import cluster_csv, files
from lexmast.sources.tables import overwrite_table


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Build the plot series, and write them as a Parquet table if ``output_path`` is set.

    Args:
        quarantine_path: Write malformed lines here and continue. By default, any malformed line
            fails the job.
        header: Skip the first line of each file.
    """
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path, quarantine_path)

    lines = cluster_csv.scan(spark, input_path, header)
    malformed = lines.filter(isnotnull("line")).select("file", "line_no", "line")
    if quarantine_path:
        overwrite_table(malformed, quarantine_path)
    elif bad_row := malformed.orderBy("file", "line_no").first():
        raise ValueError(
            f"line {bad_row.line_no} of {bad_row.file} is malformed: {bad_row.line!r}"
        )

    result = assign_plot_series(lines.filter(isnull("line")))
    return overwrite_table(result, output_path) if output_path else result
