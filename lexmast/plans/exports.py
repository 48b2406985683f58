"""CSV export queries. Each writes its results to CSV files and reads them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from lexmast.plans.words import word_count
from lexmast.scratch import new_scratch_path
from lexmast.sources import cluster_csv, word_csv
from lexmast.sources.lines import ANY_FILE_COUNT
from lexmast.sources.tables import read_table


def word_csv_sink(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    parallelism: int = ANY_FILE_COUNT,
) -> DataFrame:
    """Export the books' word counts as ``word,count`` CSV files and read them back."""
    csv_path = csv_path or new_scratch_path(spark, "word-counts")
    word_csv.write(word_count(spark, data_dir), csv_path, parallelism)
    return word_csv.read(spark, csv_path)


def word_sort(
    spark: SparkSession, data_dir: str, parallelism: int = ANY_FILE_COUNT
) -> DataFrame:
    """Return the exported word counts with line numbers, which equal their alphabetical ranks."""
    csv_path = new_scratch_path(spark, "word-counts")
    word_csv_sink(spark, data_dir, csv_path, parallelism)
    return word_csv.read_numbered(spark, csv_path)


def cluster_csv_sink(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    parallelism: int = ANY_FILE_COUNT,
) -> DataFrame:
    """Every stored run, exported as a folder of ``cluster_id,lat,lon`` files."""
    csv_path = csv_path or new_scratch_path(spark, "clusters")
    points = read_table(spark, data_dir, "cluster_points")
    cluster_csv.write(points, csv_path, parallelism, by=["run_id"])
    return cluster_csv.read(spark, csv_path, id_type="long", by=["run_id"])


def sink_file_count(
    spark: SparkSession, data_dir: str, parallelism: int = 4
) -> DataFrame:
    """Count the output files and lines per stored run when exported with ``parallelism`` writers."""
    exported = cluster_csv_sink(spark, data_dir, parallelism=parallelism)
    return exported.groupBy("run_id").agg(
        count_distinct("_metadata.file_name").alias("n_files"),
        count("*").alias("n_lines"),
    )
