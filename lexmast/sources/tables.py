"""Read and write Parquet tables. Each is a ``<table>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lexmast import settings

TOWER_FIELDS = (
    "radio string, mcc int, net int, area long, cell long, unit int, lon double, lat double, "
    "range_m int, samples int, changeable int, created timestamp, updated timestamp, avg_signal int"
)

SCHEMAS = {
    "towers": f"seq long, {TOWER_FIELDS}",
    "tower_updates": f"update_id long, {TOWER_FIELDS}, landed_at timestamp",
    "tower_lines": "file_id long, line_no long, line string",
    "cluster_lines": "file_id long, line_no long, line string",
    "cluster_points": "point_id long, run_id long, cluster_id long, lat double, lon double",
    "book_lines": (
        "book_id long, line_no long, line string, scanned_at timestamp, landed_at timestamp"
    ),
    "documents": "doc_id long, text string, lang string",
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, failing if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, overwriting any existing data."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_folder_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir``, oldest first, using the schema of ``table``.

    Micro-batches are limited by ``files_per_batch`` if set, else by ``settings.bytes_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return reader.option("maxBytesPerTrigger", settings.bytes_per_batch(spark)).parquet(
        source_dir
    )


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in the data directory as a stream."""
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return read_folder_stream(spark, get_table_path(data_dir, "{" + table + "}"), table)
