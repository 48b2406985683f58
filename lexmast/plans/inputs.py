"""Input table readers and defaults shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from lexmast.functions.geo import is_valid_position
from lexmast.operators.sizing import ensure_min_partitions
from lexmast.operators.towers import is_complete
from lexmast.sources.tables import read_table

# Default network code filters and default number of seeds.
EXPORT_NETWORKS = (1, 6, 78)
STUDY_NETWORKS = (1, 3, 6)
N_SEEDS = 500


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the book lines with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "book_lines"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def read_located_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read towers with valid coordinates."""
    return read_table(spark, data_dir, "towers").filter(is_valid_position())


def read_complete_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read towers with a non-null network, cell and coordinates, even if NaN or out of range."""
    return read_table(spark, data_dir, "towers").filter(is_complete())


def read_clean_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read towers with a non-null network and cell, and valid coordinates."""
    return read_complete_towers(spark, data_dir).filter(is_valid_position())


def read_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled points with valid coordinates from the stored runs."""
    return read_table(spark, data_dir, "cluster_points").filter(is_valid_position())
