"""Filter tower exports to a bounding box and write the result as a new export."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmast.sources import files, tower_csv
from lexmast.sources.lines import ANY_FILE_COUNT, read_lines_without_headers, read_lines


class Box(NamedTuple):
    """Inclusive latitude and longitude bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    box: Box,
    parallelism: int = ANY_FILE_COUNT,
) -> DataFrame:
    """Copy the lines whose position is inside ``box`` unchanged, and return the written lines."""
    box = Box(*box)
    if not (box.min_lat <= box.max_lat and box.min_lon <= box.max_lon):
        raise ValueError(f"{box} is empty")
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path)

    lines = tower_csv.parse_lines(read_lines_without_headers(spark, input_path))
    filtered = lines.filter(col("lat").between(*box[:2]) & col("lon").between(*box[2:]))
    tower_csv.write_lines(
        filtered.select("line").hint("rebalance"), output_path, parallelism
    )
    return read_lines(spark, output_path).filter(col("line") != tower_csv.HEADER)
