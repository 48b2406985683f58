"""Label a newer tower export with saved centers, keeping cluster ids and locations stable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmast.jobs.cell_cluster import parse_networks
from lexmast.operators import kmeans
from lexmast.operators.towers import select_points
from lexmast.sources import cluster_csv, files, tower_csv
from lexmast.sources.lines import require_valid_file_count


def run(
    spark: SparkSession,
    input_path: str,
    centers_path: str,
    output_path: str | None = None,
    mnc: str | Sequence[int] | None = None,
    parallelism: int = 1,
) -> DataFrame:
    """Label points like ``cell_cluster.run``, but in one pass using a Parquet table of centers."""
    networks = parse_networks(mnc)
    require_valid_file_count(parallelism)
    for path in (input_path, centers_path):
        files.require_input_exists(spark, path)
    files.require_disjoint_paths(spark, input_path, centers_path, output_path)

    towers = tower_csv.read_unnumbered(spark, input_path)
    points = select_points(towers, networks).select("lat", "lon")
    labelled = kmeans.label(points, spark.read.parquet(centers_path)).select(
        *cluster_csv.COLUMNS
    )
    if not output_path:
        return labelled
    cluster_csv.write(labelled, output_path, parallelism)
    return cluster_csv.read(spark, output_path, id_type="long")
