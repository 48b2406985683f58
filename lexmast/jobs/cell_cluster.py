"""From tower exports to ``cluster_id,lat,lon`` files: other towers clustered around LTE towers."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lexmast import settings
from lexmast.operators import kmeans
from lexmast.operators.ranking import add_row_number
from lexmast.operators.towers import is_lte, select_points, select_seeds
from lexmast.sources import cluster_csv, files, tower_csv
from lexmast.sources.lines import require_valid_file_count, checkpoint_parsed
from lexmast.sources.tables import overwrite_table


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    mnc: str | Sequence[int] | None = None,
    k: int | None = None,
    iterations: int = 10,
    parallelism: int = 1,
    centers_path: str | None = None,
) -> DataFrame:
    """Label each point with its cluster's cell id and return the rows.

    If ``output_path`` is set, the rows are written there and read back.

    Args:
        mnc: Network codes of the towers to cluster, as a list or a string like ``1;6;78``. Defaults
            to all networks. Seeds are not filtered by network.
        k: Use only the first k LTE towers as seeds. Defaults to all LTE towers.
        parallelism: Maximum number of output files, or -1 to let Spark decide. It doesn't limit
            the k-means fit, which always uses the whole Spark cluster.
        centers_path: Also write the final centers here, as a Parquet table for ``cell_label``.
    """
    networks = parse_networks(mnc)
    settings.require_positive(k=k, iterations=iterations)
    require_valid_file_count(parallelism)
    files.require_input_exists(spark, input_path)
    files.require_disjoint_paths(spark, input_path, output_path, centers_path)

    towers = _materialize_points_and_seeds(
        tower_csv.read_unnumbered(spark, input_path), networks
    )
    points = select_points(towers).select("lat", "lon")
    seeds = add_row_number(
        select_seeds(towers, k).withColumnRenamed("seq", "place"), ["place"], "seq"
    )
    centers = kmeans.fit(points, seeds.drop("place"), iterations)
    if centers_path:
        overwrite_table(centers, centers_path)
    labelled = kmeans.label(points, centers).select(
        col("cluster_id").cast("int"), "lat", "lon"
    )
    if not output_path:
        return labelled
    cluster_csv.write(labelled, output_path, parallelism)
    return cluster_csv.read(spark, output_path)


def parse_networks(mnc: str | Sequence[int] | None) -> list[int]:
    """Parse a list of network codes, raising ``ValueError`` if any is not an integer."""
    codes = mnc.removesuffix(";").split(";") if isinstance(mnc, str) else mnc or []
    if not all(re.fullmatch(r"[+-]?[0-9]+", str(code)) for code in codes):
        raise ValueError(
            f"mnc must be integers separated by semicolons, like 1;6;78, not {mnc!r}"
        )
    return [int(code) for code in codes]


def _materialize_points_and_seeds(towers: DataFrame, networks: list[int]) -> DataFrame:
    """Checkpoint only the towers used for clustering. Only seeds need their input order."""
    if networks:
        towers = towers.filter(is_lte() | col("net").isin(networks))
    seed_cols = [
        when(is_lte(), col(name)).alias(name) for name in ("seq", "radio", "cell")
    ]
    return checkpoint_parsed(towers.select(*seed_cols, "lat", "lon"))
