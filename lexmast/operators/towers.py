"""Operators that split a tower table into seeds and points, and summaries for configuring a run.

LTE towers are the seeds, regardless of network. All other towers are the points.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from lexmast import settings
from lexmast.functions.geo import grid_cell, length
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import add_row_number, top_n_per_group
from lexmast.operators.sizing import coalesce_large_scan
from lexmast.scratch import checkpoint

AREA_KEYS = ("mcc", "net", "area")
TOWER_KEYS = ("radio", *AREA_KEYS, "cell")


def is_lte() -> Column:
    """Return whether ``radio`` is exactly LTE. A null radio yields false rather than null."""
    return col("radio").eqNullSafe("LTE")


def is_complete() -> Column:
    """Return whether all columns required for clustering are non-null. NaN counts as non-null."""
    return reduce(and_, map(isnotnull, ("net", "cell", "lon", "lat")))


def has_tower_keys() -> Column:
    """Return whether all ``TOWER_KEYS`` columns, which together identify a tower, are non-null."""
    return reduce(and_, map(isnotnull, TOWER_KEYS))


def count_networks() -> Column:
    """Return an aggregate that counts distinct (``mcc``, ``net``) pairs, including nulls."""
    return count_distinct(struct("mcc", "net")).alias("n_networks")


def filter_by_networks(towers: DataFrame, networks: Sequence[int]) -> DataFrame:
    """Filter towers by network code. An empty list keeps all towers."""
    return towers.filter(col("net").isin(list(networks))) if networks else towers


def select_points(towers: DataFrame, networks: Sequence[int] = ()) -> DataFrame:
    """Return the points to cluster: the non-LTE towers in the given networks."""
    return filter_by_networks(towers, networks).filter(~is_lte())


def select_seeds(
    towers: DataFrame,
    k: int | None = None,
    id_from: str = "cell",
    per: Sequence[str] = (),
) -> DataFrame:
    """Select the first ``k`` LTE towers by ``seq`` as initial centers, overall or ``per`` group.

    If ``k`` is None, all LTE towers are selected.
    """
    settings.require_positive(k=k)
    seeds = towers.filter(is_lte()).select(
        *per, "seq", col(id_from).alias("cluster_id"), "lat", "lon"
    )
    if k is None:
        return seeds
    if per:
        return top_n_per_group(seeds, per, ["seq"], k).drop("place")
    if k <= settings.max_broadcast_rows(towers.sparkSession):
        return coalesce_large_scan(seeds).orderBy("seq").limit(k)
    # Avoid limit(), which would move all k rows into a single partition.
    return (
        add_row_number(seeds, ["seq"], "_place")
        .filter(col("_place") <= k)
        .drop("_place")
    )


def split(
    towers: DataFrame, networks: Sequence[int] = (), k: int | None = None
) -> DataFrame:
    """Return the union of seeds and points, distinguished by the ``role`` column."""
    seeds = select_seeds(towers, k).withColumn("role", lit("seed"))
    points = select_points(towers, networks).withColumn("role", lit("point"))
    combined = seeds.unionByName(points, allowMissingColumns=True)
    return combined.select("seq", "role", "cluster_id", "lat", "lon")


def summarize_networks(towers: DataFrame) -> DataFrame:
    """Count rows, seeds, points and distinct seed IDs per network, per country and overall."""
    is_seed = is_complete() & is_lte()
    count_cols = ["n_rows", "n_lte", "n_points"]
    # Pre-aggregate to one row per seed ID so that the rollup doesn't triple the full table.
    per_seed_id = towers.groupBy(
        "mcc", "net", when(is_seed, col("cell")).alias("cell")
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_seed).alias("n_lte"),
        count_if(is_complete() & ~is_lte()).alias("n_points"),
    )
    aggs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    aggs.append(count_distinct("cell").alias("n_lte_cells"))
    scope = when(grouping("net") == 0, "network").otherwise("country")
    subtotals = per_seed_id.groupingSets([["mcc", "net"], ["mcc"]], "mcc", "net").agg(
        scope.alias("scope"), *aggs
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = per_seed_id.agg(lit("all").alias("scope"), *aggs)
    summary = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return summary.select("scope", "mcc", "net", *count_cols, "n_lte_cells")


def find_seed_id_collisions(towers: DataFrame) -> DataFrame:
    """Find cell IDs shared by multiple LTE towers, with their bounding box diagonal as ``span``."""
    span = length(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon"))
    return (
        towers.filter(is_lte())
        .groupBy("cell")
        .agg(
            count("*").alias("n_towers"),
            count_networks(),
            F.min("seq").alias("first_seq"),
            span.alias("span"),
        )
        .filter(col("n_towers") > 1)
    )


def compute_density_grid(towers: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Count LTE and other towers per grid cell, with ``2 ** zoom`` cells per degree.

    Towers are counted once at the highest zoom level, and those counts are rolled up to the others.
    """
    max_zoom = max(zooms)
    cell_counts = towers.groupBy(*grid_cell(2**max_zoom)).agg(
        count_if(is_lte()).alias("n_lte"), count_if(~is_lte()).alias("n_other")
    )
    parent_cells = [
        struct(
            lit(zoom).alias("zoom"),
            *[
                shiftright(axis, max_zoom - zoom).alias(axis)
                for axis in ("grid_x", "grid_y")
            ],
        )
        for zoom in zooms
    ]
    return (
        cell_counts.select(inline(array(*parent_cells)), "n_lte", "n_other")
        .groupBy("zoom", "grid_x", "grid_y")
        .agg(F.sum("n_lte").alias("n_lte"), F.sum("n_other").alias("n_other"))
    )


def compute_radio_mix(labelled_points: DataFrame) -> DataFrame:
    """Compute the point count, network count and cluster ``share`` for each cluster and radio."""
    radio_counts = checkpoint(
        labelled_points.groupBy("cluster_id", "radio").agg(
            count("*").alias("n_points"), count_networks()
        )
    )
    cluster_sizes = radio_counts.groupBy("cluster_id").agg(
        F.sum("n_points").alias("size")
    )
    share = (col("n_points") / col("size")).alias("share")
    return lookup_join(radio_counts, cluster_sizes, ["cluster_id"]).select(
        *radio_counts.columns, share
    )
