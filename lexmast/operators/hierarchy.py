"""Top-down hierarchical clustering. One grouped k-means fit splits all nodes of a level."""

from functools import reduce
from itertools import count, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
)

from lexmast.functions.geo import DISTANCE_EPSILON, bounding_box_aggs, grid_cell
from lexmast.operators import kmeans
from lexmast.operators.joins import lookup_join
from lexmast.operators.runs import mean_position, rms_radius
from lexmast.scratch import checkpoint

# Grid cells along the longer side of a node's bounding box; roughly the zoom factor per level.
_CELLS_PER_SIDE = 3


class ClusterTree(NamedTuple):
    """Tree ``nodes`` keyed by ``level`` and ``node_id``, and each point's ``seq`` and leaf."""

    nodes: DataFrame
    leaves: DataFrame


def build_cluster_tree(
    points: DataFrame,
    country_degrees: float,
    min_split: int,
    min_radius: float,
    iterations: int,
) -> ClusterTree:
    """Split nodes until each has under ``min_split`` points or an RMS radius <= ``min_radius``.

    Children partition their parent's points. The root (level 0) is split using the density peaks
    of a grid with cell size ``country_degrees`` as seeds, giving one child per dense region.
    Deeper nodes get one seed per non-empty grid cell of their bounding box.
    """
    root_columns = {"parent_id": lit(None).cast("long"), "node_id": lit(0).cast("long")}
    members = points.select("seq", "lat", "lon").withColumns(root_columns)
    levels = []
    is_leaf = (col("n_towers") < min_split) | (
        col("rms_radius") <= max(min_radius, DISTANCE_EPSILON)
    )
    for depth in count():
        level = lit(depth).alias("level")
        nodes = checkpoint(
            members.groupBy("parent_id", "node_id")
            .agg(
                F.count("*").alias("n_towers"),
                *mean_position(),
                rms_radius(),
                *bounding_box_aggs(),
            )
            .select(level, "*", is_leaf.alias("is_leaf"))
        )
        node_bounds = nodes.select(
            "node_id", "is_leaf", "min_lat", "max_lat", "min_lon", "max_lon"
        )
        members = lookup_join(members, node_bounds, ["node_id"])
        levels.append(
            (nodes, members.filter("is_leaf").select("seq", level, "node_id"))
        )
        if nodes.filter(~col("is_leaf")).isEmpty():
            return ClusterTree(*(reduce(DataFrame.union, dfs) for dfs in zip(*levels)))

        members = members.filter(~col("is_leaf"))
        seeds = (
            _seed_occupied_cells(members)
            if depth
            else _seed_density_peaks(members, country_degrees)
        )
        members = members.select("seq", "lat", "lon", "node_id")
        centers = kmeans.fit(members, seeds, iterations, by="node_id")
        labelled = kmeans.label(members, centers, by="node_id").drop("distance")
        members = checkpoint(labelled.toDF("seq", "lat", "lon", "parent_id", "node_id"))


def _seed_per_cell(members: DataFrame, cell_columns: list) -> DataFrame:
    """Return a seed at each cell's centroid. Its id, the minimum ``seq``, is unique per level."""
    return members.groupBy("node_id", *cell_columns).agg(
        F.count("*").alias("n"), F.min("seq").alias("cluster_id"), *mean_position()
    )


def _seed_occupied_cells(members: DataFrame) -> DataFrame:
    longer_side = greatest(
        col("max_lat") - col("min_lat"), col("max_lon") - col("min_lon")
    )
    scaled_coords = [
        (col(axis) - col(f"min_{axis}")) / longer_side for axis in ("lat", "lon")
    ]
    cell_columns = [
        least(floor(coord * _CELLS_PER_SIDE), lit(_CELLS_PER_SIDE - 1))
        for coord in scaled_coords
    ]
    return _seed_per_cell(members, cell_columns).select(
        "node_id", "cluster_id", "lat", "lon"
    )


def _seed_density_peaks(members: DataFrame, cell_degrees: float) -> DataFrame:
    """Return seeds for the grid cells that have more points than each of their eight neighbors."""
    cells = _seed_per_cell(members, grid_cell(1 / cell_degrees))
    offsets = [
        struct(lit(x).alias("x"), lit(y).alias("y"))
        for x, y in product((-1, 0, 1), repeat=2)
    ]
    seed = struct("n", "cluster_id", "node_id", "lat", "lon")
    is_center_cell = (col("x") == 0) & (col("y") == 0)
    return (
        cells.select("*", inline(array(*offsets)))
        .groupBy(col("grid_x") + col("x"), col("grid_y") + col("y"))
        .agg(
            F.max(seed).alias("fullest"), max_by(is_center_cell, seed).alias("is_peak")
        )
        .filter("is_peak")
        .select("fullest.*")
    )
