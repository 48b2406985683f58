"""Connected components of dense grid cells.

Cells are first connected within map tiles, and the components are then merged across the boundaries
of progressively larger tiles. The number of iterations depends only on the grid resolution, not on
the diameter of a region.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    shiftleft,
    shiftright,
)

from lexmast.functions.geo import grid_cell
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint

# The initial tiles are 2 ** 8 cells per side, and each iteration merges 2 ** 6 tiles per side.
_FIRST_TILE_BITS = 8
_STEP_BITS = 6

# A cell ID is x * 2 ** 32 + y, measured from the corner of the map. These offsets give four of a
# cell's eight neighbors; the other four are covered by symmetry.
_NEIGHBOR_OFFSETS = (1, 2**32 - 1, 2**32, 2**32 + 1)


def find_dense_regions(
    points: DataFrame, cells_per_degree: int, min_towers: int
) -> DataFrame:
    """Return the grid cells with at least ``min_towers`` towers, labelled by connected region.

    A region is identified by the coordinates of its lowest cell, ``region_x`` and ``region_y``.
    """
    origin = 180 * cells_per_degree
    cell_id = (
        shiftleft(col("grid_x").cast("long") + origin, 32) + col("grid_y") + origin
    )
    cells = checkpoint(
        points.groupBy(*grid_cell(cells_per_degree))
        .agg(count("*").alias("n_towers"))
        .filter(col("n_towers") >= min_towers)
        .withColumns({"square": cell_id, "region": cell_id})
    )
    merged_bits = 0
    map_bits = (2 * origin).bit_length()
    while merged_bits < map_bits:
        tile_bits = max(_FIRST_TILE_BITS, merged_bits + _STEP_BITS)
        cells = _merge_regions_within_tiles(cells, merged_bits, tile_bits)
        merged_bits = tile_bits

    region_sizes = cells.groupBy("region").agg(F.sum("n_towers").alias("region_towers"))
    return lookup_join(cells, region_sizes, ["region"]).select(
        "grid_x",
        "grid_y",
        "n_towers",
        (shiftright("region", 32) - origin).cast("int").alias("region_x"),
        (col("region").bitwiseAND(2**32 - 1) - origin).cast("int").alias("region_y"),
        "region_towers",
    )


def _merge_regions_within_tiles(
    cells: DataFrame, merged_bits: int, tile_bits: int
) -> DataFrame:
    """Merge adjacent regions within each tile, across the previous iteration's tile boundaries."""
    cell_id = col("square")
    neighbor_id = col("neighbor")
    neighbors = explode(array(*[cell_id + offset for offset in _NEIGHBOR_OFFSETS]))
    region_mapping = (
        cells.select("square", "region", neighbors.alias("neighbor"))
        .filter(_tile_key(cell_id, merged_bits) != _tile_key(neighbor_id, merged_bits))
        .filter(_tile_key(cell_id, tile_bits) == _tile_key(neighbor_id, tile_bits))
        .join(
            cells.select(cell_id.alias("neighbor"), col("region").alias("other")),
            "neighbor",
        )
        .select(_tile_key(cell_id, tile_bits).alias("tile"), "region", "other")
        .groupBy("tile")
        .applyInArrow(_find_connected_components, "region long, lowest long")
    )
    joined = lookup_join(cells, region_mapping, ["region"], "left")
    return checkpoint(
        joined.withColumn("region", coalesce("lowest", "region")).drop("lowest")
    )


def _tile_key(cell_id: Column, bits: int) -> Column:
    mask = 2**bits - 1
    return cell_id.bitwiseOR(mask << 32 | mask)


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each region in a tile's edge list to the lowest region ID in its connected component."""
    regions, edges = np.unique(
        np.array([links["region"], links["other"]]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(regions))
    while (edges[0] != edges[1]).any():
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return pa.table({"region": regions, "lowest": regions[parent]})
