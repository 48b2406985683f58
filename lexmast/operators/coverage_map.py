"""Rasterize each network's coverage onto a grid, using each tower's own range.

A tower covers one contiguous interval of cells in each grid row. Only the interval endpoints are
aggregated and shuffled, so its cost scales with the number of rows it spans rather than its area.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from lexmast.functions.geo import EARTH_RADIUS_KM
from lexmast.operators.towers import is_lte

_GRID_ROW_KEYS = ["mcc", "net", "grid_y"]
_COUNT_COLUMNS = ["n_lte", "n_other"]


def coverage_map(towers: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count LTE and non-LTE towers within ``range_m`` of each grid cell's center, per network."""
    width = 360 * cells_per_degree
    start = pmod(col("first") + width // 2, width)
    end = start + least(col("last") - col("first") + 1, lit(width))
    wraps = (end > width).cast("int")
    endpoints = [(start, lit(1)), (least(end, lit(width)), lit(-1))]
    endpoints += [(lit(0), wraps), (end - width, -wraps)]
    endpoint_cols = inline(
        array(*[struct(x.alias("x"), delta.alias("by")) for x, delta in endpoints])
    )
    deltas = (
        _coverage_intervals(towers, cells_per_degree)
        .select(*_GRID_ROW_KEYS, is_lte().cast("int").alias("lte"), endpoint_cols)
        .filter(col("by") != 0)
        .groupBy(*_GRID_ROW_KEYS, "x")
        .agg(
            F.sum(col("by") * col("lte")).alias("n_lte"),
            F.sum(col("by") * (1 - col("lte"))).alias("n_other"),
        )
    )
    # A grid row has at most one delta per cell, so the window size is bounded for any tower count.
    row_window = Window.partitionBy(_GRID_ROW_KEYS).orderBy("x")
    segments = deltas.withColumns(
        {name: F.sum(name).over(row_window) for name in _COUNT_COLUMNS}
        | {"end": lead("x").over(row_window)}
    )
    cells = sequence(col("x") - width // 2, col("end") - width // 2 - 1).cast(
        "array<int>"
    )
    covered = segments.filter(col("n_lte") + col("n_other") > 0)
    return covered.select(
        "mcc", "net", explode(cells).alias("grid_x"), "grid_y", *_COUNT_COLUMNS
    )


def _coverage_intervals(towers: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the ``first`` and ``last`` covered cell per tower and ``grid_y``, before wraparound."""

    def cell_range(center, radius_deg):
        low = (center - radius_deg) * cells_per_degree - 0.5
        high = (center + radius_deg) * cells_per_degree - 0.5
        return ceil(low), floor(high)

    angular_radius = least(col("range_m") / (1000 * EARTH_RADIUS_KM), lit(math.pi))
    south, north = cell_range(col("lat"), degrees(angular_radius))
    grid_rows = sequence(
        greatest(south, lit(-90 * cells_per_degree)),
        least(north, lit(90 * cells_per_degree - 1)),
    )
    # The haversine formula, solved for the difference in longitude.
    tower_lat = radians("lat")
    row_lat = radians((col("grid_y") + 0.5) / cells_per_degree)
    hav_dlon = (_haversine(angular_radius) - _haversine(row_lat - tower_lat)) / (
        cos(tower_lat) * cos(row_lat)
    )
    half_width = degrees(2 * asin(sqrt(least(greatest(hav_dlon, lit(0.0)), lit(1.0)))))
    first, last = cell_range(col("lon"), half_width)
    return (
        towers.dropna(subset=["mcc", "net"])
        .filter((col("range_m") > 0) & (south <= north))
        .withColumn("grid_y", explode(grid_rows.cast("array<int>")))
        .withColumns({"first": first, "last": last})
        .filter(col("first") <= col("last"))
    )


def _haversine(angle: Column) -> Column:
    return sin(angle / 2) ** 2
