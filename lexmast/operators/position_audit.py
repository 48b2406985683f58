"""Data quality checks for tower positions that would distort clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lexmast.functions.geo import great_circle_km, grid_cell, is_valid_position
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import add_row_number
from lexmast.operators.towers import AREA_KEYS, TOWER_KEYS, has_tower_keys


def find_position_faults(
    towers: DataFrame, max_distance_km: float, min_placeholder_areas: int
) -> DataFrame:
    """Return towers whose position is invalid or inconsistent with the rest of their area.

    ``fault`` is the first rule that matches:

    - missing: a coordinate is null or NaN;
    - placeholder: towers from at least ``min_placeholder_areas`` areas share this exact position;
    - swapped: the position is impossible or stray, but would be neither with lat and lon swapped;
    - impossible: the coordinates are out of range;
    - stray: it is over ``max_distance_km`` from the center of its area's densest one-degree cell.

    Placeholders are excluded when finding the densest cell. If two cells tie, the area's center is
    ambiguous, so none of its towers are flagged as stray or swapped.
    """
    towers = towers.select("seq", *AREA_KEYS, "lat", "lon")
    enriched = lookup_join(
        towers,
        _find_placeholder_positions(towers, min_placeholder_areas),
        ["lat", "lon"],
        "left",
    )
    enriched = lookup_join(
        enriched,
        _estimate_area_centers(enriched.filter(isnull("is_placeholder"))),
        AREA_KEYS,
        "left",
    )

    def is_near_area_center(lat, lon):
        is_near = (
            great_circle_km((lat, lon), ("home_lat", "home_lon")) <= max_distance_km
        )
        return coalesce(is_valid_position(lat, lon) & is_near, lit(False))

    fault = (
        when(isnull("lat") | isnull("lon") | isnan("lat") | isnan("lon"), "missing")
        .when(col("is_placeholder"), "placeholder")
        .when(is_near_area_center("lat", "lon"), None)
        .when(is_near_area_center("lon", "lat"), "swapped")
        .when(~is_valid_position(), "impossible")
        .when(isnotnull("home_lat"), "stray")
    )
    return enriched.select(*towers.columns, fault.alias("fault")).filter(
        isnotnull("fault")
    )


def find_position_jumps(reports: DataFrame, max_jump_km: float) -> DataFrame:
    """Return reports that place a tower over ``max_jump_km`` from its previously reported position.

    Reports are numbered across sorted ranges and self-joined to the previous row number. Unlike a
    window partitioned by tower, this spreads a frequently reported tower over many tasks.
    """
    sort_cols = [*TOWER_KEYS, "updated", "update_id"]
    valid_reports = reports.filter(
        has_tower_keys() & is_valid_position() & isnotnull("updated")
    )
    numbered = add_row_number(
        valid_reports.select(*sort_cols, "lat", "lon").distinct(), sort_cols, "place"
    )
    previous = numbered.select(
        *TOWER_KEYS,
        (col("place") + 1).alias("place"),
        *[col(name).alias(f"previous_{name}") for name in ("update_id", "lat", "lon")],
    )
    distance = great_circle_km(("lat", "lon"), ("previous_lat", "previous_lon"))
    return (
        numbered.join(previous, [*TOWER_KEYS, "place"])
        .select(
            *TOWER_KEYS,
            "update_id",
            "previous_update_id",
            distance.alias("distance_km"),
        )
        .filter(col("distance_km") > max_jump_km)
    )


def _estimate_area_centers(towers: DataFrame) -> DataFrame:
    """Return the center of each area's cell with the most distinct positions; omit tied areas."""
    positions = (
        towers.filter(is_valid_position())
        .select(*AREA_KEYS, "lat", "lon")
        .dropna()
        .distinct()
    )
    cell_counts = positions.groupBy(*AREA_KEYS, *grid_cell(1)).count()
    first_densest = F.min(struct(-col("count"), "grid_x", "grid_y")).alias("first")
    last_densest = F.max(struct("count", "grid_x", "grid_y")).alias("last")
    return (
        cell_counts.groupBy(*AREA_KEYS)
        .agg(first_densest, last_densest)
        .filter("first.grid_x = last.grid_x AND first.grid_y = last.grid_y")
        .select(
            *AREA_KEYS,
            (col("first.grid_y") + 0.5).alias("home_lat"),
            (col("first.grid_x") + 0.5).alias("home_lon"),
        )
    )


def _find_placeholder_positions(
    towers: DataFrame, min_placeholder_areas: int
) -> DataFrame:
    return (
        towers.groupBy("lat", "lon")
        .agg(
            (count_distinct(*AREA_KEYS) >= min_placeholder_areas).alias(
                "is_placeholder"
            )
        )
        .filter("is_placeholder")
    )
