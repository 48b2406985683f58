"""Geospatial expressions on the ``lat`` and ``lon`` columns, which are in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

# Distances in degrees below this are floating-point noise from averaging identical positions.
DISTANCE_EPSILON = 1e-9


class CoordinateSpace(NamedTuple):
    """The coordinate columns used to compute Euclidean distance.

    With ``unit_length``, positions are unit vectors and means are renormalized to length one.
    """

    axes: tuple[str, ...]
    unit_length: bool = False


PLANE = CoordinateSpace(("lat", "lon"))
SPHERE = CoordinateSpace(("x", "y", "z"), unit_length=True)


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that latitude and longitude are in range; never true for null or NaN."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def length(d_lat: Column, d_lon: Column) -> Column:
    """Return the Euclidean norm of a displacement, in degrees."""
    return sqrt(d_lat * d_lat + d_lon * d_lon)


def distance_to(lat: str, lon: str) -> Column:
    """Return the planar distance from the row's position to the position in the given columns."""
    return length(col("lat") - col(lat), col("lon") - col(lon))


def zero_if_negligible(distance: Column, threshold: float = DISTANCE_EPSILON) -> Column:
    """Return the distance, or 0 if it is below ``threshold``."""
    return when(distance < threshold, 0.0).otherwise(distance)


def bounding_box_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's positions."""
    return [
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    ]


def grid_cell(cells_per_degree: Column | float) -> list[Column]:
    """Return ``grid_x`` and ``grid_y`` of the grid cell that contains the position."""
    return [
        floor(col("lon") * cells_per_degree).cast("int").alias("grid_x"),
        floor(col("lat") * cells_per_degree).cast("int").alias("grid_y"),
    ]


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert a position to ``SPHERE``, where chord length preserves great-circle ordering."""
    phi, lam = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length in ``SPHERE`` to great-circle distance in km; null for null input."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))


def great_circle_km(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Return the haversine distance in km between two (latitude, longitude) column pairs."""
    lat_term, lon_term = (sin(radians(col(a) - col(b)) / 2) for a, b in zip(start, end))
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    return chord_to_km(2 * sqrt(lat_term**2 + cos_lat_product * lon_term**2))
