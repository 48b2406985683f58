"""Statistics for stored clustering runs (``run_id``, ``cluster_id``, ``lat`` and ``lon`` rows).

Stored results contain only labelled points, so each center is recomputed as the mean of its points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lexmast.functions.geo import DISTANCE_EPSILON, distance_to, zero_if_negligible
from lexmast.functions.sums import stable_mean
from lexmast.operators.joins import lookup_join
from lexmast.operators.nearest import MATCHES, find_nearest_sites
from lexmast.operators.sizing import coalesce_large_scan
from lexmast.scratch import checkpoint

CLUSTER_KEYS = ("run_id", "cluster_id")

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_cluster_sums(
    points: DataFrame, keys: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Compute ``n_points``, ``sum_lat`` and ``sum_lon`` for each cluster."""
    return points.groupBy(*keys).agg(
        count("*").alias("n_points"),
        F.sum("lat").alias("sum_lat"),
        F.sum("lon").alias("sum_lon"),
    )


def cluster_means(points: DataFrame, keys: Sequence[str] = CLUSTER_KEYS) -> DataFrame:
    """Return the result of ``compute_cluster_sums`` with the mean ``lat`` and ``lon`` added."""
    return compute_cluster_sums(points, keys).withColumns(
        {axis: col(f"sum_{axis}") / col("n_points") for axis in ("lat", "lon")}
    )


def mean_position() -> list[Column]:
    """Return aggregate expressions for a group's mean ``lat`` and ``lon``."""
    return [stable_mean("lat").alias("lat"), stable_mean("lon").alias("lon")]


def rms_radius() -> Column:
    """Return an aggregate expression for the root mean square distance to a group's center."""
    return sqrt(var_pop("lat") + var_pop("lon")).alias("rms_radius")


def get_latest_centers(points: DataFrame) -> DataFrame:
    """Return the cluster centers of the run with the highest ``run_id``."""
    latest_run = points.filter(col("run_id") == points.agg(F.max("run_id")).scalar())
    return latest_run.groupBy("cluster_id").agg(*mean_position())


def join_centers(
    points: DataFrame, centers: DataFrame, keys: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Join each point to its cluster center, adding ``center_lat`` and ``center_lon``."""
    centers = centers.withColumnsRenamed({"lat": "center_lat", "lon": "center_lon"})
    return lookup_join(points, centers, keys)


def profile_clusters(points: DataFrame) -> DataFrame:
    """Compute each cluster's size, radii and nearest neighbor (by center) within its run."""
    centers = _compute_centers(points)
    distance = zero_if_negligible(col("distance"))
    radii = (
        _add_center_distance(points, centers)
        .groupBy(*CLUSTER_KEYS)
        .agg(
            count("*").alias("n_points"),
            sqrt(avg(distance * distance)).alias("rms_radius"),
            F.max(distance).alias("max_radius"),
        )
    )
    neighbors = _add_nearest_other_center(centers, centers).select(
        *CLUSTER_KEYS,
        col("other.id").alias("neighbor_id"),
        col("other.distance").alias("neighbor_distance"),
    )
    return radii.join(neighbors, list(CLUSTER_KEYS))


def estimate_radius_quantiles(
    points: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the distance to each cluster's center as ``radius_<percentile>``."""
    radii = percentile_approx(
        "distance", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _add_center_distance(coalesce_large_scan(points), _compute_centers(points))
        .groupBy(*CLUSTER_KEYS)
        .agg(
            count("*").alias("n_points"),
            *[
                radii[i].alias(f"radius_{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_outliers(points: DataFrame, factor: float) -> DataFrame:
    """Return points farther from their center than ``factor`` times the cluster's RMS radius."""
    return (
        _add_center_distance(points, _compute_centers(points, rms_radius()))
        .filter(col("distance") - factor * col("rms_radius") > DISTANCE_EPSILON)
        .select("point_id", *CLUSTER_KEYS, "distance", "rms_radius")
    )


def compute_quality_metrics(points: DataFrame) -> DataFrame:
    """Compute each run's SSE, simplified silhouette and count of points nearer another center."""
    points = points.select(*CLUSTER_KEYS, "lat", "lon")
    centers = _compute_centers(points)
    own_dist = zero_if_negligible(col("distance"))
    other_dist = col("other.distance")
    margin = try_divide(other_dist - own_dist, greatest(own_dist, other_dist))
    silhouette = when(own_dist == other_dist, 0.0).otherwise(margin)
    return (
        _add_nearest_other_center(_add_center_distance(points, centers), centers)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_points"),
            count_distinct("cluster_id").alias("n_clusters"),
            F.sum(own_dist * own_dist).alias("sse"),
            count_if(own_dist - other_dist > DISTANCE_EPSILON).alias("n_misplaced"),
            avg(silhouette).alias("silhouette"),
        )
    )


def _compute_centers(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    return checkpoint(points.groupBy(*CLUSTER_KEYS).agg(*mean_position(), *extra_aggs))


def _add_center_distance(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each point's ``distance`` to its assigned center."""
    distance = distance_to("center_lat", "center_lon")
    return join_centers(points, centers).withColumn("distance", distance)


def _add_nearest_other_center(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add an ``other`` struct for the nearest center of a different cluster in the same run."""
    matched = find_nearest_sites(
        df, centers, 2, "cluster_id", by="run_id", zero_below=DISTANCE_EPSILON
    )
    other_matches = F.filter(MATCHES, lambda match: match["id"] != col("cluster_id"))
    return matched.withColumn("other", get(other_matches, 0))
