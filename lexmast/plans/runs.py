"""Queries over stored clustering runs: cluster statistics, run comparisons, and plot data."""

from pyspark.sql import DataFrame, SparkSession

from lexmast.operators import agreement, plotting, runs
from lexmast.operators.outlines import compute_convex_hulls
from lexmast.plans.inputs import read_stored_points
from lexmast.sources.tables import read_table


def cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and coordinate sums of each stored cluster."""
    return runs.compute_cluster_sums(read_table(spark, data_dir, "cluster_points"))


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, coordinate sums and center of each stored cluster.

    Stored results contain only labelled points, so the centers are recomputed from them. Returns
    ``run_id``, ``cluster_id``, ``n_points``, ``sum_lat``, ``sum_lon``, ``lat`` and ``lon``. NaN
    values propagate.
    """
    return runs.cluster_means(read_table(spark, data_dir, "cluster_points"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, radius and nearest neighboring cluster of each stored cluster.

    An ``rms_radius`` or ``max_radius`` that is large relative to ``neighbor_distance`` means the
    cluster is poorly separated from cluster ``neighbor_id``.
    """
    return runs.profile_clusters(read_stored_points(spark, data_dir))


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii that contain 50% and 95% of each stored cluster's points.

    Unlike the maximum distance, ``radius_50`` and ``radius_95`` are robust to a few outliers.
    """
    return runs.estimate_radius_quantiles(read_stored_points(spark, data_dir), (50, 95))


def cluster_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find points unusually far from their cluster center, often towers with bad coordinates.

    Returns ``point_id``, the cluster keys, ``distance`` and the cluster's ``rms_radius``.
    """
    return runs.find_outliers(read_stored_points(spark, data_dir), factor)


def cluster_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality and convergence metrics for each stored run.

    Returns ``run_id``, ``n_points``, ``n_clusters``, ``sse``, ``n_misplaced`` and ``silhouette``.
    A run has converged only if ``n_misplaced`` is 0; otherwise another iteration would change it.
    """
    return runs.compute_quality_metrics(read_stored_points(spark, data_dir))


def cluster_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of runs over their shared positions.

    Returns ``run_a``, ``run_b``, the number of shared positions ``n_shared``, and
    ``adjusted_rand``, which is 1 for identical clusterings and about 0 for independent ones.
    """
    return agreement.run_agreement(read_stored_points(spark, data_dir))


def cluster_run_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster to the next run to show whether it persists, splits or disappears.

    Returns the cluster's ``n_positions``, the number of overlapping clusters in the next run
    (``n_successors``), and the ID and size of the largest overlap (``match_id``, ``n_matched``).
    """
    return agreement.match_clusters_across_runs(read_stored_points(spark, data_dir))


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered, color-coded plot series per cluster for each stored run.

    Returns the cluster keys, ``point_no``, ``series_idx``, ``color_slot``, ``lat`` and ``lon``.
    """
    points = read_table(spark, data_dir, "cluster_points").withColumnRenamed(
        "point_id", "seq"
    )
    return plotting.assign_plot_series(points, by=["run_id"])


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's convex hull vertices, to map clusters without plotting every point.

    Returns the cluster keys, ``corner_no``, and ``x`` and ``y`` in microdegrees.
    """
    return compute_convex_hulls(read_stored_points(spark, data_dir), runs.CLUSTER_KEYS)


def cluster_plot_raster(
    spark: SparkSession, data_dir: str, side: int = 1024
) -> DataFrame:
    """Rasterize each run's scatter plot, for results too large to plot point by point.

    Returns ``run_id``, ``x``, ``y``, the pixel's ``n_points``, and the ``cluster_id`` and
    ``color_slot`` of its topmost layer.
    """
    return plotting.rasterize(read_stored_points(spark, data_dir), side)


def cluster_plot_sample(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Sample each cluster at even intervals, so small clusters are as visible as large ones.

    Each sampled point has a ``weight``, the number of points it represents.
    """
    return plotting.sample_evenly(read_stored_points(spark, data_dir), size)
