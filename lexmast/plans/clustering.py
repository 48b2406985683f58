"""Clustering queries over the towers table. See ``operators.kmeans`` for seeded k-means semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit

from lexmast.functions.geo import (
    SPHERE,
    chord_to_km,
    distance_to,
    unit_vector,
    zero_if_negligible,
)
from lexmast.jobs import resumable_kmeans
from lexmast.operators import kmeans, mixture, model_choice, seeding, stand_ins
from lexmast.operators.farthest_first import farthest_first
from lexmast.operators.hierarchy import build_cluster_tree
from lexmast.operators.kmeans_groups import fit_per_group, replicate_seeds
from lexmast.operators.kmeans_trace import trace_convergence
from lexmast.operators.plotting import compute_series_extents
from lexmast.operators.runs import get_latest_centers, join_centers
from lexmast.operators.sizing import Rows, to_dataframe, collect_if_small
from lexmast.operators.towers import (
    AREA_KEYS,
    is_lte,
    compute_radio_mix,
    select_points,
    select_seeds,
)
from lexmast.plans.inputs import (
    EXPORT_NETWORKS,
    N_SEEDS,
    STUDY_NETWORKS,
    read_clean_towers,
    read_complete_towers,
    read_located_towers,
    read_stored_points,
)
from lexmast.scratch import new_scratch_path
from lexmast.sources import cluster_csv
from lexmast.sources.lines import ANY_FILE_COUNT
from lexmast.sources.tables import create_table, overwrite_table

_NOISE_KM = 1e-6


def nearest_center(
    spark: SparkSession, data_dir: str, k: int | None = N_SEEDS
) -> DataFrame:
    """Assign each non-LTE tower to the nearest of the first k LTE towers.

    Returns ``seq``, ``cluster_id`` (the LTE tower's cell) and ``distance``. If no distance is
    finite, ``cluster_id`` is -1 and ``distance`` is null.
    """
    towers = read_complete_towers(spark, data_dir)
    points = select_points(towers).select("seq", "lat", "lon")
    return kmeans.label(points, select_seeds(towers, k)).drop("lat", "lon")


def kmeans_centers(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = EXPORT_NETWORKS,
    k: int | None = N_SEEDS,
    iterations: int = 10,
) -> DataFrame:
    """Compute cluster centers with seeded k-means.

    Returns ``cluster_id``, ``lat``, ``lon`` and ``n_points``, the cluster size in the last
    iteration. As in the file-based job, NaN and out-of-range coordinates are not filtered out.
    """
    towers = read_complete_towers(spark, data_dir)
    centers = kmeans.fit(
        select_points(towers, networks), select_seeds(towers, k), iterations
    )
    return centers.drop("weight")


def kmeans_weighted(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    k: int | None = N_SEEDS,
    iterations: int = 10,
) -> DataFrame:
    """Compute k-means centers with each tower weighted by its number of measurements.

    Towers with few measurements have less accurate positions, so they get a lower weight, with a
    minimum of 1. Returns the columns of ``kmeans_centers`` plus the total ``weight``.
    """
    towers = read_clean_towers(spark, data_dir)
    points = select_points(towers, networks).withColumn(
        "weight", greatest("samples", lit(1))
    )
    return kmeans.fit(points, select_seeds(towers, k), iterations, weight="weight")


def kmeans_great_circle(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    k: int | None = N_SEEDS,
    iterations: int = 10,
) -> DataFrame:
    """Label towers using k-means with great-circle distance, which wraps across the antimeridian.

    Euclidean distance in degrees overstates east-west distances away from the equator. Returns
    ``seq``, ``cluster_id`` and ``distance_km``.
    """
    towers = read_clean_towers(spark, data_dir)
    points = (
        select_points(towers, networks)
        .withColumns(unit_vector())
        .select("seq", *SPHERE.axes)
    )
    seeds = select_seeds(towers, k).withColumns(unit_vector())
    centers = kmeans.fit(points, seeds, iterations, space=SPHERE)
    distance_km = zero_if_negligible(chord_to_km(col("distance")), _NOISE_KM).alias(
        "distance_km"
    )
    return kmeans.label(points, centers, space=SPHERE).select(
        "seq", "cluster_id", distance_km
    )


def kmeans_per_network(
    spark: SparkSession, data_dir: str, k: int = N_SEEDS, iterations: int = 10
) -> DataFrame:
    """Label towers using one k-means model per network code, sharing seeds and passes over the data.

    The labels match those from running a separate job per code. Returns ``seq``, ``net`` and
    ``cluster_id``.
    """
    towers = read_clean_towers(spark, data_dir)
    points = select_points(towers).select("seq", "net", "lat", "lon")
    seeds = replicate_seeds(points.select("net").distinct(), select_seeds(towers, k))
    centers = kmeans.fit(points, seeds, iterations, by="net")
    return kmeans.label(points, centers, by="net").select("seq", "net", "cluster_id")


def kmeans_per_area(
    spark: SparkSession, data_dir: str, k: int = 8, iterations: int = 10
) -> DataFrame:
    """Compute k-means centers independently for each location area of each network.

    Each area is seeded with its own first k LTE towers. Returns ``mcc``, ``net``, ``area`` and the
    columns of ``kmeans_centers``. An area with no LTE towers has a single center with ID -1.
    """
    towers = read_clean_towers(spark, data_dir).dropna(subset=AREA_KEYS)
    points = select_points(towers).select(*AREA_KEYS, "lat", "lon")
    seeds = select_seeds(towers, k, per=AREA_KEYS)
    return fit_per_group(points, seeds, AREA_KEYS, iterations).drop("weight")


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    ks: Sequence[int] = (100, 500, 1000),
    iterations: int = 100,
) -> DataFrame:
    """Compare clustering quality on the same towers for several values of k.

    Returns ``k``, ``n_clusters`` (the number of non-empty clusters), ``largest`` (the maximum
    cluster size) and ``sse`` (the sum of squared distances to the centers).
    """
    towers = read_clean_towers(spark, data_dir)
    seeds = select_seeds(towers, max(ks))
    return model_choice.sweep_k(select_points(towers, networks), seeds, ks, iterations)


def kmeans_round_trace(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    k: int = N_SEEDS,
    iterations: int = 100,
) -> DataFrame:
    """Report per-iteration convergence metrics, to show how many iterations k-means needs.

    Returns ``round_no`` (the iteration), ``n_centers``, ``n_moved`` (the number of reassigned
    points) and ``sse`` (the sum of squared distances to the updated centers).
    """
    towers = read_clean_towers(spark, data_dir)
    metrics = trace_convergence(
        select_points(towers, networks), select_seeds(towers, k), iterations
    )
    return metrics.withColumnRenamed("iteration", "round_no")


def kmeans_resume(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    k: int | None = N_SEEDS,
    iterations: int = 500,
    state_path: str | None = None,
    pause_after: int = 3,
) -> DataFrame:
    """Run a long k-means job, pausing it once and resuming from its saved state.

    Returns the columns of ``kmeans_centers``. Rerunning with the same ``state_path`` also resumes
    the job after a crash.
    """
    towers = read_clean_towers(spark, data_dir)
    job_args = (
        select_points(towers, networks),
        select_seeds(towers, k),
        state_path or new_scratch_path(spark, "kmeans-state"),
        iterations,
        {"data_dir": data_dir, "networks": sorted(networks), "k": k},
    )
    resumable_kmeans.run(*job_args, stop_after=pause_after)
    return resumable_kmeans.run(*job_args).drop("weight")


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = EXPORT_NETWORKS,
    iterations: int = 10,
) -> DataFrame:
    """Refit k-means on the current towers, starting from the centers of the latest stored run.

    Cluster IDs stay stable for downstream consumers. Returns the columns of ``kmeans_centers`` plus
    each center's ``shift`` in degrees. An empty cluster has zero points and a null position.
    """
    initial_centers = collect_if_small(
        get_latest_centers(read_stored_points(spark, data_dir))
    )
    points = select_points(read_located_towers(spark, data_dir), networks)
    centers = kmeans.fit(points, initial_centers, iterations)
    return (
        to_dataframe(spark, initial_centers)
        .toDF("cluster_id", "start_lat", "start_lon")
        .join(centers, "cluster_id", "left")
        .withColumn("shift", zero_if_negligible(distance_to("start_lat", "start_lon")))
        .select("cluster_id", "lat", "lon", "n_points", "shift")
        .fillna(0, ["n_points"])
    )


def cluster_radio_mix(
    spark: SparkSession, data_dir: str, k: int | None = N_SEEDS, iterations: int = 10
) -> DataFrame:
    """Cluster the towers of all networks and break down each cluster by radio technology.

    This shows where older technologies still dominate. Returns ``cluster_id``, ``radio``,
    ``n_points``, ``n_networks`` and the technology's ``share`` of the cluster.
    """
    towers = read_clean_towers(spark, data_dir)
    points = select_points(towers).select("radio", "mcc", "net", "lat", "lon")
    centers = kmeans.fit(points, select_seeds(towers, k), iterations)
    return compute_radio_mix(kmeans.label(points, centers))


def cluster_map_job(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = STUDY_NETWORKS,
    k: int | None = N_SEEDS,
    iterations: int = 10,
    csv_path: str | None = None,
) -> DataFrame:
    """Export a clustering to CSV and compute each plot series' size, extent and color from it.

    Returns ``cluster_id``, ``n_points``, the bounding box, ``series_idx`` (in order of first
    appearance in the files) and ``color_slot``.
    """
    towers = read_clean_towers(spark, data_dir)
    csv_path = csv_path or new_scratch_path(spark, "clusters")
    points = select_points(towers, networks).select("lat", "lon")
    centers = kmeans.fit(points, select_seeds(towers, k), iterations)
    cluster_csv.write(kmeans.label(points, centers), csv_path, ANY_FILE_COUNT)
    return compute_series_extents(cluster_csv.scan(spark, csv_path, id_type="long"))


def farthest_first_seeds(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Select LTE towers as seeds by farthest-first traversal instead of export order.

    Returns ``pick_no``, the tower's ``seq``, ``cell`` and position, and its ``distance`` to the
    nearest previously selected seed.
    """
    candidates = read_clean_towers(spark, data_dir).filter(is_lte())
    return farthest_first(candidates.select("seq", "cell", "lat", "lon"), k)


def approx_kmeans(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Label towers using centers fitted on a coreset: one pass to build it and one to label.

    This trades some accuracy to avoid iterating over all towers. Returns ``seq``, ``cluster_id``,
    ``center_lat`` and ``center_lon``.
    """
    points = _read_all_points(spark, data_dir)
    coreset = stand_ins.build_coreset(points, stand_ins.get_coreset_size(k))
    return _label_with_centers(points, stand_ins.fit_coreset(coreset, k))


def kmeans_free_seeds(
    spark: SparkSession,
    data_dir: str,
    k: int = 100,
    iterations: int = 10,
    centers_path: str | None = None,
) -> DataFrame:
    """Fit k-means on all points without LTE seeds, save the centers for reuse and label the points.

    The ``k`` initial centers are sampled from all points with k-means||. Returns the columns of
    ``approx_kmeans``. The ``cell_label`` job applies the saved centers to later exports.
    """
    points = _read_all_points(spark, data_dir)
    seeds = stand_ins.fit_coreset(seeding.sample_candidates(points, k).toArrow(), k)
    centers = kmeans.fit(points, seeds, iterations)
    saved_centers = overwrite_table(
        centers, centers_path or new_scratch_path(spark, "centers")
    )
    return _label_with_centers(points, saved_centers)


def cluster_count_choice(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (4, 5, 6, 7, 8, 16, 32, 100, 500, 1000),
    iterations: int = 10,
) -> DataFrame:
    """Score several values of k for quality and stability on held-out towers, and mark the best.

    Returns one row per ``k``. See ``model_choice.cross_validate`` for the metrics.
    """
    return model_choice.cross_validate(
        _read_all_points(spark, data_dir), ks, iterations
    )


def cluster_hierarchy(
    spark: SparkSession,
    data_dir: str,
    country_degrees: float = 5.0,
    min_split: int = 50,
    min_radius: float = 0.005,
    iterations: int = 3,
    leaves_path: str | None = None,
) -> DataFrame:
    """Cluster all towers hierarchically, from countries down to neighborhoods.

    A map can render the nodes at the ``level`` matching its zoom, plus any shallower leaves.
    Returns ``parent_id``, ``node_id``, ``n_towers``, the center, ``rms_radius``, the bounding box
    and ``is_leaf``. Each tower's leaf assignment is written to the new directory ``leaves_path``.
    See ``build_cluster_tree`` for the splitting rules.
    """
    towers = read_located_towers(spark, data_dir)
    tree = build_cluster_tree(
        towers, country_degrees, min_split, min_radius, iterations
    )
    create_table(tree.leaves, leaves_path or new_scratch_path(spark, "leaves"))
    return tree.nodes


def tower_soft_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 32,
    iterations: int = 20,
    min_probability: float = 0.01,
    ellipses_path: str | None = None,
) -> DataFrame:
    """Compute each tower's membership probabilities under a mixture model seeded with LTE towers.

    Returns ``seq``, the most likely ``cluster_id`` and its ``probability``, the ``memberships`` of
    at least ``min_probability``, and ``rest``, the remaining probability mass. A low probability
    indicates a tower between clusters. The fitted components (ellipses) are written to the new
    directory ``ellipses_path``.
    """
    towers = read_clean_towers(spark, data_dir)
    points = select_points(towers).select("seq", "lat", "lon")
    components = mixture.fit(
        points, kmeans.fit(points, select_seeds(towers, k)), iterations
    )
    saved_components = create_table(
        components, ellipses_path or new_scratch_path(spark, "ellipses")
    )
    top_membership = get("memberships", 0)
    return mixture.add_memberships(points, saved_components, min_probability).select(
        "seq",
        top_membership["cluster_id"].alias("cluster_id"),
        top_membership["probability"].alias("probability"),
        "memberships",
        "rest",
    )


def _read_all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_points(read_located_towers(spark, data_dir)).select(
        "seq", "lat", "lon"
    )


def _label_with_centers(points: DataFrame, centers: Rows) -> DataFrame:
    centers = collect_if_small(centers)
    labelled = kmeans.label(points, centers)
    with_centers = join_centers(
        labelled, to_dataframe(points.sparkSession, centers), ["cluster_id"]
    )
    return with_centers.select("seq", "cluster_id", "center_lat", "center_lon")
