"""Queries over the tower table: clustering inputs, summaries, and distance to LTE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmast.jobs import tower_ingest
from lexmast.jobs.tower_history import TowerHistory
from lexmast.jobs.tower_upsert import TowerTable
from lexmast.operators import coverage, towers
from lexmast.operators.coverage_map import coverage_map
from lexmast.operators.position_audit import find_position_faults, find_position_jumps
from lexmast.operators.regions import find_dense_regions
from lexmast.operators.upgrade_plan import build_upgrade_plan
from lexmast.plans.inputs import (
    EXPORT_NETWORKS,
    N_SEEDS,
    read_clean_towers,
    read_complete_towers,
    read_located_towers,
)
from lexmast.scratch import new_scratch_path
from lexmast.sources.tables import create_table, read_table


def network_filter(
    spark: SparkSession, data_dir: str, networks: Sequence[int] = EXPORT_NETWORKS
) -> DataFrame:
    """Filter towers to the given networks. An empty list keeps all networks."""
    filtered = towers.filter_by_networks(
        read_complete_towers(spark, data_dir), networks
    )
    return filtered.select("seq", "radio", "net", "cell", "lon", "lat")


def tower_points(
    spark: SparkSession, data_dir: str, networks: Sequence[int] = EXPORT_NETWORKS
) -> DataFrame:
    """Select the points to cluster: the positions of non-LTE towers in the given networks."""
    points = towers.select_points(read_complete_towers(spark, data_dir), networks)
    return points.select("seq", "lat", "lon")


def tower_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all LTE towers as initial centers, using ``cell`` as the cluster ID."""
    return towers.select_seeds(read_complete_towers(spark, data_dir))


def first_k_seeds(spark: SparkSession, data_dir: str, k: int = N_SEEDS) -> DataFrame:
    """Select the first ``k`` LTE towers in the export as initial centers."""
    return towers.select_seeds(read_complete_towers(spark, data_dir), k)


def tower_split(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[int] = EXPORT_NETWORKS,
    k: int | None = N_SEEDS,
) -> DataFrame:
    """Return the seeds and points for a clustering run in a single DataFrame.

    Returns ``seq``, ``role``, ``cluster_id`` (null for points), ``lat`` and ``lon``. An empty
    network list keeps all points. If ``k`` is None, every LTE tower is a seed.
    """
    return towers.split(read_complete_towers(spark, data_dir), networks, k)


def tower_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seeds and points per network and country, to help choose a run's networks and k.

    ``scope`` is the rollup level: network, country or all. ``n_lte_cells`` is the number of
    distinct seed IDs, which is an upper bound on the number of clusters.
    """
    return towers.summarize_networks(read_table(spark, data_dir, "towers"))


def seed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell IDs shared by multiple LTE towers, whose clusters would merge after one iteration.

    Returns ``cell``, ``n_towers``, ``n_networks``, ``first_seq`` and ``span``, the bounding box
    diagonal in degrees. The larger the span, the farther the merged center is from those towers.
    """
    return towers.find_seed_id_collisions(read_clean_towers(spark, data_dir))


def tower_position_faults(
    spark: SparkSession, data_dir: str, stray_km: float = 300.0, pile_areas: int = 10
) -> DataFrame:
    """Find towers with missing, placeholder, swapped, invalid or outlier coordinates.

    Returns each tower's ``seq``, area, position and ``fault``. Excluding these towers prevents them
    from skewing centers or forming spurious clusters.
    """
    return find_position_faults(
        read_table(spark, data_dir, "towers"), stray_km, pile_areas
    )


def tower_position_jumps(
    spark: SparkSession, data_dir: str, jump_km: float = 35.0
) -> DataFrame:
    """Find reports that move a tower beyond a cell's range, indicating a relocation or an error.

    Returns the tower keys, ``update_id``, ``previous_update_id`` and ``distance_km``.
    """
    return find_position_jumps(read_table(spark, data_dir, "tower_updates"), jump_km)


def tower_density_grid(
    spark: SparkSession, data_dir: str, zooms: Sequence[int] = (0, 2, 4, 6)
) -> DataFrame:
    """Count LTE and non-LTE towers per grid square at each zoom level.

    Shows the distribution of seeds and points without plotting each one. Returns ``zoom``,
    ``grid_x``, ``grid_y``, ``n_lte`` and ``n_other``.
    """
    return towers.compute_density_grid(read_located_towers(spark, data_dir), zooms)


def tower_dense_regions(
    spark: SparkSession,
    data_dir: str,
    squares_per_degree: int = 32,
    min_towers: int = 5,
) -> DataFrame:
    """Find built-up regions of arbitrary shape using density-based clustering.

    Requires neither k nor seeds. Returns one row per dense grid square, with ``n_towers``,
    ``region_towers``, and the region's minimum grid square as ``region_x`` and ``region_y``.
    """
    return find_dense_regions(
        read_located_towers(spark, data_dir), squares_per_degree, min_towers
    )


def tower_csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each raw export the clustering job rejects, by reason.

    Returns ``file_id``, ``outcome`` (a ``tower_csv.parse_lines`` outcome, or header), ``n_lines``,
    and ``first_line_no``, the first line with that outcome.
    """
    return tower_ingest.report_lines(read_table(spark, data_dir, "tower_lines"))


def tower_upsert(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert the report feed into the export and return the latest record for each tower.

    ``outcome`` indicates whether a tower was inserted, updated or kept. The stored table has all
    columns; see ``TowerTable``. Rerunning with the same ``table_path`` merges whichever of the two
    source tables has changed.
    """
    table = TowerTable(spark, table_path or new_scratch_path(spark, "towers"))
    table.load_export(read_table(spark, data_dir, "towers"))
    table.apply_updates(read_table(spark, data_dir, "tower_updates"))
    return table.read().select(
        *towers.TOWER_KEYS, "lon", "lat", "samples", "updated", "outcome"
    )


def nearest_lte_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest LTE tower in any network for each non-LTE tower.

    Returns ``seq``, ``lte_seq`` and the planar ``distance`` in degrees. The search radius is
    unbounded, and ties are broken by lowest ``seq``.
    """
    return coverage.nearest_lte(read_located_towers(spark, data_dir))


def approx_nearest_lte(
    spark: SparkSession, data_dir: str, slack: float = 0.005
) -> DataFrame:
    """Find an approximate nearest LTE tower for each non-LTE tower.

    The schema matches ``nearest_lte_tower``. A match may be up to ``slack`` degrees farther away
    than the true nearest tower, which greatly reduces the candidates to search in dense cities.
    """
    return coverage.nearest_lte(read_located_towers(spark, data_dir), slack)


def nearest_three_lte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest LTE towers in the same network for each non-LTE tower.

    These are the tower's handover candidates. Returns ``seq``, ``place``, ``lte_seq`` and
    ``distance``. Networks with fewer than three LTE towers produce fewer rows.
    """
    return coverage.nearest_lte_in_network(read_located_towers(spark, data_dir), 3)


def lte_tower_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-LTE towers in the same network that have each LTE tower as their nearest.

    Returns ``lte_seq``, ``n_points``, their total ``samples`` as a proxy for usage, and
    ``max_distance``. LTE towers with no assigned towers are included.
    """
    return coverage.lte_load(read_located_towers(spark, data_dir))


def lte_coverage_gaps(
    spark: SparkSession, data_dir: str, reach_km: float = 10.0
) -> DataFrame:
    """Find non-LTE towers with no LTE tower of the same network within ``reach_km``.

    Uses great-circle distance. Returns ``seq``, ``mcc``, ``net``, ``lat`` and ``lon``.
    """
    return coverage.coverage_gaps(read_located_towers(spark, data_dir), reach_km)


def lte_upgrade_plan(
    spark: SparkSession, data_dir: str, reach_km: float = 10.0
) -> DataFrame:
    """Select the towers each network should upgrade for full LTE coverage, largest gain first.

    Returns ``mcc``, ``net``, ``pick_no``, the tower's ``seq`` and position, the number of
    ``lte_coverage_gaps`` it newly covers (``n_closed``), and the number still uncovered in the
    network (``n_left``).
    """
    return build_upgrade_plan(lte_coverage_gaps(spark, data_dir, reach_km), reach_km)


def lte_rollout_timeline(
    spark: SparkSession, data_dir: str, reach_km: float = 10.0
) -> DataFrame:
    """Compute each network's cumulative LTE coverage by year, starting from its first tower.

    Returns ``mcc``, ``net``, ``year``, and counts of the towers created by that year: ``n_lte``
    (LTE), ``n_points`` (non-LTE) and ``n_covered`` (non-LTE within the network's LTE coverage).
    """
    return coverage.rollout_timeline(read_located_towers(spark, data_dir), reach_km)


def tower_coverage_map(
    spark: SparkSession, data_dir: str, squares_per_degree: int = 64
) -> DataFrame:
    """Build a coverage grid for each network from each tower's estimated range.

    Returns ``mcc``, ``net``, ``grid_x``, ``grid_y``, and the counts of towers covering the square's
    center, ``n_lte`` and ``n_other``. Squares with only non-LTE coverage are rollout candidates.
    """
    return coverage_map(read_located_towers(spark, data_dir), squares_per_degree)


def tower_history_job(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    versions_path: str | None = None,
) -> DataFrame:
    """Build the version history (SCD Type 2) of every tower from the export and the report feed.

    Returns the tower keys, ``valid_from``, ``valid_to`` (null for the current version), position
    and ``samples``. The versions are written with all columns to ``versions_path``, which must be a
    new directory. Open ``table_path`` with ``TowerHistory`` to add reports or run point-in-time
    queries.
    """
    history = TowerHistory(
        spark, table_path or new_scratch_path(spark, "tower-history")
    )
    history.load_export(read_table(spark, data_dir, "towers"))
    history.apply_updates(read_table(spark, data_dir, "tower_updates"))
    versions = create_table(
        history.versions(), versions_path or new_scratch_path(spark, "tower-versions")
    )
    return versions.select(
        *towers.TOWER_KEYS, "valid_from", "valid_to", "lon", "lat", "samples"
    )
