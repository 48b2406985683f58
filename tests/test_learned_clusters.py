"""Test clustering algorithms with no unique expected result, using invariants and synthetic clusters."""

import numpy as np
import pyarrow as pa
import pytest

from lexmast.operators import kmeans, mixture, stand_ins
from lexmast.operators.farthest_first import farthest_first
from lexmast.operators.towers import select_points
from lexmast.plans import clustering
from lexmast.plans.inputs import read_clean_towers, read_located_towers
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, rows_of

TOWN_CENTERS = np.array(
    [(50.0, 10.0), (40.0, -3.0), (60.0, 25.0), (-20.0, -55.0), (35.0, 30.0)]
)


def make_points_df(spark, positions):
    columns = {
        "seq": np.arange(len(positions)),
        "lat": positions[:, 0],
        "lon": positions[:, 1],
    }
    return spark.createDataFrame(pa.table(columns))


def sample_near_towns(n):
    rng = np.random.default_rng(1)
    return TOWN_CENTERS[rng.integers(0, len(TOWN_CENTERS), n)] + rng.normal(
        0, 0.3, (n, 2)
    )


def write_towers_dataset(path, positions, n_lte=0):
    towers = [
        {"seq": seq, "radio": "LTE" if seq < n_lte else "GSM", "net": 1, "cell": seq}
        | {"lat": lat, "lon": lon}
        for seq, (lat, lon) in enumerate(positions.tolist())
    ]
    return made_up.write_data_dir(path / "data", towers=towers)


def get_positions_and_clustering_error(spark, data_dir, query):
    """Return the point positions and the sum of squared distances to their assigned centers.

    Also assert that there are at most 100 centers and that each point is assigned to the nearest.
    """
    points = (
        select_points(read_located_towers(spark, data_dir)).toArrow().sort_by("seq")
    )
    labels = query(spark, data_dir).toArrow().sort_by("seq")
    positions = np.column_stack((points["lat"], points["lon"]))
    assigned_centers = np.column_stack((labels["center_lat"], labels["center_lon"]))
    centers = np.unique(assigned_centers, axis=0)
    distances = np.linalg.norm(positions - assigned_centers, axis=1)
    assert labels["seq"] == points["seq"]
    assert len(centers) == len(labels["cluster_id"].unique()) <= 100
    assert np.all(
        distances
        <= brute_force.pairwise_distances(positions, centers).min(axis=1) + 1e-9
    )
    return positions, np.sum(distances**2)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_coreset_kmeans_error_is_comparable_to_full_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    positions, error = get_positions_and_clustering_error(
        spark, data_dir, clustering.approx_kmeans
    )
    baseline_centers = brute_force.lloyd(positions, positions[:100], 10)
    assert error <= 1.25 * brute_force.squared_error(positions, baseline_centers)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_automatic_seeding_error_is_comparable_to_farthest_first(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    positions, error = get_positions_and_clustering_error(
        spark, data_dir, clustering.kmeans_free_seeds
    )
    seeds = positions[brute_force.farthest_first(positions, 100)]
    baseline_centers = brute_force.lloyd(positions, seeds, 10)
    assert error <= 2 * brute_force.squared_error(positions, baseline_centers)


@pytest.mark.parametrize(
    "query", [clustering.approx_kmeans, clustering.kmeans_free_seeds]
)
def test_few_distinct_positions_each_get_a_center(spark, tmp_path, query):
    positions = [(50.6 + i * 1e-6, 11.2) for i in range(50)] + [
        (-i, 3.0 * i) for i in range(50)
    ]
    towers = [
        {"seq": i, "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(positions * 50)
    ]
    _, error = get_positions_and_clustering_error(
        spark, made_up.write_data_dir(tmp_path, towers=towers), query
    )
    assert error < 1e-18


def test_learned_centers_are_saved(spark, awkward_dir, tmp_path):
    labels = clustering.kmeans_free_seeds(
        spark, awkward_dir, k=5, centers_path=str(tmp_path)
    )
    assigned_centers = labels.drop("seq").distinct().collect()
    assert set(assigned_centers) == set(
        spark.read.parquet(str(tmp_path))["cluster_id", "lat", "lon"].collect()
    )


def test_coreset_has_requested_size_and_preserves_total_weight_and_mean(spark):
    positions = sample_near_towns(5_000)
    coreset = stand_ins.build_coreset(
        make_points_df(spark, positions).repartition(70), size=20
    )
    weights, *coords = np.array(coreset.columns)
    assert len(weights) == 20 and weights.sum() == 5_000
    assert np.average(coords, axis=1, weights=weights) == pytest.approx(
        positions.mean(axis=0)
    )


@pytest.mark.parametrize("lattice", [4, 1000])
def test_farthest_first_is_exact_across_partitions(spark, lattice):
    positions = np.random.default_rng(2).integers(0, lattice, (4_000, 2)).astype(float)
    seeds = (
        farthest_first(make_points_df(spark, positions).repartition(6), 25)
        .orderBy("pick_no")
        .collect()
    )
    assert [seed.seq for seed in seeds] == brute_force.farthest_first(positions, 25)


@pytest.mark.parametrize(
    ("query", "options", "n_seeds"),
    [
        (clustering.kmeans_free_seeds, {"k": 3_000}, 3_000),
        (clustering.cluster_count_choice, {"ks": [3_000]}, 9_000),
    ],
)
def test_fit_receives_requested_number_of_seeds(
    spark, tmp_path, monkeypatch, query, options, n_seeds
):
    def fake_fit(points, seeds, *_, **__):
        raise InterruptedError(len(seeds.group_by(["lat", "lon"]).aggregate([])))

    monkeypatch.setattr(kmeans, "fit", fake_fit)
    with pytest.raises(InterruptedError, match=f"^{n_seeds}$"):
        query(
            spark, write_towers_dataset(tmp_path, sample_near_towns(10_000)), **options
        )


def test_cross_validation_finds_true_cluster_count(spark, tmp_path):
    scores = clustering.cluster_count_choice(
        spark, write_towers_dataset(tmp_path, sample_near_towns(1_500))
    )
    scores = scores.orderBy("k").collect()
    assert {100, 500, 1_000} < {row.k for row in scores}
    (best,) = [row for row in scores if row.chosen]
    assert (best.k, best.n_held_out, best.stability) == (5, 1_500, 1.0)
    assert best.held_out_error == pytest.approx(2 * 0.3**2, rel=0.1)
    assert scores == sorted(scores, key=lambda row: -row.held_out_error)


def test_hierarchy_recovers_top_level_clusters_and_assigns_each_tower_to_a_leaf(
    spark, tmp_path
):
    positions = sample_near_towns(2_000)
    leaves_path = str(tmp_path / "leaves")
    nodes = clustering.cluster_hierarchy(
        spark, write_towers_dataset(tmp_path, positions), leaves_path=leaves_path
    )
    expected_sizes = np.bincount(
        brute_force.pairwise_distances(positions, TOWN_CENTERS).argmin(axis=1)
    )
    assert sorted(
        node.n_towers for node in nodes.filter("level = 1").collect()
    ) == sorted(expected_sizes)
    leaves = spark.read.parquet(leaves_path)
    assert sorted(row.seq for row in leaves.collect()) == list(range(2_000))
    leaf_sizes = nodes.filter("is_leaf")["level", "node_id", "n_towers"]
    assert_rows_equal(leaves.groupBy("level", "node_id").count(), rows_of(leaf_sizes))


def test_children_partition_their_parent_until_stopping_criteria_are_met(
    spark, awkward_dir
):
    nodes = clustering.cluster_hierarchy(spark, awkward_dir).collect()
    (root,) = [node for node in nodes if node.parent_id is None]
    assert root.n_towers == read_located_towers(spark, awkward_dir).count()
    for node in nodes:
        children = [
            c for c in nodes if (c.level - 1, c.parent_id) == (node.level, node.node_id)
        ]
        assert (
            node.is_leaf
            == (node.n_towers < 50 or node.rms_radius <= 0.005)
            == (not children)
        )
        if node.is_leaf:
            continue
        sizes = [child.n_towers for child in children]
        assert len(children) > 1 and sum(sizes) == node.n_towers
        assert np.average([c.lat for c in children], weights=sizes) == pytest.approx(
            node.lat
        )
        assert max(child.max_lon for child in children) == node.max_lon
        assert (
            np.average([c.rms_radius**2 for c in children], weights=sizes)
            < node.rms_radius**2
        )


def test_gaussian_mixture_recovers_components_and_labels_held_out_points(spark):
    rng = np.random.default_rng(3)

    def sample_mixture(n):
        correlated = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 3 * n)
        return np.concatenate(
            (correlated, rng.multivariate_normal([2, -1], np.eye(2) / 4, n))
        )

    seeds = spark.createDataFrame(
        [(11, 0.0, 1.0), (22, 2.0, -2.0)], ["cluster_id", "lat", "lon"]
    )
    fitted = mixture.fit(make_points_df(spark, sample_mixture(2_000)), seeds, 50)
    components = mixture.Ellipses.of(fitted.orderBy("cluster_id").toArrow())
    assert components.share == pytest.approx([0.75, 0.25], abs=0.02)
    assert components.covariance == pytest.approx([0.9, 0], abs=0.06)

    held_out = mixture.add_memberships(
        make_points_df(spark, sample_mixture(250)), fitted
    ).collect()
    is_correct = [
        row.memberships[0].cluster_id == (11 if row.seq < 750 else 22)
        for row in held_out
    ]
    assert np.mean(is_correct) > 0.98
    assert any(row.memberships[0].probability < 0.9 for row in held_out)


def test_membership_probabilities_sum_to_one_for_each_tower(spark, awkward_dir):
    towers = read_clean_towers(spark, awkward_dir)
    lte_cells = {tower.cell for tower in towers.filter("radio = 'LTE'").collect()}
    rows = clustering.tower_soft_clusters(spark, awkward_dir).collect()
    assert len(rows) == select_points(towers).count()
    for row in rows:
        cluster_ids, probabilities = zip(*row.memberships)
        assert sum(probabilities) + row.rest == pytest.approx(1)
        assert row.probability == max(probabilities) and set(cluster_ids) <= lte_cells


def test_memberships_match_saved_components_regardless_of_size_limits(
    spark, tmp_path, set_limits
):
    positions = sample_near_towns(4_000)
    path = str(tmp_path / "ellipses")
    data_dir = write_towers_dataset(tmp_path, positions, n_lte=32)
    actual = clustering.tower_soft_clusters(
        spark, data_dir, iterations=2, ellipses_path=path
    )
    components = spark.read.parquet(path).collect()
    densities = []
    for _, weight, lat, lon, var_lat, covariance, var_lon in components:
        cov_matrix = np.array([[var_lat, covariance], [covariance, var_lon]])
        offsets = positions[32:] - (lat, lon)
        mahalanobis_sq = np.sum(offsets @ np.linalg.inv(cov_matrix) * offsets, axis=1)
        densities.append(
            weight * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(cov_matrix))
        )
    probabilities = densities / np.sum(densities, axis=0)
    expected = [
        (
            32 + point_idx,
            components[component_idx].cluster_id,
            float(probabilities[component_idx, point_idx]),
        )
        for component_idx, point_idx in np.argwhere(probabilities >= 0.01).tolist()
    ]
    assert len(expected) < 4 * len(positions)
    assert_rows_equal(actual.selectExpr("seq", "inline(memberships)"), expected)

    points = make_points_df(spark, positions).filter("seq >= 32")
    centers = kmeans.fit(
        points, make_points_df(spark, positions[:32]).toDF("cluster_id", "lat", "lon")
    )
    set_limits(broadcast_rows=20, task_rows=4_000)
    actual_batched = mixture.add_memberships(points, mixture.fit(points, centers, 2))
    assert_rows_equal(actual_batched.selectExpr("seq", "inline(memberships)"), expected)
