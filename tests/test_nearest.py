"""Test nearest-neighbor search against brute force, including ties and invalid coordinates."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmast.operators import site_index
from lexmast.operators.layout import ColumnLayout
from lexmast.operators.lloyd import ClusterAssigner
from lexmast.operators.nearest import MATCHES, find_nearest_site, find_nearest_sites
from lexmast.operators.point_blocks import Block
from lexmast.operators.site_index import NO_SITE, SiteIndex, norm
from lexmast.plans.inputs import read_located_towers
from lexmast.plans.towers import approx_nearest_lte
from tests import brute_force
from tests.made_up import INF, NAN


def generate_random_points(rng, n, n_groups):
    """Return random group IDs and grid positions, with duplicates, a dense cluster and outliers."""
    positions = rng.integers(-12, 12, (n, 2)) / 4
    selector = rng.random(n)
    positions[selector < 0.5] = positions[selector < 0.5] / 1e6 + 1
    positions[selector < 0.3] = 1
    is_outlier = rng.random((n, 2)) < 0.02
    positions[is_outlier] = rng.choice(
        [NAN, INF, -INF, 999.0, 1e17, -1e200, 1.7e308], is_outlier.sum()
    )
    return rng.integers(0, n_groups, n) ** 2 // n_groups, positions


def expected_matches(points, sites, k, zero_below=0.0):
    distances = brute_force.pairwise_distances(points[1], sites[1])
    distances[distances < zero_below] = 0
    distances[points[0][:, None] != sites[0][None, :]] = INF
    return brute_force.nearest(distances, k)


def find_sites_within_radius(points, sites, radius):
    in_radius = brute_force.pairwise_distances(points[1], sites[1]) <= radius
    return map(np.flatnonzero, in_radius & (points[0][:, None] == sites[0][None, :]))


def to_arrow_table(groups, positions):
    columns = {"id": np.arange(len(groups)), "group": groups}
    return pa.table(columns | {"lat": positions[:, 0], "lon": positions[:, 1]})


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(0, 400),
    st.integers(1, 6),
    st.integers(1, 5),
    st.sampled_from([0.0, 1e-6, 0.6]),
)
def test_index_nearest_matches_brute_force(seed, n_sites, k, n_groups, zero_below):
    rng = np.random.default_rng(seed)
    points = generate_random_points(rng, rng.integers(60), n_groups)
    sites = generate_random_points(rng, n_sites, n_groups)
    indices, distances = SiteIndex(sites[0], sites[1].T, k).nearest(
        points[0], points[1].T, k, zero_below
    )
    matches = [
        [m for m in zip(*pair) if m[0] != NO_SITE]
        for pair in zip(indices.T, distances.T)
    ]
    assert matches == expected_matches(points, sites, k, zero_below)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(0, 400),
    st.integers(1, 5),
    st.sampled_from([-1.0, 0.0, 1e-6, 0.25, 1.25, 1e300]),
)
def test_index_first_within_matches_brute_force(seed, n_sites, n_groups, radius):
    rng = np.random.default_rng(seed)
    points = generate_random_points(rng, rng.integers(60), n_groups)
    sites = generate_random_points(rng, n_sites, n_groups)
    indices = SiteIndex(sites[0], sites[1].T).first_within(
        points[0], points[1].T, radius
    )
    expected = [
        min(neighbors, default=NO_SITE)
        for neighbors in find_sites_within_radius(points, sites, radius)
    ]
    assert list(indices) == expected


def test_first_within_does_not_scan_all_sites_in_radius(monkeypatch):
    def count_distance_computations(n_sites):
        rng, sizes = np.random.default_rng(1), []
        index = SiteIndex(np.zeros(n_sites, int), rng.random((2, n_sites)))
        monkeypatch.setattr(
            site_index,
            "norm",
            lambda deltas: sizes.append(deltas[0].size) or norm(deltas),
        )
        index.first_within(np.zeros(2_000, int), rng.random((2, 2_000)), 0.1)
        return sum(sizes)

    assert count_distance_computations(100_000) < 2 * count_distance_computations(1_000)


def test_index_handles_equidistant_sites():
    angles = np.linspace(0, 2 * np.pi, 20_000, endpoint=False)
    circle_sites = np.array([np.cos(angles), np.sin(angles)])
    origin_points = np.zeros((2, 200))
    indices, _ = SiteIndex(np.zeros(20_000, int), circle_sites).nearest(
        np.zeros(200, int), origin_points
    )
    assert set(indices[0]) == {
        brute_force.pairwise_distances(origin_points.T[:1], circle_sites.T).argmin()
    }


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.integers(0, 2**32), st.integers(0, 60), st.integers(1, 4))
def test_shared_search_for_adjacent_points_matches_brute_force(
    seed, n_centers, n_groups
):
    rng = np.random.default_rng(seed)
    layout = ColumnLayout(("lat", "lon"), "group", "id", "id")
    block = Block.of(
        to_arrow_table(*generate_random_points(rng, 3_001, n_groups)), layout
    )
    centers = layout.sites(
        to_arrow_table(*generate_random_points(rng, n_centers, n_groups))
    )
    expected = expected_matches(
        *[(side.groups, side.coords.T) for side in (block, centers)], 1
    )
    assert list(ClusterAssigner(centers).nearest(block)) == [
        m[0][0] if m else NO_SITE for m in expected
    ]


@pytest.mark.parametrize(
    ("broadcast_rows", "k", "n_groups", "zero_below"),
    [(10_000, 3, 4, 0.0), (300, 1, 1, 0.0), (300, 3, 3, 1e-6), (30, 2, 60, 0.0)],
)
def test_knn_join_matches_brute_force(
    spark, set_limits, broadcast_rows, k, n_groups, zero_below
):
    set_limits(broadcast_rows, task_rows=100)
    rng = np.random.default_rng(k)
    points = generate_random_points(rng, 1_500, n_groups)
    sites = generate_random_points(rng, 2_000, n_groups)
    dfs = [spark.createDataFrame(to_arrow_table(*side)) for side in (points, sites)]
    joined_df = find_nearest_sites(
        *dfs, k, "id", by="group", zero_below=zero_below
    ).orderBy("id")
    matches = [
        [(m.id, m.distance) for m in row[MATCHES]] for row in joined_df.collect()
    ]
    assert matches == expected_matches(points, sites, k, zero_below)


@pytest.mark.parametrize(
    ("broadcast_rows", "n_groups", "reach"),
    [(10_000, 4, 0.5), (300, 1, 0.25), (300, 3, 0.0), (30, 60, 1.25)],
)
def test_join_returns_lowest_id_within_radius(
    spark, set_limits, broadcast_rows, n_groups, reach
):
    set_limits(broadcast_rows, task_rows=100)
    rng = np.random.default_rng(n_groups)
    points = generate_random_points(rng, 1_500, n_groups)
    sites = generate_random_points(rng, 2_000, n_groups)
    years = rng.integers(-5, 25, 2_000)
    tables = to_arrow_table(*points), to_arrow_table(*sites).append_column(
        "year", [years]
    )
    dfs = map(spark.createDataFrame, tables)
    joined_df = find_nearest_site(*dfs, "year", by="group", first_within=reach).orderBy(
        "id"
    )
    expected = [
        min(years[neighbors], default=None)
        for neighbors in find_sites_within_radius(points, sites, reach)
    ]
    assert [row.year for row in joined_df.collect()] == expected


def test_join_finds_sites_when_distances_to_sample_overflow(spark, set_limits):
    set_limits(broadcast_rows=10, task_rows=100)
    positions = np.column_stack((np.arange(200) * 1e160, np.zeros(200)))
    df = spark.createDataFrame(to_arrow_table(np.zeros(200, int), positions))
    joined_rows = find_nearest_sites(df, df, 1, "id").orderBy("id").collect()
    assert [[match.id for match in row[MATCHES]] for row in joined_rows] == [
        [i] for i in range(200)
    ]


def test_approx_nearest_lte_is_within_tolerance(spark, awkward_dir):
    towers = read_located_towers(spark, awkward_dir).collect()
    coords_by_seq = {tower.seq: np.array([[tower.lat, tower.lon]]) for tower in towers}
    lte_coords = np.concatenate(
        [coords_by_seq[tower.seq] for tower in towers if tower.radio == "LTE"]
    )
    matches = approx_nearest_lte(spark, awkward_dir, slack=0.05).collect()
    errors = [
        row.distance
        - brute_force.pairwise_distances(coords_by_seq[row.seq], lte_coords).min()
        for row in matches
    ]
    assert sorted(row.seq for row in matches) == sorted(
        t.seq for t in towers if t.radio != "LTE"
    )
    assert 0 < max(errors) <= 0.05
    for row in matches:
        assert (
            row.distance
            == brute_force.pairwise_distances(
                coords_by_seq[row.seq], coords_by_seq[row.lte_seq]
            )[0, 0]
        )
