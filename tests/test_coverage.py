"""Test coverage maps, timelines, upgrade plans and plot samples against brute-force results on synthetic data."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest

from lexmast.operators.plotting import sample_evenly
from lexmast.operators.upgrade_plan import add_coverage_counts
from lexmast.plans import towers, towers_sql
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.traffic import rows_moved


def haversine_km(lat, lon, other_lat, other_lon):
    sin_half_dlat, sin_half_dlon = (
        np.sin(np.radians(delta) / 2) for delta in (lat - other_lat, lon - other_lon)
    )
    cos_product = np.cos(np.radians(lat)) * np.cos(np.radians(other_lat))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.minimum(sin_half_dlat**2 + cos_product * sin_half_dlon**2, 1))
        )
    )


def test_coverage_map_handles_poles_antimeridian_and_extreme_ranges(spark, tmp_path):
    positions = [
        (0.1, 0.2),
        (50.6, 179.9),
        (-17.0, -180.0),
        (90.0, 0.0),
        (-88.8, 33.3),
        (0.25, 0.25),
    ]
    ranges = [None, -5, 0, 1, 40_000, 700_000, 15_000_000, 2**31 - 1]
    rows = [
        {
            "mcc": 1,
            "net": n % 2,
            "radio": [None, "LTE", "GSM"][n % 3],
            "lat": lat,
            "lon": lon,
            "range_m": range_m,
        }
        for lat, lon in positions
        for n, range_m in enumerate(ranges)
    ]
    x, y = np.mgrid[-360:360, -180:180]
    expected = np.zeros((2, *x.shape, 2), int)
    for row in rows:
        distance_m = 1000 * haversine_km(
            row["lat"], row["lon"], (y + 0.5) / 2, (x + 0.5) / 2
        )
        if (row["range_m"] or 0) > 0:
            expected[row["net"], ..., int(row["radio"] != "LTE")] += (
                distance_m <= row["range_m"]
            )

    invalid_rows = [rows[-1] | {"mcc": None}, rows[-1] | {"lat": made_up.NAN}]
    data_dir = made_up.write_data_dir(tmp_path, towers=rows + invalid_rows)
    _, net, grid_x, grid_y, *count_columns = np.array(
        towers.tower_coverage_map(spark, data_dir, 2).toArrow().columns
    )
    actual = np.zeros_like(expected)
    actual[net, grid_x + 360, grid_y + 180] = np.transpose(count_columns)
    assert np.array_equal(actual, expected) and len(net) == expected.any(axis=-1).sum()


def tower_of(year, radio, lat, lon, net=1):
    created = datetime(year, 6, 1, tzinfo=UTC)
    return {
        "mcc": 1,
        "net": net,
        "radio": radio,
        "lat": lat,
        "lon": lon,
        "created": created,
    }


def write_towers(path, rows):
    return made_up.write_data_dir(
        path, towers=[row | {"seq": n} for n, row in enumerate(rows)]
    )


@pytest.mark.parametrize(("town_degrees", "shuffles"), [(0.01, 1), (0.1, 2), (3.0, 2)])
def test_timeline_shuffles_few_rows(
    spark, tmp_path, set_limits, town_degrees, shuffles
):
    set_limits(broadcast_rows=300, task_rows=400)
    rng, n = np.random.default_rng(3), 4_000
    years = rng.integers(1995, 2025, n)
    radios = rng.choice(["LTE", "GSM", "UMTS", "NR"], n)
    columns = years, radios, *rng.normal(50, town_degrees, (2, n))
    data_dir = write_towers(
        tmp_path, map(tower_of, *(column.tolist() for column in columns))
    )
    with rows_moved(spark) as metrics:
        timeline = towers.lte_rollout_timeline(spark, data_dir).toArrow()
    assert_matches_sql(timeline, towers_sql.LTE_ROLLOUT_TIMELINE, data_dir)
    assert metrics["shuffled"] < shuffles * n and metrics["read"] <= 3 * n


@pytest.mark.parametrize(
    ("reach_km", "broadcast_rows", "n_covered"),
    [
        (-1.0, 100, [0, 0, 0, 0]),
        (0.0, 100, [0, 0, 0, 2]),
        (0.0, 1, [0, 0, 0, 2]),
        (10.0, 100, [0, 2, 2, 3]),
        (10.0, 1, [0, 2, 2, 3]),
        (30_000.0, 100, [0, 3, 3, 4]),
    ],
)
def test_timeline_handles_edge_case_rows(
    spark, tmp_path, set_limits, reach_km, broadcast_rows, n_covered
):
    set_limits(broadcast_rows, task_rows=100)
    older_lte = tower_of(2011, "LTE", 0.0, -179.98)
    nearer_lte = tower_of(2013, "LTE", 0.0, 179.98)
    rows = [older_lte, nearer_lte, *[tower_of(2010, None, 0.0, 179.98)] * 2]
    rows += [tower_of(2013, "lte", 0.01, 180.0), tower_of(2011, "GSM", 0.0, 0.02)]
    rows += [tower_of(2012, "GSM", 0.0, 179.98, net=-2)]
    rows += [older_lte | {name: None} for name in ("mcc", "net", "created", "lat")]
    rows += [older_lte | {"lon": made_up.NAN}, tower_of(2020, "GSM", 91.0, 0.0)]
    yearly_counts = zip(range(2010, 2014), [0, 1, 1, 2], [2, 3, 3, 4], n_covered)
    expected = [(1, 1, *counts) for counts in yearly_counts] + [
        (1, -2, year, 0, 1, 0) for year in (2012, 2013)
    ]
    timeline = towers.lte_rollout_timeline(
        spark, write_towers(tmp_path, rows), reach_km
    )
    assert_rows_equal(timeline, expected)


def test_colocated_lte_towers_cover_only_their_network_from_creation_year(
    spark, tmp_path, set_limits
):
    set_limits(broadcast_rows=2, task_rows=100)
    rows = [tower_of(2011, "LTE", 5.0, 5.0)] * 3 + [
        tower_of(2012, "GSM", 5.0, 5.0, net=2)
    ]
    rows += [tower_of(year, None, 5.0, 5.0) for year in (2010, 2011, 2011, 2012)]
    expected = [(1, 1, 2010, 0, 1, 0), (1, 1, 2011, 3, 3, 3), (1, 1, 2012, 3, 4, 4)]
    timeline = towers.lte_rollout_timeline(spark, write_towers(tmp_path, rows))
    assert_rows_equal(timeline, [*expected, (1, 2, 2012, 0, 1, 0)])


def expected_greedy_plan(rows):
    rows = [
        row for row in rows if None not in map(row.get, ("mcc", "net", "lat", "lon"))
    ]
    rows = sorted(
        (row for row in rows if abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180),
        key=lambda row: row["seq"],
    )
    for network in {(row["mcc"], row["net"]) for row in rows}:
        network_rows = [row for row in rows if (row["mcc"], row["net"]) == network]
        lat, lon = np.array([(row["lat"], row["lon"]) for row in network_rows]).T
        in_range = haversine_km(lat[:, None], lon[:, None], lat, lon) <= 10
        is_uncovered = ~in_range[[row["radio"] == "LTE" for row in network_rows]].any(
            axis=0
        )
        pick_no = 0
        while is_uncovered.any():
            counts = in_range[is_uncovered].sum(axis=0) * is_uncovered
            selected = network_rows[counts.argmax()]
            pick_no = pick_no + 1
            is_uncovered &= ~in_range[counts.argmax()]
            tower_fields = map(selected.get, ("seq", "lat", "lon"))
            yield *network, pick_no, *tower_fields, int(counts.max()), int(
                is_uncovered.sum()
            )


@pytest.mark.parametrize("task_rows", [500_000, 4_000])
def test_upgrade_plan_matches_sequential_greedy_selection(
    spark, tmp_path, set_limits, task_rows
):
    set_limits(broadcast_rows=500_000, task_rows=task_rows)
    rng = np.random.default_rng(4)
    town_centers = np.array([(60, 180), (61, 20), (0, 0), (0, 1)])[
        rng.integers(0, 4, 600)
    ]
    positions = np.concatenate(
        [rng.normal(town_centers, 0.12).round(2), rng.normal((5, 5), 0.002, (2_500, 2))]
    )
    rows = made_up.make_edge_case_tables()["towers"] + [
        {"seq": 10_000 + n, "mcc": 1, "net": 42, "radio": "GSM" if n else "LTE"}
        | {"lat": lat, "lon": (lon + 180) % 360 - 180}
        for n, (lat, lon) in enumerate(positions.tolist())
    ]
    plan = towers.lte_upgrade_plan(spark, made_up.write_data_dir(tmp_path, towers=rows))
    assert_rows_equal(plan, list(expected_greedy_plan(rows)))


def test_blockwise_coverage_counts_match_pairwise_comparison(spark):
    rng = np.random.default_rng(5)
    std_devs = rng.choice([0.01, 0.3, 2], (2_000, 1))
    positions = rng.normal(0, std_devs, (2_000, 3)) * (1, 1, 0.05)
    networks = rng.integers(0, 2, 2_000)
    weights = rng.integers(1, 5, 2_000)
    points = {"network": networks, "seq": np.arange(2_000), "weight": weights}
    points = spark.createDataFrame(pa.table(points | dict(zip("xyz", positions.T))))
    in_range = np.linalg.norm(positions[:, None] - positions, axis=2) <= 1
    expected = (in_range & (networks[:, None] == networks)) @ weights
    counts_df = add_coverage_counts(points, reach=1.0, block_spots=16).select(
        "seq", "n_closed"
    )
    assert sorted(counts_df.collect()) == list(enumerate(expected.tolist()))


def test_sampling_large_cluster_shuffles_few_rows(spark):
    n = 400_000
    points = spark.range(n).selectExpr(
        "id * id AS point_id", "1L AS run_id", "7L AS cluster_id"
    )
    with rows_moved(spark) as metrics:
        sample = sample_evenly(points, 50).collect()
    assert sorted(sample) == [((i * n // 50) ** 2, 1, 7, n / 50) for i in range(50)]
    assert metrics["shuffled"] < n / 10
