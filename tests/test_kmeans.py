"""Test seeded k-means semantics under both the broadcast and tiled execution plans."""

import numpy as np
import pyarrow as pa
import pytest

from lexmast.operators import kmeans
from lexmast.plans import clustering, clustering_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, rows_of
from tests.made_up import INF, NAN
from tests.traffic import rows_moved

# Each case is (seeds, points, expected centers, expected labels).
# Seeds and centers are (id, lon); points are longitudes. All latitudes are 0.
CASES = {
    "equal ids merge": (
        [(7, 0), (7, 10), (8, 4)],
        [0, 4, 10],
        [(7, 5), (8, 4)],
        [8, 8, 7],
    ),
    "the earlier seed wins a tie": ([(9, 0), (3, 2)], [1, 1], [(9, 1)], [9, 9]),
    "later, the lower id wins": (
        [(9, 0), (3, 5)],
        [-2, 2, 4],
        [(9, 0), (3, 4)],
        [9, 3, 3],
    ),
    "labels come last": (
        [(1, 0), (2, 1)],
        [0, 2, 3, 10],
        [(1, 0), (2, 5)],
        [1, 1, 2, 2],
    ),
    "an empty cluster vanishes": ([(1, 0), (2, 99)], [1, 3], [(1, 2)], [1, 1]),
    "no seeds": ([], [1, 3], [(-1, 2)], [-1, -1]),
    "no finite distance": (
        [(1, NAN), (2, 0)],
        [1, NAN, INF],
        [(2, 1), (-1, NAN)],
        [2, -1, -1],
    ),
    "infinity carries over": ([(2, 0)], [INF, INF], [(-1, INF)], [-1, -1]),
}


def make_random_points(spark, n, seed=0):
    lat, lon = np.random.default_rng(seed).normal(50, 3, (2, n)).round(6)
    return spark.createDataFrame(
        pa.table({"seq": np.arange(n), "lat": lat, "lon": lon})
    )


def first(points, k):
    return points.filter(points.seq < k).withColumn("cluster_id", points.seq)


@pytest.mark.parametrize("broadcast_rows", [1000, 3])
def test_single_iteration_produces_expected_centers_and_labels(
    spark, set_limits, broadcast_rows
):
    set_limits(broadcast_rows, task_rows=1000)
    seeds, points, centers, labels = [], [], [], []
    for case, (case_seeds, case_points, case_centers, case_labels) in enumerate(
        CASES.values()
    ):
        seeds += [
            (case, seq, cluster_id, 0.0, float(lon))
            for seq, (cluster_id, lon) in enumerate(case_seeds)
        ]
        points += [(case, seq, 0.0, float(lon)) for seq, lon in enumerate(case_points)]
        centers += [(case, cluster_id, float(lon)) for cluster_id, lon in case_centers]
        labels += [
            (case, seq, cluster_id) for seq, cluster_id in enumerate(case_labels)
        ]
    seeds = spark.createDataFrame(seeds, ["case", "seq", "cluster_id", "lat", "lon"])
    points = spark.createDataFrame(points, ["case", "seq", "lat", "lon"])

    fitted = kmeans.fit(points, seeds, 1, by="case")
    assert_rows_equal(fitted.select("case", "cluster_id", "lon"), centers)
    assert_rows_equal(
        kmeans.label(points, fitted, by="case").select("case", "seq", "cluster_id"),
        labels,
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 2])
def test_iteration_stops_on_convergence(spark, set_limits, broadcast_rows):
    set_limits(broadcast_rows, task_rows=1000)
    seeds = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 1.0)], ["cluster_id", "lat", "lon"]
    )
    points = spark.createDataFrame(
        [(0.0, lon) for lon in (0.0, 2.0, 4.0, 12.0)], ["lat", "lon"]
    )
    history = map(rows_of, kmeans.iterate(points, seeds, 500))
    assert [[row[2] for row in rows] for rows in history] == [
        [0, 6],
        [1, 8],
        [2, 12],
        [2, 12],
    ]


def test_centers_are_identical_across_execution_plans(spark, set_limits):
    points = make_random_points(spark, 3_000)
    seeds = first(points, 40)
    results = []
    for limits in [(10_000, 10_000), (10_000, 500), (100, 500), (30, 500)]:
        set_limits(*limits)
        results.append(rows_of(kmeans.fit(points, seeds, 3)))
    assert results[1:] == results[:-1]


def test_fit_switches_to_broadcast_when_center_count_drops_below_limit(
    spark, set_limits
):
    points = make_random_points(spark, 300)
    seeds = first(points, 60).withColumn("cluster_id", points.seq % 20)
    expected = [rows_of(centers) for centers in kmeans.iterate(points, seeds, 4)]
    set_limits(broadcast_rows=30, task_rows=500)
    history = list(kmeans.iterate(points, seeds, 4))
    assert [isinstance(centers, pa.Table) for centers in history] == [
        False,
        True,
        True,
        True,
    ]
    assert list(map(rows_of, history)) == expected


def test_tiled_plan_does_not_reshuffle_points(spark, set_limits):
    set_limits(broadcast_rows=30, task_rows=100_000)
    points = make_random_points(spark, 20_000)
    history = kmeans.iterate(points, first(points, 1_000), 2)
    next(history)
    with rows_moved(spark) as metrics:
        (centers,) = history
    assert sum(row.n_points for row in centers.collect()) == 20_000
    assert metrics["shuffled"] < 20_000
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_tiled_plan_matches_broadcast_on_ties_duplicates_and_special_values(
    spark, set_limits
):
    grid = [(float(n // 30), float(n % 30)) for n in range(900)]
    distant_grid = [(500 + lat, lon) for lat, lon in grid[:300]]
    special_values = [(NAN, 1.0), (NAN, 2.0), (INF, 0.0), (1e200, 0.0), (-0.0, 0.0)]
    positions = grid + distant_grid + special_values + [(7.0, 7.0)] * 500
    points = [(0, *position, n % 3 + 1) for n, position in enumerate(positions)]
    points += [(case, 1.0, 1.0, 1) for case in range(1, 9)]
    seeds = [
        (0, -n, n % 140, *position)
        for n, position in enumerate(grid[::6] + special_values[:3])
    ]
    seeds += [(case, 0, 5, 9.0, 9.0) for case in range(1, 6)]
    points = spark.createDataFrame(
        points, "case int, lat double, lon double, copies int"
    )
    seeds = spark.createDataFrame(seeds, ["case", "seq", "cluster_id", "lat", "lon"])
    expected = kmeans.fit(points, seeds, 2, by="case", weight="copies").collect()
    set_limits(broadcast_rows=80, task_rows=200)
    assert_rows_equal(
        kmeans.fit(points, seeds, 2, by="case", weight="copies"), expected
    )


def test_fit_handles_centers_concentrated_in_one_tile(spark, set_limits, caplog):
    points = make_random_points(spark, 300)
    seeds = first(points, 100).withColumns(
        {"lat": points.lat / 99, "lon": points.lon / 99}
    )
    expected = rows_of(kmeans.fit(points, seeds, 1))
    set_limits(broadcast_rows=30, task_rows=50)
    with caplog.at_level("INFO", kmeans.__name__):
        assert rows_of(kmeans.fit(points, seeds, 1)) == expected
    assert "crowd into one tile" in caplog.text


def test_weighted_fit_matches_fit_on_repeated_points(spark):
    points = make_random_points(spark, 200).selectExpr(
        "*", "int(seq % 4 + 1) AS copies"
    )
    repeated = points.selectExpr("lat", "lon", "explode(sequence(1, copies))")
    weighted = kmeans.fit(points, first(points, 5), weight="copies").drop("n_points")
    assert_rows_equal(
        weighted, kmeans.fit(repeated, first(points, 5)).drop("weight").collect()
    )


def test_fit_recovers_from_cache_eviction(spark):
    points = make_random_points(spark, 500)
    for centers in kmeans.iterate(points, first(points, 9), 4):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
    assert rows_of(centers) == rows_of(kmeans.fit(points, first(points, 9), 4))


def test_fit_leaves_no_persisted_rdds(spark):
    points = make_random_points(spark, 50)
    kmeans.fit(points, first(points, 3))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_groups_exceeding_task_row_limit_match_sql_reference(
    spark, awkward_dir, set_limits
):
    set_limits(broadcast_rows=1000, task_rows=25)
    centers = clustering.kmeans_per_area(spark, awkward_dir)
    assert_matches_sql(centers, clustering_sql.KMEANS_PER_AREA, awkward_dir)


def test_fit_rejects_zero_iterations(spark):
    points = make_random_points(spark, 5)
    with pytest.raises(ValueError, match="iterations"):
        kmeans.fit(points, first(points, 1), 0)
