"""Tests for convex hulls, dense regions and plot series."""

from collections import defaultdict

import pytest

from lexmast.operators.agreement import adjusted_rand
from lexmast.operators.outlines import compute_convex_hulls
from lexmast.operators.regions import find_dense_regions
from lexmast.plans import clustering, clustering_sql, runs
from lexmast.plans.inputs import read_stored_points
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import read_part_files, write_text_files


def to_fixed_point(degrees):
    scaled = degrees * 1_000_000
    return int(scaled + (0.5 if scaled > 0 else -0.5))


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_convex_hulls_match_gift_wrapping(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clusters = defaultdict(set)
    for point in read_stored_points(spark, data_dir).collect():
        clusters[point.run_id, point.cluster_id].add(
            (to_fixed_point(point.lon), to_fixed_point(point.lat))
        )
    expected = [
        (*cluster_key, vertex_no, *vertex)
        for cluster_key, points in clusters.items()
        for vertex_no, vertex in enumerate(brute_force.gift_wrap_hull(points), start=1)
    ]
    assert_rows_equal(runs.cluster_outlines(spark, data_dir), expected)


def test_convex_hulls_of_edge_case_shapes_merge_across_partitions(spark):
    shapes = {
        "spot": ([(-1e-6, -1e-6)] * 3, [(-1e-6, -1e-6)]),
        "upright line": ([(2, y) for y in range(9)], [(2, 0), (2, 8)]),
        "slanted line": ([(x, -x) for x in range(9)], [(0, 0), (8, -8)]),
        "whole map": (
            [(x, y) for x in range(-180, 181, 30) for y in range(-90, 91, 30)],
            [(-180, -90), (180, -90), (180, 90), (-180, 90)],
        ),
    }
    points = [(name, float(x), float(y)) for name in shapes for x, y in shapes[name][0]]
    points = spark.createDataFrame(points, ["shape", "lon", "lat"]).repartition(5)
    expected = [
        (name, vertex_no, to_fixed_point(x), to_fixed_point(y))
        for name in shapes
        for vertex_no, (x, y) in enumerate(shapes[name][1], start=1)
    ]
    assert_rows_equal(compute_convex_hulls(points, ["shape"]), expected)


@pytest.mark.parametrize("squares_per_degree", [32, 128])
def test_dense_region_can_span_many_tiles(spark, squares_per_degree):
    u_shape = [(x, y) for x in range(-900, 900) for y in (-2, 0)] + [(900, -1)]
    diagonal = [(i, 700 - i) for i in range(600)]
    max_x = 180 * squares_per_degree
    regions = [u_shape, diagonal, [(-max_x, 5)], [(max_x, 5), (max_x - 1, 4)]]
    points = [
        (x / squares_per_degree, y / squares_per_degree) for r in regions for x, y in r
    ] * 2
    points = spark.createDataFrame(
        [*points, (0.0, 1 / squares_per_degree)], ["lon", "lat"]
    )
    expected = [
        (*grid_cell, 2, *min(r), 2 * len(r)) for r in regions for grid_cell in r
    ]
    assert_rows_equal(
        find_dense_regions(points, squares_per_degree, min_towers=2), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_cluster_map_job_indexes_series_in_file_order(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    csv_path = write_text_files(
        tmp_path / "clusters", **{"part-stale": ["123456789,1.0,1.0"]}
    )
    series = clustering.cluster_map_job(spark, data_dir, csv_path=csv_path).toArrow()
    index_cols = ["series_idx", "color_slot"]
    assert_matches_sql(
        series.drop_columns(index_cols), clustering_sql.CLUSTER_EXTENTS, data_dir
    )
    written_ids = dict.fromkeys(
        int(line.split(",")[0]) for line in sum(read_part_files(csv_path), [])
    )
    expected = [
        (cluster_id, index, index % 16) for index, cluster_id in enumerate(written_ids)
    ]
    assert_rows_equal(series.select(["cluster_id", *index_cols]), expected)


def test_adjusted_rand_index_handles_trillions_of_items(spark):
    contingency = [
        (0, a, b, (3 if a == b else 1) * 10**12) for a in (1, 2) for b in (1, 2)
    ]
    contingency = spark.createDataFrame(contingency, ["key", "label_a", "label_b", "n"])
    assert_rows_equal(adjusted_rand(contingency, ["key"]), [(0, 8 * 10**12, 0.25)])
