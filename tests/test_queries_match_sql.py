"""Test that each query with reference SQL returns the same columns and rows as that SQL."""

import pytest

from lexmast.cli import get_queries
from lexmast.plans import (
    clustering_sql,
    exports_sql,
    runs_sql,
    streams_sql,
    towers_sql,
    words_sql,
)
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, rows_of

QUERIES = get_queries()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        words_sql,
        towers_sql,
        clustering_sql,
        runs_sql,
        exports_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "book_keywords",
        "first_k_seeds",
        "tower_dense_regions",
        "nearest_three_lte",
        "lte_coverage_gaps",
        "lte_rollout_timeline",
        "cluster_profile",
        "cluster_plot_sample",
        "stream_cluster_activity",
        "stream_kmeans_daily",
        "tower_upsert",
    ],
)
def test_query_matches_reference_sql_above_broadcast_limit(
    spark, awkward_dir, set_limits, name
):
    set_limits(broadcast_rows=20, task_rows=40)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "k", "iterations"),
    [
        ("kmeans_round_trace", 500, 3),
        ("kmeans_round_trace", 5, 6),
        ("kmeans_per_network", 500, 1),
    ],
)
def test_kmeans_fit_is_unchanged_above_broadcast_limit(
    spark, awkward_dir, set_limits, name, k, iterations
):
    expected = rows_of(QUERIES[name](spark, awkward_dir, k=k, iterations=iterations))
    set_limits(broadcast_rows=20, task_rows=400)
    assert_rows_equal(
        QUERIES[name](spark, awkward_dir, k=k, iterations=iterations), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_center",
        "nearest_lte_tower",
        "lte_coverage_gaps",
        "kmeans_centers",
        "kmeans_great_circle",
        "kmeans_per_network",
        "kmeans_per_area",
        "kmeans_k_sweep",
        "kmeans_round_trace",
        "kmeans_warm_start",
        "stream_nearest_center",
        "stream_cluster_membership",
        "stream_kmeans_daily",
    ],
)
def test_query_matches_reference_sql_without_centers(spark, tmp_path, name):
    tables = made_up.make_edge_case_tables()
    towers = [tower for tower in tables["towers"] if tower["radio"] != "LTE"]
    data_dir = made_up.write_data_dir(
        tmp_path, towers=towers, tower_updates=tables["tower_updates"]
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
