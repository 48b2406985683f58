"""Tests for cluster readiness: physical plans, fault tolerance and checkpoint location."""

import re
from unittest.mock import Mock

import pytest

from lexmast import scratch
from lexmast.cli import get_queries
from tests.comparing import assert_rows_equal, rows_of
from tests.executors import kill_all_executors


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles", "columns"),
    [
        ("tokenize", 0, "book_id,line_no,line"),
        ("word_count", 1, "line"),
        ("word_pair_counts", 6, "book_id,line_no,line"),
        ("nearest_center", 0, "seq,radio,net,cell,lon,lat"),
        ("lte_coverage_gaps", 0, "seq,radio,mcc,net,lon,lat"),
        ("tower_density_grid", 2, "radio,lon,lat"),
        ("cluster_means", 1, "run_id,cluster_id,lat,lon"),
        ("cluster_outliers", 0, "point_id,run_id,cluster_id,lat,lon"),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample_dir, name, n_shuffles, columns
):
    plan = get_final_plan(get_queries()[name](spark, sample_dir))
    scans = [
        re.sub(r":\w+", "", scan)
        for scan in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert scans == [columns]
    assert plan.count("- Exchange hashpartitioning") == n_shuffles
    assert plan.count("ArrowEvalPython") <= 1
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["top_words_by_language", "book_keywords"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(get_queries()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize("name", ["nearest_three_lte", "cluster_series", "word_sort"])
def test_result_survives_loss_of_all_executors(spark, awkward_dir, set_limits, name):
    set_limits(broadcast_rows=20, task_rows=40)
    result_df = get_queries()[name](spark, awkward_dir)
    expected = rows_of(result_df)
    kill_all_executors(spark)
    assert_rows_equal(result_df, expected)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(scratch.CHECKPOINT_DIR) in scratch.new_scratch_path(
        spark, "anything"
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()
