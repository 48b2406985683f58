"""Test that an interrupted run resumes from its last checkpoint and rejects changed input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lexmast.llm.stages import StagedRun


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory that simulates a process restart, returning the run and its input."""
    spark.range(10).withColumn("_metadata", lit("clash")).write.parquet(
        f"{tmp_path}/input"
    )

    def open_run():
        input_df = spark.read.parquet(f"{tmp_path}/input")
        return StagedRun(spark, f"{tmp_path}/state", [input_df]), input_df

    return open_run


def _make_filter_stage(condition):
    return condition.replace(" ", "_"), lambda df: df.filter(condition)


def _finished(condition):
    return _make_filter_stage(condition)[0], lambda df: pytest.fail(
        "a finished stage ran again"
    )


def test_resume_reruns_only_the_failed_stage(start):
    first_filter = "id between 2 and 7"
    second_filter = "id in (1, 3, 5)"
    failing_stage = _make_filter_stage(second_filter)[0], lambda df: df.filter(
        "assert_true(id < 7) IS NULL"
    )
    run, input_df = start()
    with pytest.raises(PySparkException):
        run.apply(input_df, [_make_filter_stage(first_filter), failing_stage])

    run, input_df = start()
    assert list(run.row_counts().values()) == [6]
    result_df = run.apply(
        input_df, [_finished(first_filter), _make_filter_stage(second_filter)]
    )
    assert sorted(result_df.collect()) == [(3, "clash"), (5, "clash")]
    assert list(run.row_counts().values()) == [6, 2]


def test_changed_stage_invalidates_downstream_stages(start):
    run, input_df = start()
    assert (
        run.apply(
            input_df,
            [_make_filter_stage("id in (0)"), _make_filter_stage("id in (8, 9)")],
        ).count()
        == 0
    )
    run, input_df = start()
    assert (
        run.apply(
            input_df,
            [_make_filter_stage("id in (9)"), _make_filter_stage("id in (8, 9)")],
        ).count()
        == 1
    )


def test_changed_input_is_rejected(spark, start, tmp_path):
    run, input_df = start()
    run.apply(input_df, [_make_filter_stage("true")])
    spark.range(1).write.parquet(f"{tmp_path}/input", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        start()
