"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lexmast import settings
from lexmast.plans import streams, streams_sql
from lexmast.sources.tables import SCHEMAS, read_folder_stream, get_table_path
from lexmast.streaming.daily_kmeans import DailyKMeans
from lexmast.streaming.job import StreamJob
from lexmast.streaming.towers import ClusterActivity, ClusterMembership, ReportLabels
from lexmast.streaming.words import RunningWordCount
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import make_timestamp
from tests.traffic import rows_moved

STREAMED_TABLES = {
    "stream_word_count": "book_lines",
    "stream_daily_top_words": "book_lines",
    "stream_nearest_center": "tower_updates",
    "stream_cluster_activity": "tower_updates",
    "stream_cluster_membership": "tower_updates",
    "stream_kmeans_daily": "tower_updates",
}


@pytest.fixture
def centers(spark):
    return spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 10.0)], ["cluster_id", "lat", "lon"]
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file of updates for one tower and returns the source stream."""
    source_dir = tmp_path / "feed"
    tower = {"radio": "GSM", "mcc": 1, "net": 1, "area": 1, "cell": 1, "lat": 0.0}

    def append_updates(*updates):
        fields = ("update_id", "lon", "updated", "landed_at")
        rows = [tower | dict(zip(fields, update)) for update in updates]
        made_up.write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            "tower_updates",
            rows,
        )
        return read_folder_stream(
            spark, str(source_dir), "tower_updates", files_per_batch=1
        )

    return append_updates


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_matches_batch_result_after_crash(spark, tmp_path, name, streamed):
    data_dir = str(tmp_path / "data")
    tables = made_up.make_edge_case_tables()
    for table in SCHEMAS.keys() - {streamed}:
        made_up.write_table(get_table_path(data_dir, table), table, tables[table])
    rows = tables[streamed]

    def write_part_and_run(part_idx):
        part_rows = rows[part_idx * len(rows) // 3 : (part_idx + 1) * len(rows) // 3]
        made_up.write_table(
            f"{get_table_path(data_dir, streamed)}/{part_idx}.parquet",
            streamed,
            part_rows,
        )
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "state"))

    def store_then_crash(*args, store_batch=StreamJob._store_batch):
        store_batch(*args)
        raise RuntimeError("stopped before Spark could commit the batch")

    assert_matches_sql(
        write_part_and_run(0), getattr(streams_sql, name.upper()), data_dir
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_store_batch", store_then_crash)
        write_part_and_run(1)
    assert_matches_sql(
        write_part_and_run(2), getattr(streams_sql, name.upper()), data_dir
    )


def test_late_and_null_event_time_updates_go_to_side_output(
    spark, tmp_path, centers, deliver
):
    job = ClusterActivity(spark, str(tmp_path / "job"), centers)
    on_time = (1, 9.0, make_timestamp(2), make_timestamp(4))
    late = (2, 9.0, make_timestamp(2), make_timestamp(4, 1e-6))
    null_event_time = (3, 9.0, None, make_timestamp(4))
    windows_df = job.run(deliver(on_time, late, late, null_event_time))
    assert_rows_equal(
        windows_df,
        [
            (make_timestamp(2, -hours).replace(tzinfo=None), 2, 1, 0)
            for hours in (0, 6, 12, 18)
        ],
    )
    assert_rows_equal(job.late_reports().select("update_id"), [(2,), (3,)])


def test_membership_reassigns_tower_and_ignores_stale_updates(
    spark, tmp_path, centers, deliver
):
    job = ClusterMembership(spark, str(tmp_path / "job"), centers)
    query = job.start(
        deliver((1, 1.0, make_timestamp(2), make_timestamp(2))),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result(), [(1, 1, 0.0, 1.0)])
    finally:
        query.stop()
    deliver((2, 9.0, make_timestamp(3), make_timestamp(3)))
    assert_rows_equal(
        job.run(deliver((3, 2.0, make_timestamp(1), make_timestamp(4)))),
        [(2, 1, 0.0, 9.0)],
    )
    assert_rows_equal(job.towers()["update_id", "cluster_id"], [(2, 2)])


def test_out_of_order_backlog_runs_in_multiple_micro_batches(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    tables = made_up.make_edge_case_tables()
    for table in SCHEMAS:
        for part_idx in range(3):
            path = f"{get_table_path(data_dir, table)}/{part_idx}.parquet"
            made_up.write_table(path, table, tables[table][part_idx::3])
    with settings.defaults(spark, {settings.BYTES_PER_BATCH: "1"}):
        centers_df = streams.stream_kmeans_daily(spark, data_dir, str(tmp_path / "job"))
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == 3
    assert_matches_sql(centers_df, streams_sql.STREAM_KMEANS_DAILY, data_dir)
    with pytest.raises(ValueError, match="holds a run with"):
        streams.stream_kmeans_daily(spark, data_dir, str(tmp_path / "job"), k=7)


def test_restart_reuses_stored_centers_and_accepts_late_updates(
    spark, tmp_path, centers, deliver
):
    recent = (1, 1.0, make_timestamp(9), make_timestamp(9))
    old = (2, 1.0, make_timestamp(1), make_timestamp(1))
    ReportLabels(spark, str(tmp_path / "job"), centers).run(deliver(recent))
    new_centers_df = centers.replace(1, 100, ["cluster_id"])
    labels_df = ReportLabels(spark, str(tmp_path / "job"), new_centers_df).run(
        deliver(old, recent)
    )
    assert_rows_equal(labels_df, [(1, 1, 1.0), (2, 1, 1.0)])


def test_repeated_updates_are_deduplicated_before_shuffle(
    spark, tmp_path, centers, deliver
):
    shuffle_counts = []

    class InstrumentedReportLabels(ReportLabels):
        def _store_batch(self, batch_df, batch_id):
            with rows_moved(spark) as metrics:
                super()._store_batch(batch_df, batch_id)
            shuffle_counts.append(metrics["shuffled"])

    job = InstrumentedReportLabels(spark, str(tmp_path / "job"), centers)
    assert_rows_equal(
        job.run(deliver(*[(1, 1.0, make_timestamp(1), make_timestamp(1))] * 30_000)),
        [(1, 1, 1.0)],
    )
    assert 0 < sum(shuffle_counts) < 100


def test_word_counts_stay_correct_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lexmast.streaming.job._BATCHES_PER_REWRITE", 2)
    for file_idx, line in enumerate(["a b", "b", None, "c a", "a"]):
        made_up.write_table(
            tmp_path / f"feed/{file_idx}.parquet", "book_lines", [{"line": line}]
        )
    lines_df = read_folder_stream(
        spark, str(tmp_path / "feed"), "book_lines", files_per_batch=1
    )
    counts_df = RunningWordCount(spark, str(tmp_path / "job")).run(lines_df)
    assert_rows_equal(counts_df, [("a", 3), ("b", 2), ("c", 1)])


def test_centers_are_stored_per_day_and_recomputed_for_late_data(
    spark, tmp_path, centers, deliver
):
    job = DailyKMeans(spark, str(tmp_path / "job"), centers)
    job.run(deliver((1, 4.0, None, make_timestamp(2, 1))))
    # Update 2 is closer to the updated center 1, but center 2 was closer at the start of the day.
    job.run(
        deliver(
            (2, 5.5, None, make_timestamp(2, 2)), (3, 4.25, None, make_timestamp(3))
        )
    )
    day2, day3 = date(2024, 3, 2), date(2024, 3, 3)
    assert_rows_equal(
        job.history().drop("lat"),
        [(day2, 1, 2.0, 2), (day2, 2, 7.75, 2), (day3, 1, 2.75, 3), (day3, 2, 7.75, 2)],
    )
    # Replayed in date order, center 1 starts day 2 at lon 2 and is assigned both day 2 updates.
    final_df = job.run(deliver((4, 4.0, None, make_timestamp(1))))
    assert_rows_equal(final_df.drop("lat"), [(1, 3.55, 5), (2, 10.0, 1)])
