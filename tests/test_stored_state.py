"""Test that stateful jobs recover from interruption and are idempotent."""

from contextlib import contextmanager
from datetime import date
from itertools import cycle

import pytest
from pyspark.sql.functions import expr, isnull, lit, xxhash64

from lexmast import settings
from lexmast.jobs import resumable_kmeans
from lexmast.jobs.tower_history import TowerHistory
from lexmast.jobs.tower_upsert import TowerTable
from lexmast.jobs.word_merge import WordCountTable
from lexmast.operators import kmeans
from lexmast.operators.towers import has_tower_keys, select_points, select_seeds
from lexmast.plans import towers, towers_sql, words, words_sql
from lexmast.plans.inputs import read_clean_towers
from lexmast.sources.stored import Journal, MergedTable, compute_fingerprint
from lexmast.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, rows_of, run_sql
from tests.made_up import make_timestamp
from tests.traffic import rows_moved


@contextmanager
def stopped_before_commit():
    """Interrupt a job after it writes its data but before it appends to the commit log."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", raise_interrupt)
        yield


@pytest.fixture
def fit_inputs(spark, sample_dir):
    clean_df = read_clean_towers(spark, sample_dir)
    return select_points(clean_df), select_seeds(clean_df, 30)


def create_counter_table(spark, path, fan_in=2):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    return MergedTable(
        spark, str(path), "key string, n long", ["key"], sum_by_key, fan_in
    )


def create_unit_counts_df(spark, n):
    return spark.range(n).selectExpr("string(id) AS key", "1L AS n")


def test_small_batch_does_not_shuffle_or_rewrite_table(spark, tmp_path):
    table = create_counter_table(spark, tmp_path)
    table.apply("base", create_unit_counts_df(spark, 50_000))
    with rows_moved(spark) as metrics:
        for batch_id in "abc":
            table.apply(batch_id, create_unit_counts_df(spark, 10))
        result = table.read().toArrow()
    assert metrics["shuffled"] < 200 and metrics["written"] < 100
    assert len(result) == 50_000 and sum(result["n"].to_pylist()) == 50_030


def test_retire_deletes_only_superseded_parts_from_current_run(spark, tmp_path):
    create_counter_table(spark, tmp_path).apply(
        "earlier run", create_unit_counts_df(spark, 100)
    )
    (earlier_part,) = (tmp_path / "data").iterdir()
    table = create_counter_table(spark, tmp_path)
    table.apply("this run", create_unit_counts_df(spark, 1))
    table.compact()
    assert table.retire() == [str(earlier_part)]
    assert len(list((tmp_path / "data").iterdir())) == 2 and earlier_part.exists()
    assert table.read().groupBy().sum("n").first()[0] == 101


def test_snapshots_are_unaffected_by_compaction(spark, tmp_path):
    tables = [create_counter_table(spark, tmp_path) for _ in range(2)]
    snapshots = [tables[0].read()]
    for batch_id, table in zip("abacd", cycle(tables)):
        table.apply(batch_id, spark.createDataFrame([("x", 1), ("x", 1)], ["key", "n"]))
        snapshots.append(tables[0].read())
    assert [rows_of(df) for df in snapshots] == [
        [],
        *[[("x", n)] for n in (2, 4, 4, 6, 8)],
    ]


@pytest.mark.parametrize("query", [words.word_counts_by_book, words.word_index])
def test_rerun_overwrites_stored_result(
    spark, sample_dir, awkward_dir, tmp_path, query
):
    for data_dir in (sample_dir, awkward_dir):
        query(spark, data_dir, table_path=str(tmp_path))
    sql = getattr(words_sql, query.__name__.upper())
    assert_matches_sql(spark.read.parquet(str(tmp_path)), sql, awkward_dir)


def test_text_batch_is_counted_exactly_once_after_interruption(spark, tmp_path):
    def create_lines_df(text, day):
        return spark.createDataFrame(
            [(text, make_timestamp(day, 23))], "line string, landed_at timestamp"
        )

    WordCountTable(spark, str(tmp_path)).add("second", create_lines_df("old both", 2))
    with stopped_before_commit():
        WordCountTable(spark, str(tmp_path)).add(
            "first", create_lines_df("both new", 1)
        )

    table = WordCountTable(spark, str(tmp_path))
    assert table.deliveries() == ["second"]
    assert_rows_equal(table.read()["word", "count"], [("old", 1), ("both", 1)])
    for _ in range(2):
        table.add("first", create_lines_df("both new", 1))
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    assert_rows_equal(
        table.read(),
        [("old", 1, day2, day2), ("both", 2, day1, day2), ("new", 1, day1, day1)],
    )


def test_word_count_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        counts_df = words.word_count_merge(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(counts_df, words_sql.WORD_COUNT_MERGE, awkward_dir)
    with pytest.raises(ValueError, match="counted twice"):
        words.word_count_merge(
            spark, awkward_dir, str(tmp_path), daily_from="2024-03-15"
        )


def test_rows_added_to_merged_day_are_counted_or_rejected(spark, tmp_path):
    def merge_and_verify(lines):
        rows = [{"line": line, "landed_at": landed_at} for line, landed_at in lines]
        data_dir = made_up.write_data_dir(
            tmp_path / f"data{len(lines)}", book_lines=rows
        )
        counts_df = words.word_count_merge(spark, data_dir, str(tmp_path / "table"))
        assert_matches_sql(counts_df, words_sql.WORD_COUNT_MERGE, data_dir)

    lines = [
        ("old", make_timestamp(2)),
        ("morning", make_timestamp(30, 8)),
        ("old evening", make_timestamp(30, 20)),
        ("more", make_timestamp(3)),
    ]
    merge_and_verify(lines[:2])
    merge_and_verify(lines)
    with pytest.raises(ValueError, match="2 lines of 2024-03-30 are counted, but 3"):
        merge_and_verify([*lines, ("backdated", make_timestamp(30, 9))])


def test_second_feed_is_upserted_without_explicit_batch_id(spark, tmp_path):
    tower = {"radio": "GSM", "mcc": 1, "net": 1, "area": 1, "cell": 1}
    for day in (2, 3):
        data_dir = made_up.write_data_dir(
            tmp_path / f"data{day}",
            towers=[tower | {"seq": 1, "lat": 1.0, "updated": make_timestamp(1)}],
            tower_updates=[
                tower
                | {"update_id": day, "lat": float(day), "updated": make_timestamp(day)}
            ],
        )
        merged_df = towers.tower_upsert(spark, data_dir, str(tmp_path / "table"))
        assert_rows_equal(merged_df["lat", "outcome"], [(float(day), "updated")])


def test_late_update_splits_validity_interval(spark, tmp_path):
    tower = {"radio": "GSM", "mcc": 1, "net": 1, "area": 1, "cell": 1}
    updates = [
        tower | {"update_id": n, "samples": n, "updated": make_timestamp(n)}
        for n in (9, 1, 5)
    ]
    data_dir = made_up.write_data_dir(
        tmp_path / "data", tower_updates=[*updates, tower]
    )
    updates_df = read_table(spark, data_dir, "tower_updates")
    history = TowerHistory(spark, str(tmp_path / "t"))
    for batch_filter, expected_samples in (("update_id <> 5", 1), ("true", 5)):
        history.apply_updates(updates_df.filter(batch_filter))
        assert [row.samples for row in history.as_of(make_timestamp(5)).collect()] == [
            expected_samples
        ]
    day1, day5, day9 = (make_timestamp(day).replace(tzinfo=None) for day in (1, 5, 9))
    intervals_df = history.versions()["valid_from", "valid_to"]
    assert_rows_equal(intervals_df, [(day1, day5), (day5, day9), (day9, None)])
    assert (
        history.as_of(make_timestamp(1, -1)).count() == 0
        and history.read_quarantine().count() == 1
    )


def test_new_batch_is_scanned_twice_and_replayed_batch_once(
    spark, awkward_dir, tmp_path
):
    export_df = read_table(spark, awkward_dir, "towers")
    history = TowerHistory(spark, str(tmp_path))
    for n_scans in (2, 1):
        with rows_moved(spark) as metrics:
            history.load_export(export_df)
        assert metrics["read"] == n_scans * export_df.count()
    assert metrics["written"] == 0
    parts = Journal(spark, str(tmp_path / "journal")).latest()["parts"]
    assert list(parts.values()) == [history.versions().count()]


@pytest.mark.parametrize(
    ("n", "set_aside"), [(9, "id > 6"), (9, "id IS NULL"), (0, "id > 6")]
)
def test_fingerprint_includes_rejected_rows(spark, n, set_aside):
    df = spark.range(n).union(spark.range(n))
    hash_sum = sum(row[0] for row in df.select(xxhash64("id")).collect())
    fingerprint, rejected_df = compute_fingerprint(df, expr(set_aside))
    assert fingerprint == f"{2 * n}-{hash_sum % 2**64:016x}"
    assert_rows_equal(rejected_df, rows_of(df.filter(set_aside)))


def test_quarantine_preserves_duplicates_and_all_columns(spark, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "tower_updates")
    history = TowerHistory(spark, str(tmp_path))
    for batch_df in (updates_df.limit(0), updates_df.union(updates_df)):
        history.apply_updates(batch_df)
    invalid_df = updates_df.filter(~has_tower_keys() | isnull("updated"))
    expected = rows_of(
        invalid_df.select(*updates_df.columns[1:-1], lit(True), "update_id")
    )
    assert expected
    assert_rows_equal(history.read_quarantine(), 2 * expected)


def test_long_history_has_no_gaps_and_avoids_self_join(spark, tmp_path):
    updates = [
        {
            "radio": "GSM",
            "mcc": 1,
            "net": 1,
            "area": 1,
            "cell": cell,
            "updated": make_timestamp(1, hour),
        }
        | {"update_id": 10_000 * cell + hour}
        for cell, n_versions in enumerate([1_023, 1, 3_000, 2])
        for hour in range(n_versions)
    ]
    data_dir = made_up.write_data_dir(
        tmp_path / "data", tower_updates=updates + updates[::7]
    )
    history = TowerHistory(spark, str(tmp_path / "table"))
    history.apply_updates(read_table(spark, data_dir, "tower_updates"))
    auto_broadcast_disabled = settings.defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, rows_moved(spark) as metrics:
        versions = history.versions().toArrow()
    sql_cols = run_sql(towers_sql.TOWER_HISTORY_JOB, data_dir).column_names
    assert_matches_sql(
        versions.select(sql_cols), towers_sql.TOWER_HISTORY_JOB, data_dir
    )
    tower_cols = read_table(spark, data_dir, "towers").columns[1:]
    assert versions.column_names == [*tower_cols, "valid_from", "valid_to"]
    assert metrics["shuffled"] < 2.1 * len(updates)


def test_tower_upsert_is_unaffected_by_batching_or_interruption(
    spark, awkward_dir, tmp_path
):
    export_df, updates_df = (
        read_table(spark, awkward_dir, name) for name in ("towers", "tower_updates")
    )
    table = TowerTable(spark, str(tmp_path))
    table.load_export(export_df)
    initial_state = repr(rows_of(table.read()))
    with stopped_before_commit():
        table.apply_updates(updates_df.filter("update_id >= 20"))
    table = TowerTable(spark, str(tmp_path))
    assert repr(rows_of(table.read())) == initial_state

    table.apply_updates(updates_df.filter("update_id >= 20"))
    table.apply_updates(updates_df.filter("update_id < 20"))
    merged_df = table.read()
    assert merged_df.columns == [*export_df.columns[1:], "outcome"]
    sql_cols = run_sql(towers_sql.TOWER_UPSERT, awkward_dir).column_names
    assert_matches_sql(merged_df[sql_cols], towers_sql.TOWER_UPSERT, awkward_dir)
    n_missing_keys = sum(
        df.filter(~has_tower_keys()).count() for df in (export_df, updates_df)
    )
    assert table.read_quarantine().count() == n_missing_keys > 0

    table.apply_updates(updates_df)
    assert_rows_equal(table.read(), rows_of(merged_df))


def test_resumed_fit_skips_completed_iterations_and_matches_uninterrupted_fit(
    tmp_path, fit_inputs
):
    def run_fit(**options):
        return resumable_kmeans.run(*fit_inputs, str(tmp_path), 6, {"k": 30}, **options)

    assert rows_of(run_fit(stop_after=3)) == rows_of(kmeans.fit(*fit_inputs, 3))
    with stopped_before_commit():
        run_fit()
    for _ in range(2):
        assert rows_of(run_fit()) == rows_of(kmeans.fit(*fit_inputs, 6))
        assert len(list(tmp_path.glob("journal/*.json"))) == 6


def test_truncated_commit_log_entry_is_ignored(tmp_path, fit_inputs):
    resumable_kmeans.run(*fit_inputs, str(tmp_path), 4, {}, stop_after=2)
    # Simulate a partial write by truncating the latest commit log entry.
    latest_entry = max(tmp_path.glob("journal/*.json"))
    latest_entry.write_bytes(latest_entry.read_bytes()[:20])
    resumed_df = resumable_kmeans.run(*fit_inputs, str(tmp_path), 4, {})
    assert rows_of(resumed_df) == rows_of(kmeans.fit(*fit_inputs, 4))


def test_fit_resumes_with_centers_above_broadcast_limit(
    tmp_path, fit_inputs, set_limits
):
    expected = rows_of(kmeans.fit(*fit_inputs, 2))
    set_limits(broadcast_rows=5, task_rows=500)
    resumable_kmeans.run(*fit_inputs, str(tmp_path), 2, {}, stop_after=1)
    assert rows_of(resumable_kmeans.run(*fit_inputs, str(tmp_path), 2, {})) == expected


@pytest.mark.parametrize(("iterations", "parameters"), [(4, {"k": 31}), (5, {"k": 30})])
def test_resume_with_different_parameters_raises(
    tmp_path, fit_inputs, iterations, parameters
):
    resumable_kmeans.run(*fit_inputs, str(tmp_path), 4, {"k": 30}, stop_after=1)
    with pytest.raises(ValueError, match="holds a run with"):
        resumable_kmeans.run(*fit_inputs, str(tmp_path), iterations, parameters)
