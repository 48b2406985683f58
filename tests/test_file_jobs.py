"""Test the file-to-file jobs. All input lines, including malformed ones, are synthetic."""

import gzip
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from lexmast.jobs import (
    cell_cluster,
    cell_label,
    city_extract,
    cluster_series,
    tower_ingest,
    word_count,
)
from lexmast.plans.exports import sink_file_count
from lexmast.sources import cluster_csv, tower_csv, word_csv
from lexmast.sources.lines import read_lines_without_headers, read_numbered_lines
from tests import brute_force
from tests.comparing import assert_rows_equal, rows_of
from tests.made_up import (
    INF,
    NAN,
    make_edge_case_tables,
    read_part_files,
    write_text_files,
)
from tests.traffic import rows_moved


def short_names(rows):
    return rows.withColumn("file", substring_index("file", "/", -1))


def make_tower_line(radio, net, cell, lon, lat):
    return f"{radio},262,{net},1,{cell},,{lon},{lat},0,0,0,0,0,0"


@pytest.fixture
def exports(tmp_path):
    seeds = [
        make_tower_line("LTE", *seed)
        for seed in [(1, 100, 13, 52), (2, 200, 14, 53), (1, 300, 20, 60)]
    ]
    near_lines = [
        make_tower_line("GSM", 1, 1, 13, 52.25),
        make_tower_line("UMTS", 1, 2, 13.5, 52.25),
    ]
    far_lines = [
        make_tower_line("GSM", 2, 3, 14, 53.25),
        "cut,short",
        make_tower_line('"LTE"', 1, 4, 14.5, 53.25),
    ]
    return write_text_files(
        tmp_path / "in", a=[tower_csv.HEADER, *near_lines, *seeds], b=["", *far_lines]
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "a": [f"a{i}" if i % 7 else "" for i in range(3000)],
        "b": [],
        "c": ["c" * 9000, "é"],
    }
    write_text_files(tmp_path, **files)
    (tmp_path / "d.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    try:
        lines = read_numbered_lines(spark, str(tmp_path))
        data_rows = sorted(read_lines_without_headers(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files["d.gz"] = ["one", "two"]
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    expected = [(seq, *line) for seq, line in enumerate(expected, start=1)]
    assert_rows_equal(short_names(lines)["seq", "file", "line_no", "line"], expected)
    assert [row.line for row in data_rows] == [
        line for name in files for line in files[name][1:]
    ]


def test_exports_are_scanned_once_without_shuffling_raw_lines(
    spark, tmp_path, set_limits
):
    seeds = [make_tower_line("LTE", 1, cell, cell, 50) for cell in range(3)]
    points = [make_tower_line("GSM", n % 100, 1, n % 100, 50) for n in range(1_000)]
    files = {f"f{n:02}": [tower_csv.HEADER, *seeds, *points] for n in range(12)}
    exports = write_text_files(tmp_path / "in", **files)
    centers_path = str(tmp_path / "centers")
    n_lines = 12 * 1_004
    set_limits(broadcast_rows=10, task_rows=1_000)

    with rows_moved(spark) as metrics:
        labelled = cell_cluster.run(
            spark, exports, mnc=[1], k=3, centers_path=centers_path
        )
        assert len(labelled.collect()) == 120
    assert (
        metrics["read"] < 1.1 * n_lines
        and max(metrics["written"], metrics["shuffled"]) < 200
    )
    with rows_moved(spark) as metrics:
        assert len(cell_label.run(spark, exports, centers_path).collect()) == 12_000
    assert (
        metrics["read"] < n_lines + 10
        and metrics["written"] == 0
        and metrics["shuffled"] < 10
    )
    with rows_moved(spark) as metrics:
        city_extract.run(spark, exports, str(tmp_path / "city"), (49, 51, 7, 7))
    assert (metrics["read"], metrics["written"]) == (n_lines, 120)


def test_word_count_writes_single_sorted_file(spark, tmp_path, output):
    input_path = write_text_files(
        tmp_path / "in", a=["Null, NaN and null", ""], b=["Ko'l"]
    )
    expected = [("and", 1), ("ko", 1), ("l", 1), ("nan", 1), ("null", 2)]
    assert_rows_equal(word_count.run(spark, input_path), expected)
    assert_rows_equal(word_count.run(spark, input_path, output), expected)
    assert read_part_files(output) == [[f"{word},{count}" for word, count in expected]]


@pytest.mark.parametrize("parallelism", [4, -1])
def test_sharded_word_counts_are_globally_sorted(spark, tmp_path, parallelism):
    vocabulary = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    input_path = write_text_files(tmp_path / "in", a=vocabulary[::-1])
    output = write_text_files(tmp_path / "out", **{"part-99999": ["stale,1"]})
    word_count.run(spark, input_path, output, parallelism, overwrite=True)
    parts = read_part_files(output)
    assert parallelism in (-1, len(parts))
    assert sum(parts, []) == [f"{word},1" for word in vocabulary]
    expected = [(word, 1, line_no) for line_no, word in enumerate(vocabulary, start=1)]
    assert_rows_equal(word_csv.read_numbered(spark, output), expected)


def test_word_count_does_not_overwrite_existing_output(spark, tmp_path, exports):
    output = write_text_files(tmp_path / "out", **{"part-0": ["earlier,1"]})
    with pytest.raises(FileExistsError):
        word_count.run(spark, exports, output)
    assert read_part_files(output) == [["earlier,1"]]


@pytest.mark.parametrize("job", [word_count, cell_cluster, cluster_series])
def test_jobs_reject_missing_input_and_overlapping_output(
    spark, tmp_path, exports, job
):
    with pytest.raises(ValueError, match="input path"):
        job.run(spark, None)
    with pytest.raises(FileNotFoundError):
        job.run(spark, str(tmp_path / "absent"))
    for output in (exports, f"file:{exports}/sub", str(tmp_path)):
        with pytest.raises(ValueError, match="overlap"):
            job.run(spark, exports, output)


def test_clustering_overwrites_output_with_single_file(spark, tmp_path, exports):
    output = write_text_files(tmp_path / "out", **{"part-stale": ["1,1.0,1.0"]})
    cell_cluster.run(spark, exports, output)
    (lines,) = read_part_files(output)
    assert sorted(lines) == [
        "100,52.25,13.0",
        "100,52.25,13.5",
        "200,53.25,14.0",
        "200,53.25,14.5",
    ]


def test_clustering_many_files_matches_brute_force(spark, tmp_path, output):
    positions = np.random.default_rng(5).normal((50, 10), 2, (3_000, 2))
    is_seed = np.arange(len(positions)) % 4 == 0
    lines = [
        make_tower_line("LTE" if is_seed[cell] else "GSM", 1, cell, lon, lat)
        for cell, (lat, lon) in enumerate(positions)
    ]
    files = {
        f"{i:04d}": [tower_csv.HEADER, *lines[i : i + 100]]
        for i in range(0, len(lines), 100)
    }
    exports = write_text_files(tmp_path / "in", **files)
    labelled = cell_cluster.run(
        spark, exports, output, k=60, iterations=15, parallelism=-1
    )

    points = positions[~is_seed]
    centers = brute_force.lloyd(points, positions[is_seed][:60], 15)
    cluster_ids = 4 * brute_force.pairwise_distances(points, centers).argmin(axis=1)
    assert len(centers) == 60
    assert_rows_equal(labelled, list(zip(cluster_ids.tolist(), *points.T.tolist())))


@pytest.mark.parametrize(
    ("options", "labels"),
    [
        ({"k": 1}, {13.0: 100, 13.5: 100, 14.0: 100, 14.5: 100}),
        ({"mnc": "1;78", "k": 99, "iterations": 1}, {13.0: 100, 13.5: 100, 14.5: 200}),
        ({"mnc": [99]}, {}),
    ],
)
def test_clustering_options(spark, exports, options, labels):
    assert_rows_equal(
        cell_cluster.run(spark, exports, **options)["lon", "cluster_id"], labels.items()
    )


@pytest.mark.parametrize(
    "options",
    [
        *[{"mnc": mnc} for mnc in ("1;x", "1,6", [1.5])],
        *[{name: 0} for name in ("k", "iterations", "parallelism")],
    ],
)
def test_clustering_rejects_invalid_options(spark, exports, options):
    with pytest.raises(ValueError, match=min(options)):
        cell_cluster.run(spark, exports, **options)


def test_labelled_points_round_trip_through_csv_losslessly(spark, output):
    points = [
        (-1, NAN, INF),
        (2**31 - 1, -INF, 1e-4),
        (7, 0.1 + 0.2, 5e-324),
        (7, -1.7e308, 52.0),
    ]
    df = spark.createDataFrame(points * 10, cluster_csv.COLUMNS)
    cluster_csv.write(df, output, parallelism=3)
    assert len(read_part_files(output)) == 3
    for read in (cluster_csv.read, cluster_csv.scan):
        assert repr(rows_of(read(spark, output)[cluster_csv.COLUMNS])) == repr(
            rows_of(df)
        )


@pytest.mark.parametrize("parallelism", [1, 3])
def test_file_count_per_exported_run_is_capped_by_parallelism(
    spark, awkward_dir, parallelism
):
    sizes = Counter(
        point["run_id"] for point in make_edge_case_tables()["cluster_points"]
    )
    expected = [
        (run_id, min(size, parallelism), size) for run_id, size in sizes.items()
    ]
    assert_rows_equal(sink_file_count(spark, awkward_dir, parallelism), expected)


def test_new_export_is_labelled_with_saved_centers(spark, tmp_path, exports, output):
    centers = [(2**40, 52.0, 13.0), (5, 53.0, 15.0)]
    centers_path = str(tmp_path / "centers")
    spark.createDataFrame(centers, cluster_csv.COLUMNS).write.parquet(centers_path)
    expected = [(2**40, 52.25, 13.0), (2**40, 52.25, 13.5), (5, 53.25, 14.5)]
    for path in (None, output):
        assert_rows_equal(
            cell_label.run(spark, exports, centers_path, path, mnc="1;"), expected
        )


def test_series_preserve_input_file_order(spark, tmp_path, output):
    input_path = write_text_files(
        tmp_path / "in", a=["9,1.0,2.0", " -1 , NaN ,4e0,extra"], b=["9,5,6"]
    )
    expected = [(9, 1, 0, 0, 1.0, 2.0), (-1, 1, 1, 1, NAN, 4.0), (9, 2, 0, 0, 5.0, 6.0)]
    cluster_series.run(spark, input_path, output)
    assert_rows_equal(spark.read.parquet(output), expected)


def test_series_job_fails_on_malformed_line_unless_skipped_or_quarantined(
    spark, tmp_path, output
):
    input_path = write_text_files(
        tmp_path / "in", a=["cluster_id,lat,lon", "9,1.0,2.0"]
    )
    with pytest.raises(ValueError, match="line 1 of .*/a is malformed"):
        cluster_series.run(spark, input_path)
    for options in ({"header": True}, {"quarantine_path": output}):
        assert_rows_equal(
            cluster_series.run(spark, input_path, **options), [(9, 1, 0, 0, 1.0, 2.0)]
        )
    assert_rows_equal(
        spark.read.parquet(output).transform(short_names),
        [("a", 1, "cluster_id,lat,lon")],
    )


def test_ingest_routes_every_data_line_to_table_or_quarantine(spark, tmp_path, output):
    malformed_lines = {
        "blank": "  ",
        "short": "GSM,262,1,1,5,,13.0",
        "bad_net": tower_csv.HEADER,
        "bad_cell": make_tower_line("NR", 1, 3_000_000_000, 13, 52),
        "bad_lon": make_tower_line("GSM", 1, 1, '"13"', 52),
        "bad_lat": make_tower_line("GSM", 1, 1, 13, ""),
    }
    valid_lines = [
        ",junk, 1,1,+2,,NaN,5e1",
        make_tower_line(" LTE", 3, 4, 999, -1) + ",extra",
    ]
    files = {
        "a": [valid_lines[1], valid_lines[0], *malformed_lines.values()],
        "b": ["", valid_lines[1]],
    }
    exports = write_text_files(tmp_path / "in", **files)
    quarantine_path = str(tmp_path / "quarantine")
    rejected = [
        ("a", line_no, *entry)
        for line_no, entry in enumerate(malformed_lines.items(), start=3)
    ]
    for _ in range(2):
        towers = tower_ingest.run(spark, exports, output, quarantine_path).transform(
            short_names
        )
        assert_rows_equal(
            towers, [(1, "a", "", 1, 2, NAN, 50.0), (2, "b", " LTE", 3, 4, 999.0, -1.0)]
        )
        assert_rows_equal(
            spark.read.parquet(quarantine_path).transform(short_names), rejected
        )

    report = tower_ingest.report_files(spark, exports).transform(short_names)
    accepted = [
        (name, *outcome)
        for name in "ab"
        for outcome in (("header", 1, 1), ("ok", 1, 2))
    ]
    assert_rows_equal(
        report,
        accepted + [("a", reason, 1, line_no) for _, line_no, reason, _ in rejected],
    )


def test_city_extract_preserves_raw_lines_and_is_idempotent(spark, tmp_path):
    inside = [
        '"LTE",x,,,,, 1 ,2.0,"a""b\\ ',
        "#GSM,,,,,,3,4",
        " é\0,,,,,,+2e0,3,\t",
    ] * 2
    outside = [
        make_tower_line("GSM", 1, 1, 3.000001, 3),
        make_tower_line("GSM", 1, 1, 2, "NaN"),
        "2,3",
    ]
    exports = write_text_files(
        tmp_path / "in", a=[make_tower_line("GSM", 1, 1, 2, 3), *inside, *outside]
    )
    first_output = write_text_files(tmp_path / "first", **{"part-stale": ["stale"]})
    bbox = city_extract.Box(min_lat=2, max_lat=4, min_lon=1, max_lon=3)
    for source, target in (
        (exports, first_output),
        (first_output, str(tmp_path / "second")),
    ):
        lines = city_extract.run(spark, source, target, bbox, parallelism=2)
        parts = read_part_files(target)
        assert [part[0] for part in parts] == [tower_csv.HEADER] * 2
        assert sorted(line for part in parts for line in part[1:]) == sorted(inside)
        assert_rows_equal(lines, [(line,) for line in inside])
