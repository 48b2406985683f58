"""Test that approximate aggregations stay within their error bounds."""

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from lexmast.operators.word_sketches import (
    build_daily_sketches,
    find_frequent_words,
    estimate_vocabulary_growth,
)
from lexmast.plans import runs, words
from lexmast.plans.inputs import book_lines, read_stored_points
from tests.comparing import rows_of

RARE_WORDS = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=4)]


def split(line):
    return re.findall("[a-z]+", (line or "").lower())


def assert_frequent_word_bounds(reported, counts, min_support, max_error):
    total = counts.total()
    assert {word for word in counts if counts[word] >= min_support * total} <= {
        r.word for r in reported
    }
    for row in reported:
        assert (
            row.total == total and counts[row.word] >= (min_support - max_error) * total
        )
        assert 0 <= counts[row.word] - row.estimate <= max_error * total


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_frequent_words_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(
        w for row in book_lines(spark, data_dir).collect() for w in split(row.line)
    )
    assert_frequent_word_bounds(
        words.approx_frequent_words(spark, data_dir).collect(), counts, 0.001, 0.0002
    )


@pytest.mark.parametrize("n_tasks", [1, 7])
def test_frequent_words_are_retained_among_many_rare_words(spark, n_tasks):
    tokens = ["early"] * 700 + ["almost"] * 530 + RARE_WORDS + ["late"] * 700
    lines = spark.createDataFrame([(word,) for word in tokens], "line string").coalesce(
        n_tasks
    )
    assert_frequent_word_bounds(
        find_frequent_words(lines, 0.01, 0.002).collect(), Counter(tokens), 0.01, 0.002
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_small_vocabularies_are_counted_exactly(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    words_by_day = defaultdict(list)
    for _, _, line, _, landed_at in rows_of(book_lines(spark, data_dir)):
        words_by_day[landed_at.date()] += split(line)
    expected = [
        (
            day,
            len(tokens),
            len(set(tokens)),
            len({w for d in words_by_day if d <= day for w in words_by_day[d]}),
        )
        for day, tokens in words_by_day.items()
        if tokens
    ]
    assert sorted(rows_of(words.approx_vocabulary_size(spark, data_dir))) == sorted(
        expected
    )


def test_large_vocabulary_estimates_ignore_order_and_duplicates(spark):
    rows = [(1, word) for word in RARE_WORDS[:40_000]] + [
        (2, word) for word in RARE_WORDS[20_000:]
    ]
    lines = spark.createDataFrame(rows, "day int, line string")
    duplicated_lines = lines.union(lines.selectExpr("day", "upper(line)")).repartition(
        3
    )
    estimates, estimates_with_duplicates = (
        rows_of(estimate_vocabulary_growth(build_daily_sketches(df)).drop("n_words"))
        for df in (lines, duplicated_lines)
    )
    assert estimates == estimates_with_duplicates
    assert np.allclose(estimates, [(1, 40_000, 40_000), (2, 45_536, 65_536)], rtol=0.05)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "awkward_dir"])
def test_cluster_radii_are_observed_distances_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clusters = defaultdict(list)
    for point in read_stored_points(spark, data_dir).collect():
        clusters[point.run_id, point.cluster_id].append((point.lat, point.lon))
    rows = runs.approx_cluster_radius(spark, data_dir).collect()
    assert len(rows) == len(clusters)
    for row in rows:
        positions = np.array(clusters[row.run_id, row.cluster_id])
        distances = np.linalg.norm(positions - positions.mean(axis=0), axis=1)
        assert row.n_points == len(distances)
        for radius, quantile in ((row.radius_50, 0.5), (row.radius_95, 0.95)):
            assert np.abs(distances - radius).min() <= 1e-9
            assert np.mean(distances <= radius + 1e-9) >= quantile - 0.01
            assert np.mean(distances < radius - 1e-9) <= quantile + 0.01
