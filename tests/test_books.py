"""Test keyword extraction on synthetic books for consistent results across plans and low shuffle volume."""

import math
import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import spark_partition_id

from lexmast import settings
from lexmast.operators import books
from lexmast.plans import words_sql
from lexmast.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.traffic import rows_moved


@pytest.fixture(scope="module")
def library():
    """Return the lines of one long book and 200 short ones, with Zipf-distributed words."""
    rng = random.Random(2)
    vocabulary = ["".join(word) for word in product("abcdefgh", repeat=3)]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(vocabulary) + 1)))
    return [
        {
            "book_id": book_id,
            "line": " ".join(
                rng.choices(vocabulary, cum_weights=cum_weights, k=words_per_line)
            ),
        }
        for book_id, words_per_line in enumerate([5_000] + 200 * [50])
        for _ in range(10)
    ]


@pytest.mark.parametrize(
    ("broadcast_rows", "most_shuffled"), [(1_000, 0.4), (500, 1.2)]
)
def test_keywords_match_sql_with_bounded_shuffle(
    spark, tmp_path, set_limits, library, broadcast_rows, most_shuffled
):
    set_limits(broadcast_rows, task_rows=100)
    data_dir = made_up.write_data_dir(tmp_path, book_lines=library)
    with rows_moved(spark) as metrics:
        keywords = books.keywords(
            read_table(spark, data_dir, "book_lines"), 10
        ).toArrow()
    assert_matches_sql(keywords, words_sql.BOOK_KEYWORDS, data_dir)
    book_word_pairs = {
        (row["book_id"], word) for row in library for word in row["line"].split()
    }
    assert metrics["shuffled"] < most_shuffled * len(book_word_pairs)


def test_only_long_books_span_multiple_partitions(spark, library):
    with settings.defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        frequencies_df = books.word_frequencies(spark.createDataFrame(library))
    partition_counts_df = (
        frequencies_df.select("book_id", spark_partition_id())
        .distinct()
        .groupBy("book_id")
        .count()
    )
    assert [
        row.book_id for row in partition_counts_df.filter("count > 1").collect()
    ] == [0]


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_keywords_handle_edge_case_rows(spark, set_limits, broadcast_rows):
    set_limits(broadcast_rows, task_rows=100)
    lines = [
        (1, "a B"),
        (1, "a B"),
        (1, None),
        (2, None),
        (3, ""),
        (3, "42"),
        (None, "a c"),
    ]
    lines += [(4, "a b " * 20_000), (4, None), (5, "a " * 35_000)]
    keywords_df = books.keywords(
        spark.createDataFrame(lines, "book_id long, line string"), 2
    )
    idf_a, idf_b, idf_c = (math.log(3 / doc_frequency) for doc_frequency in (4, 2, 1))
    expected = [
        (1, 1, "b", 2, 2 * idf_b),
        (1, 2, "a", 2, 2 * idf_a),
        (5, 1, "a", 35_000, 35_000 * idf_a),
    ]
    expected += [
        (4, 1, "b", 20_000, 20_000 * idf_b),
        (4, 2, "a", 20_000, 20_000 * idf_a),
    ]
    assert_rows_equal(
        keywords_df, [*expected, (None, 1, "c", 1, idf_c), (None, 2, "a", 1, idf_a)]
    )
