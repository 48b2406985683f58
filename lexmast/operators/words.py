"""Word counts and derived statistics for a text corpus.

Counts are partially aggregated before the shuffle, so a frequent word shuffles one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    when,
)

from lexmast.functions.text import split_for_normalization, unicode_words, words
from lexmast.operators.ranking import top_n_per_group

_RANKS_PER_ROW = 100_000


def tokenize(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Explode ``text_col`` into one row per ``word``, with its 1-based position as ``word_no``."""
    tokens = lines.select(
        "*", posexplode(words(text_col)).alias("word_no", "word")
    ).drop(text_col)
    return tokens.withColumn("word_no", col("word_no") + 1)


def count_words(
    lines: DataFrame, text_col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by the ``by`` columns."""
    return (
        lines.select(*by, explode(words(text_col)).alias("word"))
        .groupBy(*by, "word")
        .count()
    )


def count_unicode_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Count words in any script, treating composed and decomposed Unicode forms as equal.

    Spark has no Unicode normalization, so raw tokens are counted first and each distinct token is
    normalized in Python only once.
    """
    raw_counts = (
        lines.select(explode(split_for_normalization(text_col)).alias("raw"))
        .groupBy("raw")
        .count()
    )
    return (
        raw_counts.select(explode(unicode_words("raw")).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def get_top_words(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` words with their ``share`` of tokens and cumulative share ``covered``."""
    total = counts.agg(F.sum("count")).scalar()
    order = [desc("count"), asc("word")]
    rank_window = Window.orderBy(*order)
    top_words = counts.orderBy(*order).limit(n)
    return top_words.select(
        row_number().over(rank_window).alias("place"),
        "word",
        "count",
        (col("count") / total).alias("share"),
        (F.sum("count").over(rank_window) / total).alias("covered"),
    )


def get_top_words_per_group(
    documents: DataFrame, text_col: str, by: str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent words per group, with their document frequency ``n_docs``.

    Each document's words are emitted twice, once in full and once deduplicated. A single
    aggregation then computes both counts without shuffling (document, word) pairs.
    """
    word_lists = posexplode(array("_words", array_distinct("_words")))
    counts = (
        documents.select(by, words(text_col).alias("_words"))
        .select(by, word_lists.alias("version", "_words"))
        .select(
            by, (col("version") == 1).alias("once"), explode("_words").alias("word")
        )
        .groupBy(by, "word")
        .agg(count_if(~col("once")).alias("count"), count_if("once").alias("n_docs"))
    )
    top_words = top_n_per_group(counts, [by], [desc("count"), "word"], n)
    return top_words.select(by, "place", "word", "count", "n_docs")


def compute_frequency_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the words that occur exactly, and at least, ``frequency`` times.

    ``covered`` is the share of all tokens that the latter account for. A corpus of N tokens has
    fewer than sqrt(2 N) distinct frequencies, which bounds the size of the window partitions.
    """
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("frequency"))
    occurrences = F.sum(col("frequency") * col("n_words"))
    return (
        counts.groupBy(*by, col("count").alias("frequency"))
        .agg(count("*").alias("n_words"))
        .withColumn("n_words_at_least", F.sum("n_words").over(cumulative_window))
        .withColumn(
            "covered",
            occurrences.over(cumulative_window) / occurrences.over(group_window),
        )
    )


def fit_zipf(counts: DataFrame, by: str) -> DataFrame:
    """Fit a linear regression of ln(count) on ln(rank) per group, with one observation per word.

    Tied words occupy a contiguous range of ranks, and their order does not affect the fit. Ranks
    are therefore generated from the frequency spectrum, which avoids sorting the vocabulary.
    """
    last_rank = col("n_words_at_least")
    chunk_starts = sequence(
        last_rank - col("n_words") + 1, last_rank, lit(_RANKS_PER_ROW)
    )
    ranks = sequence("start", least(col("start") + _RANKS_PER_ROW - 1, last_rank))
    observations = (
        compute_frequency_spectrum(counts, [by])
        .withColumn("start", explode(chunk_starts))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, by, "start")
        .select(by, log("frequency").alias("y"), explode(ranks).alias("rank"))
    )
    has_variance = F.min("y") < F.max("y")
    regr_funcs = {
        "slope": regr_slope,
        "intercept": regr_intercept,
        "r_squared": regr_r2,
    }
    return observations.groupBy(by).agg(
        count("*").alias("n_distinct"),
        *[
            when(has_variance, func("y", log("rank"))).alias(name)
            for name, func in regr_funcs.items()
        ],
    )


def compare_collections(
    left: DataFrame, right: DataFrame, text_col: str = "line"
) -> DataFrame:
    """Return each word's ``left_count``, ``right_count`` and add-one smoothed frequency ``ratio``."""
    left, right = (
        df.select(explode(words(text_col)).alias("word"), lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    counts = (
        left.union(right)
        .groupBy("word")
        .agg(
            count_if("is_left").alias("left_count"),
            count_if(~col("is_left")).alias("right_count"),
        )
    )
    left_smoothed = col("left_count") + 1
    right_smoothed = col("right_count") + 1
    size_ratio = counts.agg(F.sum(right_smoothed) / F.sum(left_smoothed)).scalar()
    return counts.withColumn("ratio", left_smoothed / right_smoothed * size_ratio)
