"""Per-book word statistics, computed from rows of ``book_id``, ``line_no`` and ``line``.

No stage puts a long book in a single task, so the input may be heavily skewed toward one book.
Rows with the same ``book_id`` and ``line_no`` are assumed to be duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    last,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    octet_length,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from lexmast import settings
from lexmast.functions.geo import CoordinateSpace, zero_if_negligible
from lexmast.functions.text import first_word, last_word, words
from lexmast.operators import kmeans
from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import top_n_per_group
from lexmast.operators.sizing import materialize_and_count
from lexmast.operators.words import count_words
from lexmast.scratch import checkpoint

# Lines are bucketed into passages by shifting off this many more line number bits at each level.
# This caps a window partition at 2 ** 16 rows, and the last level leaves one passage per book.
_PASSAGE_BITS = (16, 16, 16, 16)

# Books up to this size repeat too few words for partial aggregation to reduce the shuffle.
_SHORT_BOOK_BYTES = 2**16


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Return each word's ``count`` and relative frequency (``share``) per book."""
    counts = _counts(lines)
    book_lengths = counts.groupBy("book_id").agg(F.sum("count").alias("length"))
    return lookup_join(counts, book_lengths, ["book_id"]).select(
        "book_id", "word", "count", (col("count") / col("length")).alias("share")
    )


def vocabulary_profile(lines: DataFrame) -> DataFrame:
    """Return each book's length, vocabulary size, hapax count, top word and mean word length."""
    count = col("count")
    vocabulary_stats = (
        count_words(lines, by=["book_id"])
        .groupBy("book_id")
        .agg(
            F.sum(count).alias("n_words"),
            F.count("*").alias("n_distinct"),
            count_if(count == 1).alias("n_once"),
            F.min(struct(-count, "word"))["word"].alias("top_word"),
            (F.sum(count * length("word")) / F.sum(count)).alias("mean_length"),
        )
    )
    line_counts = lines.groupBy("book_id").agg(F.count("*").alias("n_lines"))
    profile = line_counts.join(vocabulary_stats, "book_id", "left")
    return profile.fillna(0, ["n_words", "n_distinct", "n_once"])


def keywords(lines: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` words of each book by TF-IDF ``score``."""
    counts = _counts(lines)
    n_books = counts.agg(count_distinct("book_id")).scalar()
    idf = log(n_books / col("n_holders"))
    scored = _with_document_frequency(counts).withColumn("score", col("count") * idf)
    # Round so that floating-point error doesn't break ties between mathematically equal scores.
    top_words = top_n_per_group(
        scored, ["book_id"], [F.round("score", 9).desc(), "word"], n
    )
    return top_words.select("book_id", "place", "word", "count", "score")


def word_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index of each word's line count, books, and first line in the first one."""
    return (
        _deduplicate_lines(lines)
        .select(
            "book_id", "line_no", explode(array_distinct(words("line"))).alias("word")
        )
        .groupBy("word", "book_id")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .groupBy("word")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            sort_array(collect_list("book_id")).alias("book_ids"),
            min_by("line_no", "book_id").alias("first_line_no"),
        )
    )


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Count (``word``, ``next_word``) bigrams, which may span line breaks but not books."""
    lines = _deduplicate_lines(lines)
    line_words = col("_words")
    adjacent_words = arrays_zip(
        line_words.alias("word"),
        F.slice(line_words, 2, size(line_words)).alias("next_word"),
    )
    in_line_bigrams = lines.select(words("line").alias("_words")).select(
        inline(adjacent_words)
    )
    bigrams = reduce(DataFrame.union, _cross_line_bigrams(lines), in_line_bigrams)
    return bigrams.dropna().groupBy("word", "next_word").count()


def collocations(bigrams: DataFrame, min_count: int) -> DataFrame:
    """Score the ``bigram_counts`` of at least ``min_count`` by pointwise mutual information.

    ``pmi`` is the natural log of the ratio of observed to expected count. Rarer bigrams contribute
    to the expected counts but are not scored, as their scores would be mostly noise.
    """
    bigrams = checkpoint(bigrams)
    scored = bigrams.filter(col("count") >= min_count)
    for word_col in ("word", "next_word"):
        totals = bigrams.groupBy(word_col).agg(F.sum("count").alias(f"n_{word_col}"))
        scored = lookup_join(
            scored, totals.filter(col(f"n_{word_col}") >= min_count), [word_col]
        )
    expected_count = (
        col("n_word") / bigrams.agg(F.sum("count")).scalar() * col("n_next_word")
    )
    return scored.select(
        *bigrams.columns, log(col("count") / expected_count).alias("pmi")
    )


def cluster_books(lines: DataFrame, n_words: int, k: int, iterations: int) -> DataFrame:
    """Run k-means on the frequencies of the top ``n_words`` words, seeded by the first ``k`` books."""
    space = CoordinateSpace(tuple(f"share{i}" for i in range(n_words)))
    vectors = checkpoint(_top_word_frequencies(lines, space.axes))
    seeds = (
        vectors.orderBy("book_id").limit(k).withColumnRenamed("book_id", "cluster_id")
    )
    centers = kmeans.fit(vectors, seeds, iterations, space=space)
    return kmeans.label(vectors, centers, space=space).select(
        "book_id", "cluster_id", zero_if_negligible(col("distance")).alias("distance")
    )


def _counts(lines: DataFrame) -> DataFrame:
    """Return checkpointed word counts per book, keeping each short book in a single partition.

    Short books are repartitioned as raw text and then counted, so a later per-book sum or top-N is
    fully reduced map-side. Long books are pre-aggregated and distributed by word. If the number of
    long books exceeds the broadcast limit, only the longest are treated as long.
    """
    spark = lines.sparkSession
    long_books = broadcast(
        lines.groupBy("book_id")
        .agg(F.sum(octet_length("line")).alias("n_bytes"))
        .filter(col("n_bytes") > _SHORT_BOOK_BYTES)
        .orderBy(desc("n_bytes"))
        .limit(settings.max_broadcast_rows(spark))
        .transform(checkpoint)
    )
    # Partial and final aggregation both run in the post-shuffle task, so halve its share of books.
    n_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    short_book_lines = lines.join(long_books, "book_id", "anti").repartition(
        n_partitions, "book_id"
    )
    long_book_lines = lines.join(long_books, "book_id", "semi")
    return checkpoint(
        count_words(short_book_lines, by=["book_id"]).union(
            count_words(long_book_lines, by=["book_id"])
        )
    )


def _with_document_frequency(counts: DataFrame) -> DataFrame:
    """Add each word's document frequency as ``n_holders``, without shuffling common words' rows.

    If the vocabulary exceeds the broadcast limit, a word is common when it has over 1 / limit of
    the rows. Common words always fit in a broadcast, and the rest are too rare to cause skew.
    """
    doc_freqs, n_words = materialize_and_count(
        counts.groupBy("word").agg(F.count("*").alias("n_holders"))
    )
    broadcast_limit = settings.max_broadcast_rows(counts.sparkSession)
    if n_words <= broadcast_limit:
        return lookup_join(counts, doc_freqs, ["word"])
    is_common = (
        col("n_holders") * broadcast_limit > doc_freqs.agg(F.sum("n_holders")).scalar()
    )
    joined = lookup_join(counts, doc_freqs.filter(is_common), ["word"], "left")
    rare_words = joined.filter(isnull("n_holders"))
    rare_words = rare_words.withColumn(
        "n_holders", F.count("*").over(Window.partitionBy("word"))
    )
    return joined.filter(isnotnull("n_holders")).union(rare_words)


def _top_word_frequencies(lines: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Return per-book relative frequencies of the top corpus words, as ``output_cols`` by rank.

    Scanning the text twice is cheaper than shuffling every book's vocabulary: the second pass
    groups all other words under rank 0.
    """
    top_rows = count_words(lines).orderBy(desc("count"), "word").take(len(output_cols))
    top_words = [row.word for row in top_rows]
    rank = array_position(lit(top_words).cast("array<string>"), col("word"))
    book_counts = (
        lines.select("book_id", explode(words("line")).alias("word"))
        .groupBy(
            "book_id", when(col("word").isin(top_words), col("word")).alias("word")
        )
        .count()
        .withColumn("entry", struct(coalesce(rank, lit(0)), "count"))
        .groupBy("book_id")
        .agg(
            map_from_entries(collect_list("entry")).alias("counts"),
            F.sum("count").alias("length"),
        )
    )
    frequency_exprs = [
        f"coalesce(counts[{i}], 0) / length AS {name}"
        for i, name in enumerate(output_cols, 1)
    ]
    return book_counts.selectExpr("book_id", *frequency_exprs)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.select("book_id", "line_no", "line")
        .filter(col("line").isNotNull())
        .distinct()
    )


def _cross_line_bigrams(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the bigrams that span a line break, first within passages and then between them.

    Lines without words are kept as nulls. A filter would be pushed down below the deduplication,
    causing a second shuffle of the text.
    """
    segments = lines.select(
        "book_id",
        # Flip the sign bit so that line numbers keep their order when treated as unsigned.
        col("line_no").bitwiseXOR(-(2**63)).alias("position"),
        first_word("line").alias("first"),
        last_word("line").alias("last"),
    )
    passage_window = Window.partitionBy("book_id", "passage").orderBy("position")
    preceding_window = passage_window.rowsBetween(Window.unboundedPreceding, -1)
    nonempty_position = when(isnotnull("first"), col("position"))
    for bits in _PASSAGE_BITS:
        segments = segments.withColumn("passage", shiftrightunsigned("position", bits))
        segments = segments.repartition("book_id", "passage")
        yield segments.select(
            last("last", ignorenulls=True).over(preceding_window), "first"
        )
        segments = segments.groupBy("book_id", col("passage").alias("position")).agg(
            min_by("first", nonempty_position).alias("first"),
            max_by("last", nonempty_position).alias("last"),
        )
