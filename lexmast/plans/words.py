"""Word statistics for the books and documents."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmast.functions.dates import utc_date
from lexmast.jobs.word_merge import WordCountTable
from lexmast.operators import books, word_sketches, words
from lexmast.plans.inputs import book_lines, documents
from lexmast.scratch import new_scratch_path
from lexmast.sources.tables import read_table, overwrite_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the books into one row per word, with its position in the line.

    Use this for analyses that depend on word order. Returns ``book_id``, ``line_no``, ``word_no``
    and ``word``. Duplicate lines are not removed, so their words are repeated.
    """
    return words.tokenize(
        book_lines(spark, data_dir).select("book_id", "line_no", "line")
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the books."""
    return words.count_words(book_lines(spark, data_dir))


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with Unicode-aware tokenization, which keeps accented words intact.

    Use this where the a-z tokenizer in ``word_count`` would split words. Returns ``word`` and
    ``count``.
    """
    return words.count_unicode_words(book_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Return the ``n`` most frequent words and the fraction of the text they cover.

    Returns the rank (``place``), ``word``, ``count``, the word's ``share`` of all tokens, and the
    cumulative share up to that rank (``covered``). Ties are broken alphabetically.
    """
    return words.get_top_words(word_count(spark, data_dir), n)


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words at each frequency, and what each minimum-count threshold would retain.

    For each ``frequency``, returns ``n_words`` with exactly that count, ``n_words_at_least`` with
    that count or higher, and the fraction of the text ``covered`` by the latter.
    """
    return words.compute_frequency_spectrum(word_count(spark, data_dir))


def top_words_by_language(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per document language.

    Returns ``lang``, ``place``, ``word``, ``count`` and the document frequency ``n_docs``, which
    shows whether a word is widespread or limited to a few documents. Null ``lang`` values form
    their own group.
    """
    return words.get_top_words_per_group(documents(spark, data_dir), "text", "lang", n)


def word_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to the word frequencies of each document language.

    Returns ``lang``, ``n_distinct``, ``slope``, ``intercept`` and ``r_squared``. Natural text has a
    log-log slope near -1. The fit is null when all counts are equal.
    """
    return words.fit_zipf(
        words.count_words(documents(spark, data_dir), "text", ["lang"]), "lang"
    )


def word_count_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's frequency in the books with its frequency in the documents.

    A ``ratio`` above 1 means the word is more typical of the books. The ratio applies add-one
    smoothing to ``book_count`` and ``doc_count``, so it is defined for words in only one corpus.
    """
    docs = documents(spark, data_dir).withColumnRenamed("text", "line")
    comparison = words.compare_collections(book_lines(spark, data_dir), docs)
    return comparison.toDF("word", "book_count", "doc_count", "ratio")


def word_counts_by_book(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write per-book word counts to a single table, overwriting any existing one.

    Returns ``book_id``, ``word``, ``count`` and the word's ``share`` of the book's tokens.
    """
    frequencies = books.word_frequencies(book_lines(spark, data_dir))
    return overwrite_table(
        frequencies, table_path or new_scratch_path(spark, "book-counts")
    )


def book_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's length, vocabulary size, single-occurrence word count and top word.

    Returns ``book_id``, ``n_lines``, ``n_words``, ``n_distinct``, ``n_once``, ``top_word`` and
    ``mean_length``. Books with no words are included, which helps detect failed scans.
    """
    return books.vocabulary_profile(book_lines(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords of each book by TF-IDF.

    Returns ``book_id``, ``place``, ``word``, ``count`` and ``score``, where the score is
    count * log(total books / books containing the word).
    """
    return books.keywords(book_lines(spark, data_dir), n)


def book_clusters(
    spark: SparkSession,
    data_dir: str,
    n_words: int = 100,
    k: int = 8,
    iterations: int = 10,
) -> DataFrame:
    """Cluster books by their usage of the most frequent words.

    These words reflect style more than topic. Each book with at least one word gets a
    ``cluster_id`` (the ID of the cluster's seed book) and its ``distance`` from the center.
    """
    return books.cluster_books(book_lines(spark, data_dir), n_words, k, iterations)


def word_index(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Build and store an inverted index from each word to its books and first occurrence.

    Returns ``word``, the number of lines containing it (``n_lines``), its ``book_ids`` in ascending
    order, and its ``first_line_no`` in the first of those books. Duplicate lines are counted once.
    """
    index = books.word_index(read_table(spark, data_dir, "book_lines"))
    return overwrite_table(index, table_path or new_scratch_path(spark, "word-index"))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in the books.

    Each book is treated as one token sequence, so line wrapping does not affect the result. Returns
    ``word``, ``next_word`` and ``count``. Duplicate lines are counted once.
    """
    return books.bigram_counts(read_table(spark, data_dir, "book_lines"))


def word_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information (PMI) to find names and phrases.

    Returns ``word``, ``next_word``, ``count`` and ``pmi``, which is 0 for independent words.
    """
    return books.collocations(word_pair_counts(spark, data_dir), min_count)


def word_count_merge(
    spark: SparkSession,
    data_dir: str,
    table_path: str | None = None,
    daily_from: str = "2024-03-29",
) -> DataFrame:
    """Backfill stored word counts from lines before ``daily_from``, then merge daily batches.

    Lines are batched by the UTC date of ``landed_at``. Rerunning with the same ``table_path``
    counts only newly landed lines, including those for days already processed. Returns ``word``,
    ``count``, ``first_day`` and ``last_day``.
    """
    lines = book_lines(spark, data_dir)
    landed_at = col("landed_at")
    table = WordCountTable(spark, table_path or new_scratch_path(spark, "word-counts"))
    cutoff = _utc_midnight(date.fromisoformat(daily_from))
    backfill_id = f"before-{daily_from}"
    if (applied_ids := table.deliveries()) and applied_ids[0] != backfill_id:
        raise ValueError(
            f"the table began with {applied_ids[0]}, so days would be counted twice"
        )
    table.add(backfill_id, lines.filter(landed_at < cutoff))
    incremental_days = lines.filter(landed_at >= cutoff).select(utc_date("landed_at"))
    for (day,) in sorted(incremental_days.distinct().collect()):
        start = _utc_midnight(day)
        end = _utc_midnight(day + timedelta(days=1))
        table.add(str(day), lines.filter((landed_at >= start) & (landed_at < end)))
    return table.read()


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative vocabulary size from one small stored sketch per day.

    Returns ``day`` (the UTC date of ``landed_at``), the exact ``n_words``, and the estimates
    ``distinct_day`` and ``distinct_so_far``.
    """
    lines = book_lines(spark, data_dir).withColumn("day", utc_date("landed_at"))
    sketches = word_sketches.build_daily_sketches(lines)
    stored = overwrite_table(
        sketches, sketch_path or new_scratch_path(spark, "vocabulary-sketches")
    )
    return word_sketches.estimate_vocabulary_growth(stored)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find words that make up at least ``share`` of all tokens (heavy hitters), in fixed memory.

    Returns ``word``, an ``estimate`` of its count, and the exact ``total`` token count. Words that
    are below ``share`` by less than ``error`` may appear as false positives.
    """
    return word_sketches.find_frequent_words(book_lines(spark, data_dir), share, error)


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)
