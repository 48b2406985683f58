"""Approximate word statistics whose memory use is independent of vocabulary size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from lexmast.functions.text import words
from lexmast.operators.sizing import coalesce_large_scan
from lexmast.scratch import checkpoint

# A sketch retains the 2 ** 14 smallest word hashes (128 KiB), giving a standard error of 0.8%.
_SKETCH_BITS = 14

_COUNTERS_SCHEMA = pa.schema([("word", pa.string()), ("estimate", pa.int64())])


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact ``n_words`` and a vocabulary ``sketch`` for each ``day`` that has words.

    A theta sketch depends only on the set of words, not on their order or frequency.
    """
    return (
        coalesce_large_scan(lines)
        .select("day", explode(words("line")).alias("word"))
        .groupBy("day")
        .agg(
            count("*").alias("n_words"),
            theta_sketch_agg("word", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from ``build_daily_sketches`` output.

    To start from a later day, filter the sketches first.
    """
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_BITS).over(
        Window.orderBy("day")
    )
    return sketches.select(
        "day",
        "n_words",
        theta_sketch_estimate("sketch").alias("distinct_day"),
        theta_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def find_frequent_words(lines: DataFrame, share: float, error: float) -> DataFrame:
    """Return all words with a relative frequency of at least ``share``, none below ``share - error``.

    Each task builds a Misra-Gries summary with ``1 / error`` counters, and the summaries are summed.
    An ``estimate`` never overcounts, and undercounts by less than ``error`` times the exact
    ``total``, regardless of input order or partitioning.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    n_counters = math.ceil(1 / error)

    def summarize_partition(batches):
        counters = _COUNTERS_SCHEMA.empty_table()
        n_tokens = 0
        for batch in batches:
            tokens = batch.column(0).flatten()
            counters = _update_counters(counters, tokens, n_counters)
            n_tokens = n_tokens + len(tokens)
        yield from counters.to_batches()
        # A sentinel row with a null word holds the partition's total token count.
        yield pa.record_batch([[None], [n_tokens]], schema=_COUNTERS_SCHEMA)

    estimates = checkpoint(
        coalesce_large_scan(lines)
        .select(words("line").alias("words"))
        .mapInArrow(summarize_partition, "word string, estimate long")
        .groupBy("word")
        .agg(F.sum("estimate").alias("estimate"))
    )
    total = estimates.filter(isnull("word")).agg(F.sum("estimate")).scalar()
    is_frequent = col("word").isNotNull() & (
        col("estimate") >= col("total") * (share - error)
    )
    return estimates.withColumn("total", total).filter(is_frequent)


def _update_counters(counters: pa.Table, tokens: pa.Array, n_counters: int) -> pa.Table:
    """Add the token counts, then decrement all counters until at most ``n_counters`` remain."""
    batch_counts = pa.table(tokens.value_counts().flatten(), schema=_COUNTERS_SCHEMA)
    merged = (
        pa.concat_tables([counters, batch_counts])
        .group_by("word", use_threads=False)
        .aggregate([("estimate", "sum")])
    )
    counts = merged["estimate_sum"].to_numpy()
    if len(counts) > n_counters:
        counts = counts - np.sort(counts)[-n_counters - 1]
    return pa.table([merged["word"], counts], schema=_COUNTERS_SCHEMA).filter(
        counts > 0
    )
