"""Measure agreement between clustering runs, using position as the only join key across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    grouping_id,
    inline,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from lexmast.operators.joins import lookup_join
from lexmast.operators.ranking import add_row_number
from lexmast.scratch import checkpoint


def adjusted_rand(contingency: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``adjusted_rand`` index of two labelings and the ``n_shared`` count, per key.

    Each row of ``contingency`` holds the number of items, ``n``, with ``label_a`` and ``label_b``.
    """
    grouping_sets = [
        [*keys, "label_a", "label_b"],
        [*keys, "label_a"],
        [*keys, "label_b"],
        [*keys],
    ]
    group_sizes = contingency.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grouping_id().alias("level"), F.sum("n").alias("n")
    )
    # Use decimals because pair counts overflow 64 bits at a few billion items.
    ordered_pairs = col("n").cast("decimal(18, 0)") * (col("n") - 1).cast(
        "decimal(18, 0)"
    )
    both, in_a, in_b, total = (
        F.sum(when(col("level") == level, ordered_pairs))
        for level in range(len(grouping_sets))
    )
    only_a, only_b, neither = in_a - both, in_b - both, total - in_a - in_b + both
    both, only_a, only_b, neither = (
        n.cast("double") for n in (both, only_a, only_b, neither)
    )
    ari = try_divide(
        2 * (both * neither - only_a * only_b),
        (both + only_a) * (only_a + neither) + (both + only_b) * (only_b + neither),
    )
    return group_sizes.groupBy(*keys).agg(
        F.max("n").alias("n_shared"), coalesce(ari, lit(1.0)).alias("adjusted_rand")
    )


def run_agreement(points: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index for each pair of runs over their shared positions.

    Positions with identical labels across all runs are aggregated before runs are paired, so the
    pairing scales with the number of cluster overlaps rather than points.
    """
    overlaps = (
        _cluster_per_position(points)
        .groupBy("lat", "lon")
        .agg(sort_array(collect_list(struct("run_id", "cluster_id"))).alias("labels"))
        .groupBy("labels")
        .agg(count("*").alias("n"))
    )
    later_runs = F.slice("labels", col("position") + 2, size("labels"))
    contingency = (
        overlaps.select("*", posexplode("labels").alias("position", "a"))
        .select("n", "a.*", inline(later_runs))
        .toDF("n", "run_a", "label_a", "run_b", "label_b")
    )
    return adjusted_rand(contingency, ["run_a", "run_b"])


def match_clusters_across_runs(points: DataFrame) -> DataFrame:
    """Match each cluster to its successors: clusters in the next run that share its positions."""
    position_window = Window.partitionBy("lat", "lon").orderBy("run_id")
    transitions = checkpoint(
        _cluster_per_position(points)
        .select(
            "run_id",
            "cluster_id",
            lead("run_id").over(position_window).alias("seen_in"),
            lead("cluster_id").over(position_window).alias("seen_as"),
        )
        .groupBy("run_id", "cluster_id", "seen_in", "seen_as")
        .agg(count("*").alias("n"))
    )
    is_in_next_run = col("seen_in") == col("next_run")
    best_match = F.min(when(is_in_next_run, struct(-col("n"), "seen_as", "n")))
    return (
        lookup_join(transitions, _pair_consecutive_runs(transitions), ["run_id"])
        .groupBy("run_id", "cluster_id")
        .agg(
            F.sum("n").alias("n_positions"),
            count_if(is_in_next_run).alias("n_successors"),
            best_match["seen_as"].alias("match_id"),
            coalesce(best_match["n"], lit(0)).alias("n_matched"),
        )
    )


def _cluster_per_position(points: DataFrame) -> DataFrame:
    """Deduplicate to one row per position and run, keeping the lowest ``cluster_id``."""
    return points.groupBy("lat", "lon", "run_id").agg(
        F.min("cluster_id").alias("cluster_id")
    )


def _pair_consecutive_runs(df: DataFrame) -> DataFrame:
    runs = add_row_number(df.select("run_id").distinct(), ["run_id"], "place")
    next_runs = runs.select(
        col("run_id").alias("next_run"), (col("place") - 1).alias("place")
    )
    return runs.join(next_runs, "place").drop("place")
