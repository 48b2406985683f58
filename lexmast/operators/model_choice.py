"""Model selection for the number of clusters. All candidate models share each pass over the data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from lexmast.operators import kmeans, seeding, stand_ins
from lexmast.operators.agreement import adjusted_rand
from lexmast.operators.nearest import MATCHES, find_nearest_sites
from lexmast.operators.ranking import top_n_per_group
from lexmast.scratch import checkpoint

_NUM_FOLDS = 3


def sweep_k(
    points: DataFrame, seeds: DataFrame, k_values: Sequence[int], iterations: int
) -> DataFrame:
    """Fit each ``k`` from the first k seeds; return cluster count, largest size and ``sse``."""
    k_values = sorted(set(k_values))
    k_col = explode(lit(k_values)).alias("k")
    seeds = top_n_per_group(
        seeds.select("*", k_col), ["k"], ["seq"], max(k_values)
    ).filter("place <= k")
    centers = kmeans.fit(
        points.withColumn("k", lit(0)), seeds, iterations, by="k", variants=k_values
    )
    return (
        kmeans.label(points.select("lat", "lon", k_col), centers, by="k")
        .groupBy("k", "cluster_id")
        .agg(count("*").alias("size"), F.sum(col("distance") ** 2).alias("sse"))
        .groupBy("k")
        .agg(
            count("*").alias("n_clusters"),
            F.max("size").alias("largest"),
            F.sum("sse").alias("sse"),
        )
    )


def cross_validate(
    points: DataFrame, k_values: Sequence[int], iterations: int
) -> DataFrame:
    """Evaluate each ``k`` on held-out points and flag the best as ``chosen``.

    Points are hashed by position into three folds, so duplicates never leak between training and
    validation data. One model is trained per fold and k, and each point is scored by the models of
    the other two folds. This gives ``held_out_error`` (mean squared distance), the simplified
    ``silhouette``, and ``stability`` (the adjusted Rand index between the two models' labels).
    The k with the highest ``score`` (silhouette times stability) is chosen; ties go to the lowest.
    """
    k_values = sorted(set(k_values))
    fold = pmod(xxhash64("lat", "lon"), lit(_NUM_FOLDS))
    points = points.select("lat", "lon", fold.alias("fold"))
    centers = kmeans.fit(
        points.withColumnRenamed("fold", "model"),
        _init_fold_centers(points, k_values),
        iterations,
        by="model",
        variants=[_model(k, 0) for k in k_values],
    )
    contingency = checkpoint(_score_held_out_points(points, centers, k_values))
    metrics = contingency.groupBy("k").agg(
        F.sum("n").alias("n_held_out"),
        (F.sum("error") / F.sum("n")).alias("held_out_error"),
        (F.sum("silhouette") / F.sum("n")).alias("silhouette"),
    )
    stability = (
        adjusted_rand(contingency, ["k", "fold"])
        .groupBy("k")
        .agg(avg("adjusted_rand").alias("stability"))
    )
    return (
        metrics.join(stability, "k")
        .withColumn("score", col("silhouette") * col("stability"))
        .withColumn(
            "chosen", row_number().over(Window.orderBy(desc("score"), "k")) == 1
        )
    )


def _model(k: Column | int, fold: Column | int) -> Column | int:
    """Return the model id for the given k and fold."""
    return k * _NUM_FOLDS + fold % _NUM_FOLDS


def _score_held_out_points(
    points: DataFrame, centers: DataFrame, k_values: list[int]
) -> DataFrame:
    """Count points and sum their scores by k, fold and the other two folds' model labels."""
    held_out = points.withColumn("k", explode(lit(k_values)))
    nearest_dist, second_dist = (get(MATCHES, i)["distance"] for i in (0, 1))
    for fold_offset, suffix in ((1, "a"), (2, "b")):
        held_out = held_out.withColumn(
            "model", _model(col("k"), col("fold") + fold_offset)
        )
        score_cols = {
            f"label_{suffix}": get(MATCHES, 0)["id"],
            f"error_{suffix}": nearest_dist * nearest_dist,
            f"silhouette_{suffix}": coalesce(
                try_divide(second_dist - nearest_dist, second_dist), lit(0.0)
            ),
        }
        matched = find_nearest_sites(held_out, centers, 2, "cluster_id", by="model")
        held_out = matched.withColumns(score_cols).drop(MATCHES)
    return held_out.groupBy("k", "fold", "label_a", "label_b").agg(
        count("*").alias("n"),
        F.sum((col("error_a") + col("error_b")) / 2).alias("error"),
        F.sum((col("silhouette_a") + col("silhouette_b")) / 2).alias("silhouette"),
    )


def _init_fold_centers(points: DataFrame, k_values: list[int]) -> pa.Table:
    seeds = []
    candidates = seeding.sample_candidates(points, max(k_values), by="fold")
    for fold in range(_NUM_FOLDS):
        coreset = candidates.filter(col("fold") == fold).toArrow()
        for k in k_values:
            centers = stand_ins.fit_coreset(coreset, k, random_seed=(k, fold))
            model_ids = pa.repeat(_model(k, fold), centers.num_rows)
            seeds.append(centers.append_column("model", [model_ids]))
    return pa.concat_tables(seeds)
