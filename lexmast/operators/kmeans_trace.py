"""Per-iteration convergence metrics for k-means."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from lexmast import settings
from lexmast.functions.geo import distance_to
from lexmast.operators import kmeans
from lexmast.operators.lloyd import ClusterAssigner
from lexmast.operators.point_blocks import Block
from lexmast.operators.runs import join_centers
from lexmast.operators.sizing import (
    Rows,
    to_dataframe,
    collect_if_small,
    rebatch_into_blocks,
)

_METRICS_SCHEMA = "n_centers long, n_moved long, sse double"


def trace_convergence(
    points: DataFrame, seeds: DataFrame, iterations: int
) -> DataFrame:
    """Return ``n_centers``, ``n_moved`` (reassigned points) and ``sse`` for each ``iteration``.

    ``n_centers`` and ``sse`` refer to the updated centers. The fit keeps only its centers, and one
    extra pass replays as many iterations as fit within the broadcast limit, so labels are never
    stored. Iterations whose centers exceed the limit are replayed with joins.
    """
    spark, points = points.sparkSession, points.select("lat", "lon")

    def can_broadcast(history):
        tables = [table for table in history if table is not None]
        is_collected = all(isinstance(table, pa.Table) for table in tables)
        return is_collected and sum(map(len, tables)) <= settings.max_broadcast_rows(
            spark
        )

    def compute_metrics(history):
        return (
            _compute_metrics_by_replay
            if can_broadcast(history)
            else _compute_metrics_by_join
        )(points, history)

    # An iteration's metrics need its own output centers and those of the two previous iterations.
    metrics, history = [], [None, collect_if_small(seeds)]
    for centers in kmeans.iterate(points, history[-1], iterations):
        if len(history) > 2 and not can_broadcast([*history, centers]):
            metrics, history = metrics + compute_metrics(history), history[-2:]
        history.append(centers)
    metrics += compute_metrics(history)
    # After convergence, the remaining iterations repeat the last metrics with no points reassigned.
    metrics += [(n_centers, 0, sse) for n_centers, _, sse in metrics[-1:]] * (
        iterations - len(metrics)
    )
    rows = [(iteration, *values) for iteration, values in enumerate(metrics, start=1)]
    return spark.createDataFrame(rows, f"iteration int, {_METRICS_SCHEMA}")


def _compute_metrics_by_replay(
    points: DataFrame, history: list[pa.Table | None]
) -> list[tuple]:
    layout = kmeans.center_layout(history[-1])
    prev_assigner, *assigners = (
        (
            None
            if table is None
            else ClusterAssigner(kmeans.center_layout(table).sites(table))
        )
        for table in history
    )

    def replay_block(block: Block) -> Iterator[dict]:
        labels = prev_assigner.labels(block) if prev_assigner else None
        for step, (assigner, next_assigner) in enumerate(pairwise(assigners)):
            prev_labels = labels
            labels = assigner.labels(block)
            means = next_assigner.centers
            residuals = block.coords - means.coords.take(
                np.searchsorted(means.ids, labels), 1
            )
            yield {
                "step": step,
                "n_centers": len(means.ids),
                "n_moved": (
                    len(labels)
                    if prev_labels is None
                    else np.count_nonzero(labels != prev_labels)
                ),
                "sse": np.sum(residuals * residuals),
            }

    def replay_partition(batches):
        for table in rebatch_into_blocks(batches):
            yield pa.RecordBatch.from_pylist(
                list(replay_block(Block.of(table, layout)))
            )

    block_metrics = points.mapInArrow(replay_partition, f"step long, {_METRICS_SCHEMA}")
    totals = block_metrics.groupBy("step", "n_centers").sum("n_moved", "sse")
    return [row[1:] for row in sorted(totals.collect())]


def _compute_metrics_by_join(
    points: DataFrame, history: list[Rows | None]
) -> list[tuple]:
    prev_centers, centers, means = history
    if prev_centers is None:
        points = points.withColumn("before", lit(None).cast("long"))
    else:
        points = kmeans.label(points, prev_centers).selectExpr(
            "lat", "lon", "cluster_id AS before"
        )
    means = to_dataframe(points.sparkSession, means)
    labelled = join_centers(kmeans.label(points, centers), means, ["cluster_id"])
    metrics = labelled.agg(
        count_distinct("cluster_id").alias("n_centers"),
        count_if(~col("before").eqNullSafe(col("cluster_id"))),
        F.sum(distance_to("center_lat", "center_lon") ** 2),
    )
    return metrics.filter(col("n_centers") > 0).collect()
