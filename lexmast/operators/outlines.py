"""Convex hulls of clusters.

The hull of a union equals the hull of its parts' vertices. Each task therefore reduces its points
to a partial hull first, and only those vertices are shuffled and merged, in two stages.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    floor,
    posexplode,
    spark_partition_id,
    struct,
)

from lexmast.operators.layout import to_list_array
from lexmast.operators.sizing import rebatch_into_blocks

_UNITS_PER_DEGREE = 1_000_000
_TASKS_PER_MERGE = 256


def compute_convex_hulls(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the vertices of each group's convex hull as ``x`` and ``y`` in microdegrees.

    ``corner_no`` runs counter-clockwise from the lowest (x, y). Integer coordinates make the
    orientation test exact, so a collinear point on an edge is never reported as a vertex.
    """
    quantized = points.select(
        *keys,
        F.round(col("lon") * _UNITS_PER_DEGREE).cast("long").alias("x"),
        F.round(col("lat") * _UNITS_PER_DEGREE).cast("long").alias("y"),
    )
    schema = quantized.select(
        *keys, array(struct("x", "y")).alias("corners")
    ).schema.toNullable()

    def compute_partial_hulls(batches):
        for rows in rebatch_into_blocks(batches):
            groups = rows.group_by(keys, use_threads=False)
            for batch in groups.aggregate([("x", "list"), ("y", "list")]).to_batches():
                x, y = batch["x_list"], batch["y_list"]
                vertices = _compute_hull_vertices(
                    x.value_parent_indices(), x.flatten(), y.flatten()
                )
                yield batch.select(keys).append_column("corners", vertices)

    def compute_merged_hulls(batches):
        for batch in batches:
            candidates = batch["corners"]
            vertices = _compute_hull_vertices(
                candidates.value_parent_indices(), *candidates.flatten().flatten()
            )
            yield batch.select(keys).append_column("corners", vertices)

    def merge_hulls(hulls, *extra_keys):
        grouped = hulls.groupBy(*keys, *extra_keys).agg(
            flatten(collect_list("corners")).alias("corners")
        )
        return grouped.mapInArrow(compute_merged_hulls, schema)

    partial_hulls = quantized.mapInArrow(compute_partial_hulls, schema)
    partial_hulls = partial_hulls.withColumn(
        "_step", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    return (
        merge_hulls(merge_hulls(partial_hulls, "_step"))
        .select(*keys, posexplode("corners").alias("position", "corner"))
        .select(*keys, (col("position") + 1).alias("corner_no"), "corner.*")
    )


def _compute_hull_vertices(group_ids: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return one list of hull vertices per group. Group ids must be consecutive from 0."""
    points = np.array([group_ids, x, y], dtype=np.int64)
    points = points[:, np.lexsort(points[::-1])]
    points = points[:, np.diff(points, prepend=-1).any(axis=0)]
    lower = _prune_to_convex_chain(points)
    upper = _prune_to_convex_chain(points[:, ::-1])
    # Drop the upper chain's endpoints, which are already in the lower chain.
    upper_interior = upper[:, 1:-1][:, upper[0, :-2] == upper[0, 2:]]
    points = np.concatenate((lower, upper_interior), axis=1)
    group_ids, x, y = points[:, np.argsort(points[0], kind="stable")]
    return to_list_array(np.bincount(group_ids), {"x": x, "y": y})


def _prune_to_convex_chain(points: np.ndarray) -> np.ndarray:
    """Drop points from each group's sorted chain until every interior point is a left turn."""
    while True:
        group_diff, dx, dy = np.diff(points)
        is_interior = (group_diff[:-1] == 0) & (group_diff[1:] == 0)
        non_convex = np.flatnonzero(
            is_interior & (dx[:-1] * dy[1:] <= dy[:-1] * dx[1:])
        )
        if not len(non_convex):
            return points
        points = np.delete(points, non_convex + 1, axis=1)
