"""Exact farthest-first traversal in a few passes, instead of one pass per selected point.

A tentative sequence is computed from a small pool of candidates. One pass over the data then finds,
for all steps at once, the candidates farthest from the tentative points preceding each step, and
adds them to the pool. If the sequence is unchanged, it is exact. Otherwise, each pass finalizes at
least one more step.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from lexmast import settings
from lexmast.operators.ranking import top_n_per_group
from lexmast.operators.site_index import norm
from lexmast.operators.sizing import rebatch_into_blocks

_CANDIDATES_PER_STEP = 16


def farthest_first(candidates: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` points: the lowest ``seq``, then always the farthest from those selected.

    Ties are broken by lowest ``seq``. Selected rows keep their columns and gain a ``pick_no`` and
    the ``distance`` to the nearest previously selected point. Coordinates must be finite.
    """
    settings.require_positive(k=k)
    pool = selected = candidates.limit(0).toArrow()
    cached = candidates.select("*").persist()
    try:
        while True:
            pool = pa.concat_tables(
                [pool, _farthest_per_step(cached, selected, k).cast(pool.schema)]
            )
            previous, selected = selected, _traverse(pool, np.empty((2, 0)), k)
            if selected["seq"].equals(previous["seq"]):
                break
    finally:
        cached.unpersist()
    distance = when(col("pick_no") > 1, col("distance")).alias("distance")
    selected = candidates.sparkSession.createDataFrame(selected)
    return selected.select("pick_no", *candidates.columns, distance)


def _farthest_per_step(candidates: DataFrame, tentative: pa.Table, k: int) -> pa.Table:
    fixed_centers = _positions(tentative)

    def traverse_blocks(batches):
        for block in rebatch_into_blocks(batches):
            yield from _traverse(block, fixed_centers, k).to_batches()

    schema = (
        candidates.schema.toNullable()
        .add("pick_no", "integer")
        .add("distance", "double")
    )
    block_farthest = candidates.mapInArrow(traverse_blocks, schema)
    farthest = top_n_per_group(
        block_farthest, ["pick_no"], [desc("distance"), "seq"], _CANDIDATES_PER_STEP
    )
    return farthest.select(*candidates.columns).toArrow()


def _traverse(table: pa.Table, fixed_centers: np.ndarray, k: int) -> pa.Table:
    """Return the farthest row at each step, following ``fixed_centers`` and then going greedily."""
    table = table.sort_by("seq")
    coords = _positions(table)
    min_distances = np.full(table.num_rows, np.inf)
    selected_indices = []
    distances = []
    for step in range(k):
        if not min_distances.any():
            break
        selected_indices.append(min_distances.argmax())
        distances.append(min_distances[selected_indices[-1]])
        center = (
            fixed_centers[:, step]
            if step < fixed_centers.shape[1]
            else coords[:, selected_indices[-1]]
        )
        np.minimum(min_distances, norm(coords - center[:, None]), out=min_distances)
    return (
        table.take(pa.array(selected_indices, pa.int64()))
        .append_column(
            "pick_no", [pa.array(range(1, len(selected_indices) + 1), pa.int32())]
        )
        .append_column("distance", [pa.array(distances, pa.float64())])
    )


def _positions(table: pa.Table) -> np.ndarray:
    return np.array([table["lat"], table["lon"]], dtype=np.float64)
