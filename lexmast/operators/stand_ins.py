"""Coreset-based k-means that fits centers in a single pass over the points, without seeds.

Each task reduces its points to a fixed-size weighted coreset, and the coresets are merged in a tree
reduction. Centers are then fitted on the final coreset.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lexmast import settings
from lexmast.functions.geo import PLANE
from lexmast.operators.layout import Sites
from lexmast.operators.lloyd import fit_block
from lexmast.operators.point_blocks import Block
from lexmast.operators.site_index import SiteIndex, norm
from lexmast.operators.sizing import materialize_and_count, rebatch_into_blocks

# Lower bounds on the coreset size: in total, and per center to be fitted.
_MIN_CORESET_SIZE = 2_000
_CORESET_POINTS_PER_CENTER = 8

_SCHEMA = pa.schema([(name, pa.float64()) for name in ("weight", "lat", "lon")])
_SUMMARIES_PER_MERGE = 64
_TRIALS_PER_SEED = 12
_ITERATIONS = 30

# Initialization variance averages out over many centers, so one run is enough above the threshold.
_NUM_RESTARTS = 3
_SMALL_K_THRESHOLD = 128


def get_coreset_size(k: int) -> int:
    """Return the coreset size needed to fit ``k`` centers well."""
    return max(_MIN_CORESET_SIZE, _CORESET_POINTS_PER_CENTER * k)


def build_coreset(points: DataFrame, size: int) -> pa.Table:
    """Return at most ``size`` centroids of compact cells, with their point count as ``weight``."""

    def reduce_partition(batches):
        coreset = _SCHEMA.empty_table()
        for block in rebatch_into_blocks(batches):
            coreset = _reduce_coreset(
                pa.concat_tables([coreset, block.cast(_SCHEMA)]), size
            )
        yield from coreset.to_batches()

    weighted_df = points.select(lit(1.0).alias("weight"), "lat", "lon")
    while True:
        weighted_df, n_rows = materialize_and_count(
            weighted_df.mapInArrow(
                reduce_partition, "weight double, lat double, lon double"
            )
        )
        if n_rows <= size:
            return weighted_df.toArrow()
        weighted_df = weighted_df.repartition(
            math.ceil(n_rows / (size * _SUMMARIES_PER_MERGE))
        )


def fit_coreset(
    coreset: pa.Table, k: int, random_seed: int | Sequence[int] = 0
) -> pa.Table:
    """Fit ``k`` centers to weighted points, using greedy k-means++ initialization.

    If there are fewer than ``k`` distinct positions, each one becomes a center.
    """
    settings.require_positive(k=k)
    coreset = coreset.sort_by([(axis, "ascending") for axis in PLANE.axes])
    weights, *coords = np.array(coreset.select(_SCHEMA.names).columns)
    block = Block(np.zeros(len(weights), dtype=np.int64), weights, np.array(coords))
    rng = np.random.default_rng(random_seed)
    fits = [
        fit_block(block, _init_kmeans_plus_plus(block, k, rng), _ITERATIONS, PLANE)[0]
        for _ in range(_NUM_RESTARTS if k <= _SMALL_K_THRESHOLD else 1)
    ]
    best = min(fits, key=lambda centers: _squared_error(centers, block))
    return pa.table(
        {"cluster_id": best.ids, "lat": best.coords[0], "lon": best.coords[1]}
    )


def _reduce_coreset(points: pa.Table, size: int) -> pa.Table:
    """Repeatedly bisect the cells with the highest squared error, up to ``size`` cells."""
    weights, *coords = np.array(points.columns)
    cell_ids, row_indices = np.zeros(len(weights), dtype=np.int64), np.arange(
        len(weights)
    )
    while True:
        cell_weights = np.bincount(cell_ids, weights)
        means = (
            np.array([np.bincount(cell_ids, weights * values) for values in coords])
            / cell_weights
        )
        offsets = coords - means.take(cell_ids, 1)
        errors = np.array(
            [np.bincount(cell_ids, weights * offset**2) for offset in offsets]
        )
        is_upper = offsets[errors.argmax(0)[cell_ids], row_indices] > 0
        # A cell of identical points can't be split: even with rounding error, all fall on one side.
        upper_weights = np.bincount(cell_ids, weights * is_upper)
        loss = np.where(
            (upper_weights > 0) & (upper_weights < cell_weights), errors.max(0), 0.0
        )
        to_split = np.argsort(-loss, kind="stable")[: size - len(cell_weights)]
        to_split = to_split[loss[to_split] > loss.max() / 8]
        if not len(to_split):
            return pa.table([cell_weights, *means], schema=_SCHEMA)
        upper_cell_ids = np.arange(len(cell_weights))
        upper_cell_ids[to_split] = len(cell_weights) + np.arange(len(to_split))
        cell_ids = np.where(is_upper, upper_cell_ids[cell_ids], cell_ids)


def _init_kmeans_plus_plus(block: Block, k: int, rng: np.random.Generator) -> Sites:
    center_indices = []
    min_sq_dists = np.inf
    sampling_weights = block.weights
    while len(center_indices) < k and sampling_weights.any():
        candidates = rng.choice(
            len(sampling_weights),
            _TRIALS_PER_SEED,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists, _squared_distances(block.coords[:, candidates], block)
        )
        best = np.argmin(candidate_sq_dists @ block.weights)
        center_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
        sampling_weights = min_sq_dists * block.weights
    ids = np.arange(len(center_indices))
    return Sites(np.zeros_like(ids), ids, ids, block.coords[:, center_indices])


def _squared_error(centers: Sites, block: Block) -> float:
    _, (distances,) = SiteIndex(centers.groups, centers.coords).nearest(
        block.groups, block.coords
    )
    return distances**2 @ block.weights


def _squared_distances(centers: np.ndarray, block: Block) -> np.ndarray:
    return norm(centers[:, :, None] - block.coords[:, None, :]) ** 2
