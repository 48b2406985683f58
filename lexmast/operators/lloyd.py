"""One iteration of Lloyd's algorithm: aggregate per-cluster totals by block, then compute means.

Coordinates are summed as coarse and fine parts, as in ``functions.sums``, so that a converged fit
reproduces its centers exactly regardless of task completion order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lexmast.functions.geo import CoordinateSpace
from lexmast.functions.sums import COARSE_SHIFT
from lexmast.operators.layout import ColumnLayout, Sites
from lexmast.operators.point_blocks import Block, sum_by
from lexmast.operators.site_index import NO_SITE, SiteIndex, norm

# Cluster id for points that have no center at a finite distance.
UNASSIGNED = -1

KEYS = ("group", "cluster_id")

# Each chunk of adjacent points shares a shortlist of centers, if there are enough points per center.
_CHUNK_SIZE = 32
_SHORTLIST_SIZE = 3
_MIN_POINTS_PER_CENTER = 8


def totals_schema(n_axes: int) -> pa.Schema:
    """Return the output schema of ``ClusterAssigner.totals``."""
    int_fields = [(name, pa.int64()) for name in (*KEYS, "n_points", "weight")]
    sum_fields = [
        (f"{part}{i}", pa.float64())
        for i in range(n_axes)
        for part in ("coarse", "fine")
    ]
    return pa.schema(int_fields + sum_fields)


def iter_sum_terms(coords: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the points' weighted terms of the coarse sum and then the fine sum, for each axis."""
    for values in coords:
        with np.errstate(over="ignore", invalid="ignore"):
            coarse = values + COARSE_SHIFT - COARSE_SHIFT
            fine = np.where(np.isfinite(values), values - coarse, 0.0)
            weighted = weights * coarse, weights * fine
        yield from weighted


class ClusterAssigner:
    """Assigns points to the nearest of one iteration's centers. Instances are sent to executors."""

    def __init__(self, centers: Sites):
        self.centers = centers
        self._index = SiteIndex(centers.groups, centers.coords, _SHORTLIST_SIZE + 1)

    def nearest(self, block: Block) -> np.ndarray:
        """Return each point's nearest center as an index into ``centers``, or ``NO_SITE``."""
        indices = np.full(len(block.groups), NO_SITE)
        n_chunked = len(indices) - len(indices) % _CHUNK_SIZE
        if n_chunked > _MIN_POINTS_PER_CENTER * len(self.centers.ids):
            with np.errstate(over="ignore", invalid="ignore"):
                indices[:n_chunked] = self._nearest_by_run(block, n_chunked)
        unresolved = np.flatnonzero(indices == NO_SITE)
        indices[unresolved] = self._index.nearest(
            block.groups[unresolved], block.coords.take(unresolved, 1)
        )[0][0]
        return indices

    def labels(self, block: Block) -> np.ndarray:
        """Return each point's cluster id."""
        return np.append(self.centers.ids, UNASSIGNED)[self.nearest(block)]

    def totals(self, block: Block) -> pa.Table:
        """Return the count, weight and weighted coordinate sums for each center that has points."""
        bins = self.nearest(block)
        unassigned = np.flatnonzero(bins == NO_SITE)
        unassigned_groups, unassigned_bins = np.unique(
            block.groups[unassigned], return_inverse=True
        )
        bins[unassigned] = len(self.centers.ids) + unassigned_bins

        n_points = np.bincount(bins)
        non_empty = np.flatnonzero(n_points)
        columns = [
            np.append(self.centers.groups, unassigned_groups),
            np.append(self.centers.ids, np.full(len(unassigned_groups), UNASSIGNED)),
            n_points,
            np.bincount(bins, block.weights).astype(np.int64),
        ]
        columns += [
            np.bincount(bins, terms)
            for terms in iter_sum_terms(block.coords, block.weights)
        ]
        schema = totals_schema(len(block.coords))
        return pa.table([column[non_empty] for column in columns], schema=schema)

    def _nearest_by_run(self, block: Block, n_points: int) -> np.ndarray:
        """Query the index once per chunk of adjacent points, reusing the result where it is exact.

        The candidates are the centers nearest to the chunk's middle point, the pivot. A point gets
        its closest candidate if the triangle inequality rules out all other centers, and
        ``NO_SITE`` otherwise.
        """
        groups = block.groups[:n_points].reshape(-1, _CHUNK_SIZE)
        chunks = block.coords[:, :n_points].reshape(-1, *groups.shape)
        pivot = _CHUNK_SIZE // 2
        neighbors, pivot_distances = self._index.nearest(
            groups[:, pivot], chunks[:, :, pivot], _SHORTLIST_SIZE + 1
        )
        center_coords = np.column_stack(
            (self.centers.coords, np.full(len(chunks), np.inf))
        )

        best_index = np.full(groups.shape, NO_SITE)
        min_distance = np.full(groups.shape, np.inf)
        for candidate in np.sort(neighbors[:-1], axis=0):
            distance = norm(chunks - center_coords[:, candidate, None])
            np.copyto(best_index, candidate[:, None], where=distance < min_distance)
            np.minimum(min_distance, distance, out=min_distance)
        upper_bound = (min_distance + norm(chunks - chunks[:, :, pivot, None])) * (
            1 + 1e-9
        )
        is_exact = (upper_bound < pivot_distances[-1, :, None]) & (
            groups == groups[:, pivot, None]
        )
        return np.where(is_exact, best_index, NO_SITE).ravel()


def compute_centers(totals: pa.Table, space: CoordinateSpace) -> Sites:
    """Compute centers from fully aggregated totals, which must be sorted by ``KEYS``."""
    groups, ids, _, weights, *sums = (column.to_numpy() for column in totals.columns)
    coords = np.array(sums[0::2]) / weights + np.array(sums[1::2]) / weights
    if space.unit_length:
        with np.errstate(invalid="ignore"):
            coords /= norm(coords)
    return Sites(groups, ids, ids, coords)


def has_converged(previous: Sites, current: Sites) -> bool:
    """Return whether the centers are exactly unchanged, meaning the fit reached a fixed point."""
    return (
        np.array_equal(previous.groups, current.groups)
        and np.array_equal(previous.ids, current.ids)
        and np.array_equal(previous.coords, current.coords, equal_nan=True)
    )


def centers_to_table(
    centers: Sites, totals: pa.Table, layout: ColumnLayout
) -> pa.Table:
    """Convert centers to an Arrow table, adding ``n_points`` and ``weight`` from ``totals``."""
    return pa.table(
        {
            **{key: centers.groups for key in layout.keys},
            "cluster_id": centers.ids,
            **dict(zip(layout.axes, centers.coords)),
            "n_points": totals["n_points"],
            "weight": totals["weight"],
        }
    )


def fit_block(
    block: Block, seeds: Sites, iterations: int, space: CoordinateSpace
) -> tuple[Sites, pa.Table]:
    """Run k-means on groups fully contained in one block; return the final centers and totals."""
    centers = seeds
    for _ in range(iterations):
        totals = sum_by(ClusterAssigner(centers).totals(block), KEYS)
        prev_centers = centers
        centers = compute_centers(totals, space)
        if has_converged(prev_centers, centers):
            break
    return centers, totals
