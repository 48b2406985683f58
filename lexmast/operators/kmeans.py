"""Seeded k-means.

Each iteration assigns every point to its nearest center, then replaces all centers with the mean
per cluster id. As a result, seeds with duplicate ids act as separate centers for one iteration and
then merge, and empty clusters are dropped permanently. Points with no finite distance to any center
form the cluster ``UNASSIGNED``, which is averaged like the others. Ties are broken by the lowest
seed ``seq`` in the first iteration, and by the lowest id afterwards.

A fit stops early only when an iteration leaves the centers exactly unchanged, with no tolerance.
"""

import logging
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from lexmast import settings
from lexmast.functions.geo import PLANE, CoordinateSpace
from lexmast.functions.sums import stable_mean
from lexmast.operators import lloyd
from lexmast.operators.layout import ColumnLayout
from lexmast.operators.nearest import find_nearest_site
from lexmast.operators.point_blocks import PointBlocks
from lexmast.operators.point_tiles import PointTiles
from lexmast.operators.sizing import Rows, to_dataframe, collect_if_small
from lexmast.scratch import checkpoint

_log = logging.getLogger(__name__)


def fit(points: DataFrame, seeds: Rows, iterations: int = 10, **options) -> DataFrame:
    """Run k-means and return the final centers. See ``iterate`` for options and output columns."""
    (centers,) = deque(iterate(points, seeds, iterations, **options), maxlen=1)
    return to_dataframe(points.sparkSession, centers)


def label(
    points: DataFrame,
    centers: Rows,
    by: str | None = None,
    space: CoordinateSpace = PLANE,
) -> DataFrame:
    """Add the ``cluster_id`` of each point's nearest center and the ``distance`` to it.

    A point with no finite distance to any center gets ``UNASSIGNED`` and a null distance.
    """
    layout = center_layout(centers, by, space)
    matched = find_nearest_site(
        points, centers, layout.id, tie_break=layout.rank, by=by, space=space
    )
    return matched.fillna({"cluster_id": lloyd.UNASSIGNED})


def step(
    points: DataFrame,
    centers: Rows,
    by: str | None = None,
    weight: str | None = None,
    space: CoordinateSpace = PLANE,
) -> DataFrame:
    """Return the centers after one iteration, using a nearest-neighbor join and an aggregation."""
    new_centers = (
        label(points, centers, by, space)
        .groupBy(*filter(None, [by]), "cluster_id")
        .agg(
            *[stable_mean(axis, weight).alias(axis) for axis in space.axes],
            count("*").alias("n_points"),
            F.sum(weight or lit(1)).alias("weight"),
        )
    )
    return _normalize_centers(new_centers, space)


def iterate(
    points: DataFrame,
    seeds: Rows,
    iterations: int,
    *,
    by: str | None = None,
    variants: Sequence[int] = (0,),
    weight: str | None = None,
    space: CoordinateSpace = PLANE,
) -> Iterator[Rows]:
    """Yield the centers after each iteration, stopping after the first that leaves them unchanged.

    Centers have ``by``, ``cluster_id``, the coordinates, and the cluster's ``n_points`` and total
    ``weight``. While the centers are within the broadcast limit, an iteration is one pass over the
    cached points, with no shuffle of points. Above the limit, the points are cached by tile and the
    centers stay distributed and are shuffled to the tiles, until enough have merged or been dropped.

    Args:
        seeds: The initial centers: ``cluster_id``, the coordinates, and optionally ``seq``.
        by: A non-null integer column of both inputs; each value is clustered separately.
        variants: Group key offsets. Each point is included in group ``by + variant`` for every
            variant, so that several models can be fitted to one cached copy of the points.
        weight: A positive integer column of the points; a point counts as that many copies.
        space: The coordinate columns of both inputs.
    """
    settings.require_positive(iterations=iterations)
    keys = [by] if by else []
    points = points.select(*keys, *space.axes, *([weight] if weight else []))
    n_groups, n_points = (
        points.groupBy(*keys).count().agg(count("*"), F.sum("count")).first()
    )
    # Reserve one row per clustering, since each may add an UNASSIGNED center.
    n_clusterings = n_groups * len(variants)
    row_limit = settings.max_broadcast_rows(points.sparkSession) - n_clusterings

    def can_broadcast(table: Rows) -> bool:
        return isinstance(table, pa.Table) and len(table) <= row_limit

    centers, n_completed = collect_if_small(seeds), 0
    if not can_broadcast(centers):
        for new_centers in _iterate_by_tile(
            points, centers, iterations, by, variants, weight, space
        ):
            yield new_centers
            centers = collect_if_small(new_centers)
            n_completed = n_completed + 1
            if can_broadcast(centers):
                break
        else:
            return

    layout = center_layout(centers, by, space)
    max_centers = len(centers) + n_clusterings
    sites = layout.sites(centers)
    schema = lloyd.totals_schema(len(space.axes))
    with PointBlocks(points, n_points or 0, layout, weight, variants) as blocks:
        for iteration in range(n_completed + 1, iterations + 1):
            totals = blocks.total(
                lloyd.ClusterAssigner(sites).totals, schema, lloyd.KEYS, max_centers
            )
            prev_sites, sites = sites, lloyd.compute_centers(totals, space)
            _log.info("iteration %d leaves %d centers", iteration, len(sites.ids))
            yield lloyd.centers_to_table(sites, totals, layout)
            if lloyd.has_converged(prev_sites, sites):
                _log.info("the centers have stopped moving")
                return


def center_layout(
    centers: Rows, by: str | None = None, space: CoordinateSpace = PLANE
) -> ColumnLayout:
    """Return the column layout of seeds or centers. Ties break on ``seq`` if present, else id."""
    rank_column = "seq" if "seq" in centers.schema.names else "cluster_id"
    return ColumnLayout(space.axes, by, "cluster_id", rank_column)


def _iterate_by_tile(
    points: DataFrame,
    centers: Rows,
    iterations: int,
    by: str | None,
    variants: Sequence[int],
    weight: str | None,
    space: CoordinateSpace,
) -> Iterator[DataFrame]:
    """Like ``iterate``, but for any number of centers, which are never collected to the driver."""
    if by:
        points = points.withColumn(by, explode(array(*[col(by) + v for v in variants])))
    centers = to_dataframe(points.sparkSession, centers)
    with PointTiles(points, center_layout(centers, by, space), weight) as tiles:
        for iteration in range(1, iterations + 1):
            with tiles.totals(centers, center_layout(centers, by, space)) as totals:
                if totals is None:
                    _log.info(
                        "the centers crowd into one tile, so the points go to them"
                    )
                    new_centers = step(points, centers, by, weight, space)
                else:
                    new_centers = _compute_centers(totals, points, by, space)
                prev_centers, centers = centers, checkpoint(new_centers)
            _log.info("iteration %d kept its centers distributed", iteration)
            yield centers
            if iteration > 1 and _centers_equal(centers, prev_centers):
                return


def _compute_centers(
    totals: DataFrame, points: DataFrame, by: str | None, space: CoordinateSpace
) -> DataFrame:
    """Compute centers from fully aggregated totals, with the same columns as ``step`` returns."""
    keys = [col("group").cast(points.schema[by].dataType).alias(by)] if by else []
    weight = col("weight")
    means = [
        (col(f"coarse{i}") / weight + col(f"fine{i}") / weight).alias(axis)
        for i, axis in enumerate(space.axes)
    ]
    return _normalize_centers(
        totals.select(*keys, "cluster_id", *means, "n_points", "weight"), space
    )


def _normalize_centers(means: DataFrame, space: CoordinateSpace) -> DataFrame:
    if not space.unit_length:
        return means
    l2_norm = sqrt(sum(col(axis) * col(axis) for axis in space.axes))
    return means.withColumns({axis: try_divide(axis, l2_norm) for axis in space.axes})


def _centers_equal(centers: DataFrame, before: DataFrame) -> bool:
    """Return whether the centers are identical, shuffling them only if their checksums match."""
    checksum = bit_xor(xxhash64(*centers.columns))
    return (
        not centers.union(before).agg(checksum).first()[0]
        and centers.exceptAll(before).isEmpty()
    )
