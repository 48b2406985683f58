"""Cache points by tile, for fits with too many centers to broadcast.

The points are shuffled into tiles once. In each iteration, the centers are partitioned by the same
tiles and each point finds the nearest center in its own tile. A point is only shuffled to another
tile if that tile may contain a center at least as close, so the result matches a global search.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lexmast import settings
from lexmast.operators import lloyd
from lexmast.operators.joins import SALT_COLUMN, cogroup, salt_hot_keys
from lexmast.operators.layout import ColumnLayout
from lexmast.operators.nearest import apply_position_udf
from lexmast.operators.point_blocks import sum_by, compute_z_order
from lexmast.operators.site_index import NO_SITE, SiteIndex
from lexmast.operators.sizing import get_bucket_count, get_task_count
from lexmast.scratch import checkpoint

_SAMPLES_PER_TILE = 32

# Field order matters: the minimum under lexicographic comparison is the best match.
_MATCH_FIELDS = {
    "_distance": pa.float64(),
    "_rank": pa.int64(),
    "cluster_id": pa.int64(),
}


class PointTiles:
    """The distinct positions of a DataFrame of points, packed into one row per tile.

    Use as a context manager to cache the tiles. Lineage is preserved, so tiles on a lost
    executor are recomputed.
    """

    def __init__(
        self, points: DataFrame, layout: ColumnLayout, weight: str | None = None
    ):
        spark = points.sparkSession
        positions = checkpoint(
            points.groupBy(*layout.keys, *layout.axes).agg(
                count("*").alias("n_points"), F.sum(weight or lit(1)).alias("weight")
            )
        )
        n_positions = positions.count()
        limit = settings.max_broadcast_rows(spark)
        # Tiles can be up to twice the target size, so double the tile count to compensate.
        self._n_tiles = 2 * get_bucket_count(spark, n_positions)
        self._n_tasks = 2 * get_task_count(spark, n_positions)
        n_samples = min(limit, n_positions, self._n_tiles * _SAMPLES_PER_TILE)
        sample = (
            positions.sample(n_samples / max(n_positions, 1), seed=0)
            .limit(limit)
            .toArrow()
        )
        # Each tile is a leaf of this index, so tiles are smaller where points are dense.
        self._map = SiteIndex(
            *layout.locate(sample), max(1, n_samples // self._n_tiles)
        )

        def pack_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.drop_columns("_tile").take(
                np.argsort(compute_z_order(layout.locate(rows)[1]))
            )
            return pa.table({"_tile": [key[0]], "rows": [_serialize_table(rows)]})

        tiles = self._by_tile(positions, layout).groupBy("_tile")
        packed = tiles.applyInArrow(pack_tile, "_tile long, rows binary")
        self._packed = packed.repartition(self._n_tasks, "_tile")

    def __enter__(self) -> "PointTiles":
        self._packed.persist()
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    @contextmanager
    def totals(
        self, centers: DataFrame, layout: ColumnLayout
    ) -> Iterator[DataFrame | None]:
        """Run one pass and yield a DataFrame with a ``lloyd.totals_schema`` row per assigned id.

        Consume the result inside the ``with`` block. Yields ``None`` if the centers are so skewed
        relative to the points that one tile would hold too many for a single task.
        """
        limit = settings.rows_per_task(centers.sparkSession)
        required_cols = dict.fromkeys(
            [*layout.keys, *layout.axes, layout.id, layout.rank]
        )
        centers = self._by_tile(
            centers.select(*required_cols).where(_is_finite(layout)), layout
        )
        with _cached(centers):
            bounds_index = self._outlines(centers, layout, limit)
            if bounds_index is None:
                yield None
                return
            with _cached(
                _search_local_tile(self._packed, centers, bounds_index, layout)
            ) as local_results:
                columns = lloyd.totals_schema(len(layout.axes)).names
                resolved = local_results.where(isnull("_tile")).select(*columns)
                border = _search_remote_tiles(
                    local_results.where(isnotnull("_tile")), centers, layout, limit
                )
                sums = [
                    F.sum(name).alias(name)
                    for name in columns
                    if name not in lloyd.KEYS
                ]
                yield resolved.union(border.select(*columns)).groupBy(*lloyd.KEYS).agg(
                    *sums
                )

    def _by_tile(self, df: DataFrame, layout: ColumnLayout) -> DataFrame:
        """Add a ``_tile`` column and repartition by it.

        Negative ids are overflow tiles outside the index. Each group that the sample missed goes
        to a single overflow tile, and non-finite positions are hashed evenly across them.
        """
        tile_index = self._map
        leaf = apply_position_udf(
            lambda *args: pa.array(tile_index.home_leaves(*args)), "long", layout
        )
        groups = [col(key).cast("long") for key in layout.keys]
        non_finite_coords = [
            when(~_is_finite(layout), col(axis)) for axis in layout.axes
        ]
        overflow_tile = -1 - pmod(
            xxhash64(*groups, *non_finite_coords), lit(self._n_tiles)
        )
        tile = when(col("_tile") == NO_SITE, overflow_tile).otherwise(col("_tile"))
        tiled = df.withColumn("_tile", leaf).withColumn("_tile", tile)
        return tiled.repartition(self._n_tasks, "_tile")

    def _outlines(
        self, centers: DataFrame, layout: ColumnLayout, limit: int
    ) -> SiteIndex | None:
        """Copy the index, bounding each tile by its centers; ``None`` if any has over ``limit``."""
        bound_aggs = [agg_fn(axis) for agg_fn in (F.min, F.max) for axis in layout.axes]
        boxes = centers.groupBy("_tile").agg(count("*"), *bound_aggs).toArrow()
        tiles, sizes, *bounds = (column.to_numpy() for column in boxes.columns)
        if sizes.max(initial=0) > limit:
            return None
        bounds_index = deepcopy(self._map)
        is_indexed = tiles >= 0
        bounds_index.empty_boxes()
        bounds_index.resize_leaves(
            tiles[is_indexed], *np.split(np.array(bounds)[:, is_indexed], 2)
        )
        return bounds_index


def _search_local_tile(
    packed: DataFrame, centers: DataFrame, bounds_index: SiteIndex, layout: ColumnLayout
) -> DataFrame:
    """Return totals for points resolved in their own tile, and probe rows for the remaining points.

    A probe holds the target ``_tile`` and the point's position, own totals and current best match.
    """
    schema = _probe_schema(layout)
    totals_schema = lloyd.totals_schema(len(layout.axes))

    def search_tile(tile: pa.Table, center_rows: pa.Table) -> pa.Table:
        if not tile.num_rows:
            return schema.empty_table()
        points = pa.ipc.open_stream(tile["rows"][0].as_buffer()).read_all()
        (groups, coords), weights = layout.locate(points), points["weight"].to_numpy()
        distances, ranks, ids = _find_best_matches(groups, coords, center_rows, layout)
        point_totals = [
            groups,
            ids,
            points["n_points"],
            weights,
            *lloyd.iter_sum_terms(coords, weights),
        ]
        point_totals = pa.table(point_totals, schema=totals_schema)

        rows, tiles = bounds_index.leaves_to_search(groups, coords, distances)
        is_remote = tiles != tile["_tile"][0].as_py()
        rows, tiles = rows[is_remote], tiles[is_remote]
        probes = [
            *point_totals.take(rows).columns,
            *coords[:, rows],
            distances[rows],
            ranks[rows],
            tiles,
        ]
        resolved = sum_by(
            point_totals.filter(np.bincount(rows, minlength=len(groups)) == 0),
            lloyd.KEYS,
        )
        tables = [pa.table(probes, schema=schema), resolved]
        return pa.concat_tables(tables, promote_options="default")

    return cogroup(packed, centers, ["_tile"]).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )


def _search_remote_tiles(
    probes: DataFrame, centers: DataFrame, layout: ColumnLayout, limit: int
) -> DataFrame:
    """Return one row per border point with its best match across all tiles."""
    schema = _probe_schema(layout)
    probe_layout = layout._replace(by="group")

    def search_tile(probe_rows: pa.Table, center_rows: pa.Table) -> pa.Table:
        if not probe_rows.num_rows:
            return schema.empty_table()
        columns = {name: probe_rows[name].to_numpy() for name in schema.names}
        candidate = dict(
            zip(
                _MATCH_FIELDS,
                _find_best_matches(
                    *probe_layout.locate(probe_rows), center_rows, layout
                ),
            )
        )
        is_better = False
        for name in reversed(_MATCH_FIELDS):
            is_better = np.where(
                candidate[name] == columns[name],
                is_better,
                candidate[name] < columns[name],
            )
        best = {
            name: np.where(is_better, candidate[name], columns[name])
            for name in _MATCH_FIELDS
        }
        return pa.table(columns | best, schema=schema)

    salted_dfs = salt_hot_keys(probes, centers, ["_tile"], limit)
    matched = cogroup(*salted_dfs, ["_tile", SALT_COLUMN]).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )
    point_cols = [
        name for name in schema.names if name not in (*_MATCH_FIELDS, "_tile")
    ]
    return matched.groupBy(*point_cols).agg(
        F.min(struct(*_MATCH_FIELDS))["cluster_id"].alias("cluster_id")
    )


def _find_best_matches(
    groups: np.ndarray, coords: np.ndarray, center_rows: pa.Table, layout: ColumnLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's ``_MATCH_FIELDS`` values; the distance is infinite if unmatched."""
    sites = layout.sites(center_rows)
    (indices,), (distances,) = SiteIndex(sites.groups, sites.coords).nearest(
        groups, coords
    )
    ranks = np.append(sites.ranks, 0)
    ids = np.append(sites.ids, lloyd.UNASSIGNED)
    return distances, ranks[indices], ids[indices]


def _probe_schema(layout: ColumnLayout) -> pa.Schema:
    coord_fields = [(axis, pa.float64()) for axis in layout.axes]
    probe_fields = [
        ("_distance", pa.float64()),
        ("_rank", pa.int64()),
        ("_tile", pa.int64()),
    ]
    return pa.schema(
        [*lloyd.totals_schema(len(layout.axes)), *coord_fields, *probe_fields]
    )


def _is_finite(layout: ColumnLayout) -> Column:
    return reduce(
        and_, [(F.abs(axis) < float("inf")).eqNullSafe(True) for axis in layout.axes]
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
