"""Exact nearest-neighbor join.

Sites that fit within the broadcast limit are sent to every task, so the points aren't shuffled.
Otherwise the sites are partitioned into tiles of roughly equal size, and each point probes only the
tiles that may contain one of its nearest sites (usually one). Both strategies return the same rows.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    first,
    flatten,
    get,
    monotonically_increasing_id,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lexmast import settings
from lexmast.functions.geo import PLANE, CoordinateSpace
from lexmast.operators.joins import SALT_COLUMN, cogroup, salt_hot_keys
from lexmast.operators.layout import ColumnLayout, to_list_array
from lexmast.operators.ranking import top_n_per_group
from lexmast.operators.site_index import NO_SITE, SiteIndex
from lexmast.operators.sizing import (
    Rows,
    get_bucket_count,
    collect_if_small,
    materialize_and_count,
)
from lexmast.scratch import checkpoint

_log = logging.getLogger(__name__)

MATCHES = "matches"

# Field order matters: an ascending sort puts the best match first.
_MATCHES_TYPE = ArrayType(
    StructType().add("distance", "double").add("rank", "long").add("id", "long")
)

# More samples per tile tighten the search bounds, so fewer points are treated as border points.
_SAMPLES_PER_TILE = 2_048

# Tile for sites with no finite distance to a sampled site in their group, usually because the
# sample missed a small group. Only points beyond the threshold from the sample can match them.
_OVERFLOW_TILE = 2**32 - 1
_OVERFLOW_THRESHOLD = 1e150


def find_nearest_sites(
    points: DataFrame,
    sites: Rows,
    k: int,
    site_id: str,
    *,
    tie_break: str | None = None,
    by: str | None = None,
    space: CoordinateSpace = PLANE,
    zero_below: float = 0.0,
    first_within: float | None = None,
) -> DataFrame:
    """Add a ``MATCHES`` column with up to ``k`` nearest sites per point, nearest first.

    Each match has an ``id`` and a ``distance``. Non-finite distances are ignored, so the array is
    empty for a point with an invalid position. The sites are materialized once, so drop unused
    columns first.

    Args:
        site_id: Integer id column of the sites.
        tie_break: Integer site column used to break ties, lowest first. Defaults to the id.
        by: Non-null integer join key on both sides; points only match sites with the same value.
        space: Coordinate columns on both sides.
        zero_below: Distances below this threshold are treated as 0, and therefore as ties.
        first_within: Finite search radius. All sites within it are treated as being at
            distance 0, so the tie break determines the match. Requires ``k`` to be 1.
    """
    settings.require_positive(k=k)
    if first_within is not None and k != 1:
        raise ValueError(f"first_within finds one site per point, not {k}")
    layout = ColumnLayout(space.axes, by, site_id, tie_break or site_id)
    spec = _SearchSpec(layout, k, zero_below, first_within)
    sites = collect_if_small(sites)
    if isinstance(sites, pa.Table):
        return points.withColumn(
            MATCHES, apply_position_udf(spec.among(sites), _MATCHES_TYPE, layout)
        )
    return _search_by_tile(points, sites, spec)


def find_nearest_site(
    points: DataFrame, sites: Rows, site_id: str, **options
) -> DataFrame:
    """Add each point's nearest ``site_id`` and the ``distance`` to it, or nulls if unmatched.

    Accepts the same options as ``find_nearest_sites``.
    """
    match = get(MATCHES, 0)
    return find_nearest_sites(points, sites, 1, site_id, **options).select(
        *points.columns, match["id"].alias(site_id), match["distance"].alias("distance")
    )


class _SearchSpec(NamedTuple):
    layout: ColumnLayout
    k: int
    zero_below: float
    first_within: float | None

    def among(
        self, site_rows: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
        """Index the sites and return a function that maps groups and coordinates to match lists."""
        sites = self.layout.sites(site_rows)
        index = SiteIndex(sites.groups, sites.coords, self.k)
        ranks = sites.ranks
        ids = sites.ids

        def find_matches(groups, coords):
            if self.first_within is None:
                neighbors, distances = index.nearest(
                    groups, coords, self.k, self.zero_below
                )
            else:
                neighbors = index.first_within(groups, coords, self.first_within)[None]
                distances = np.zeros(neighbors.shape)
            is_match = neighbors.T != NO_SITE
            rows = neighbors.T[is_match]
            fields = {
                "distance": distances.T[is_match],
                "rank": ranks[rows],
                "id": ids[rows],
            }
            return to_list_array(is_match.sum(axis=1), fields)

        return find_matches


def _search_by_tile(
    points: DataFrame, sites: DataFrame, spec: _SearchSpec
) -> DataFrame:
    sites, candidate_tiles, tile_size = _partition_into_tiles(sites, spec)
    routed = checkpoint(
        points.withColumns(
            {"_point": monotonically_increasing_id(), "_tiles": candidate_tiles}
        )
    )
    probes = routed.select(
        "*", (size("_tiles") > 1).alias("_on_border"), explode("_tiles").alias("_tile")
    ).drop("_tiles")
    # A tile's sites are replicated per salt, so each salt should have more points than sites.
    rows_per_salt = max(settings.rows_per_task(points.sparkSession), 2 * tile_size)
    probes, sites = salt_hot_keys(
        probes, sites, [*spec.layout.keys, "_tile"], rows_per_salt
    )

    interior = _search_cogrouped_tiles(probes.where(~col("_on_border")), sites, spec)
    top_k_matches = F.slice(sort_array(flatten(collect_list(MATCHES))), 1, spec.k)
    border = (
        _search_cogrouped_tiles(probes.where("_on_border"), sites, spec)
        .groupBy("_point")
        .agg(*[first(name) for name in points.columns], top_k_matches)
    )
    return interior.select(*points.columns, MATCHES).union(border.drop("_point"))


def _partition_into_tiles(
    sites: DataFrame, spec: _SearchSpec
) -> tuple[DataFrame, Column, int]:
    """Return the sites with a ``_tile``, a column of tiles to probe, and the average tile size.

    Tiles come from a spatial index built on a sample. Each site is assigned to the leaf of its
    nearest sampled site and expands that leaf's bounding box; for a fixed radius, the leaf it falls
    into is sufficient. Each tile is a subtree, so tiles are smaller where sites are dense.
    """
    spark, (layout, k, zero_below, first_within) = sites.sparkSession, spec
    sites, n_sites = materialize_and_count(_prune_colocated_sites(sites, layout, k))
    n_tiles = get_bucket_count(spark, n_sites)
    limit = settings.max_broadcast_rows(spark)
    n_samples = min(limit, n_sites, n_tiles * _SAMPLES_PER_TILE)
    sample = layout.sites(
        sites.sample(n_samples / max(n_sites, 1), seed=0).limit(limit).toArrow()
    )
    tile_index = SiteIndex(sample.groups, sample.coords, k)
    sample_ranks = sample.ranks
    leaf_to_tile = tile_index.subtrees(n_samples // n_tiles)
    find_leaves = (
        tile_index.nearest_leaves if first_within is None else tile_index.home_leaves
    )

    def assign_tiles(groups, coords):
        leaves = find_leaves(groups, coords)
        tiles = np.append(leaf_to_tile, _OVERFLOW_TILE)[leaves]
        return pa.StructArray.from_arrays([leaves, tiles], ["_leaf", "_tile"])

    def find_knn_tiles(groups, coords):
        # The sample is a subset of the sites, so its k-th nearest site bounds the search radius.
        radius = np.maximum(tile_index.nearest(groups, coords, k)[1][-1], zero_below)
        rows, leaves = tile_index.leaves_within(groups, coords, np.nan_to_num(radius))
        return _build_tile_lists(
            rows, leaf_to_tile[leaves], radius > _OVERFLOW_THRESHOLD
        )

    def find_radius_tiles(groups, coords):
        # If a sampled site is within the radius, only leaves with a lower rank can improve on it.
        first_match = tile_index.first_within(groups, coords, first_within)
        matched = np.flatnonzero(first_match != NO_SITE)
        best_rank = np.zeros(len(first_match), np.int64)
        best_rank[matched] = sample_ranks[first_match[matched]]

        def can_improve(rows, nodes):
            return (first_match[rows] == NO_SITE) | (
                node_ranks[nodes] < best_rank[rows]
            )

        radius = np.full(len(groups), first_within)
        rows, leaves = tile_index.leaves_within(groups, coords, radius, can_improve)
        rows = np.append(rows, matched)
        leaves = np.append(leaves, tile_index.leaves_of(first_match[matched]))
        return _build_tile_lists(
            rows,
            leaf_to_tile[leaves],
            np.bincount(rows, minlength=len(first_match)) == 0,
        )

    assignment = apply_position_udf(
        assign_tiles, "struct<_leaf: long, _tile: long>", layout
    )
    sites = checkpoint(
        sites.withColumn("_home", assignment).select(*sites.columns, "_home.*")
    )
    boxes = (
        sites.where(col("_tile") != _OVERFLOW_TILE)
        .groupBy("_leaf")
        .agg(
            F.min(layout.rank),
            *[agg_fn(axis) for agg_fn in (F.min, F.max) for axis in layout.axes],
        )
    )
    leaves, ranks, *bounds = (column.to_numpy() for column in boxes.toArrow().columns)
    tile_index.resize_leaves(leaves, *np.split(np.array(bounds), 2))
    node_ranks = tile_index.least_per_node(leaves, ranks)
    tile_size = n_sites // max(1, len(np.unique(leaf_to_tile)))
    _log.info("%d sites are searched in tiles of about %d", n_sites, tile_size)
    find_tiles = find_knn_tiles if first_within is None else find_radius_tiles
    return (
        sites.drop("_leaf"),
        apply_position_udf(find_tiles, "array<long>", layout),
        tile_size,
    )


def _build_tile_lists(
    rows: np.ndarray, tiles: np.ndarray, needs_overflow: np.ndarray
) -> pa.Array:
    """Group (row, tile) pairs into distinct tiles per point, plus ``_OVERFLOW_TILE`` if flagged."""
    pairs = np.union1d(
        rows << 32 | tiles, np.flatnonzero(needs_overflow) << 32 | _OVERFLOW_TILE
    )
    return to_list_array(
        np.bincount(pairs >> 32, minlength=len(needs_overflow)), pairs % 2**32
    )


def _prune_colocated_sites(sites: DataFrame, layout: ColumnLayout, k: int) -> DataFrame:
    """Keep the first ``k`` sites by rank at each finite position; the rest can never match."""
    for axis in layout.axes:
        sites = sites.where(F.abs(axis) < float("inf"))
    return top_n_per_group(sites, [*layout.keys, *layout.axes], [layout.rank], k).drop(
        "place"
    )


def _search_cogrouped_tiles(
    probes: DataFrame, sites: DataFrame, spec: _SearchSpec
) -> DataFrame:
    schema = StructType([*probes.schema, StructField(MATCHES, _MATCHES_TYPE)])
    arrow_schema = to_arrow_schema(schema)

    def search_tile(point_rows: pa.Table, site_rows: pa.Table) -> pa.Table:
        if not point_rows.num_rows:
            return arrow_schema.empty_table()
        matches = spec.among(site_rows)(*spec.layout.locate(point_rows))
        return point_rows.append_column(MATCHES, [matches]).cast(arrow_schema)

    tile_keys = [*spec.layout.keys, "_tile", SALT_COLUMN]
    return cogroup(probes, sites, tile_keys).applyInArrow(search_tile, schema)


def apply_position_udf(
    func: Callable, result_type: DataType | str, layout: ColumnLayout
) -> Column:
    """Return a column that evaluates ``func(groups, coords)`` as an Arrow UDF."""
    input_cols = [*layout.keys, *layout.axes]

    def call(*columns: pa.Array) -> pa.Array:
        return func(*layout.locate(pa.table(list(columns), names=input_cols)))

    # Mark as nondeterministic so Spark doesn't duplicate the UDF in every filter on its result.
    return arrow_udf(call, result_type).asNondeterministic()(*input_cols)
