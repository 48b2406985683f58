"""Greedy LTE upgrade planning: repeatedly pick the coverage gap that closes the most gaps.

A pick only affects coverage counts within twice the reach, and counts never increase. A local
maximum within that distance is therefore guaranteed to be picked with its current count. For large
networks, each pass selects such local maxima in parallel, until the remaining gaps fit in a single
task. Sorting the picks by count recovers the order of the sequential greedy algorithm.
"""

import heapq
import math
from collections import defaultdict
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    getbit,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from lexmast import settings
from lexmast.functions.geo import EARTH_RADIUS_KM, SPHERE, unit_vector
from lexmast.operators.coverage import with_network
from lexmast.operators.joins import lookup_join
from lexmast.operators.nearest import find_nearest_site
from lexmast.operators.ranking import add_group_row_number
from lexmast.operators.site_index import norm
from lexmast.scratch import checkpoint

_NEIGHBOR_OFFSETS = list(product((-1, 0, 1), repeat=len(SPHERE.axes)))
_PICK_SCHEMA = "seq long, n_closed long"

# Maximum number of locations per block in pairwise distance comparisons.
_BLOCK_SIZE = 1_024

# Depth of the Z-order curve used to form blocks. Each level halves a cube along every axis.
_Z_ORDER_LEVELS = 16

# Bounding box distances within this relative tolerance of the reach fall back to exact comparison.
_ROUNDING_TOLERANCE = 1e-9

# Cost is quadratic in dense areas, so the usual rows-per-task limit is divided by this factor.
_TASK_DIVISOR = 10


def build_upgrade_plan(gaps: DataFrame, reach_km: float) -> DataFrame:
    """Return each network's greedy picks among ``gaps``.

    Rows include ``pick_no``, ``n_closed`` and ``n_left``. A pick closes all remaining gaps within
    ``reach_km``. Ties are broken by the lowest ``seq``.
    """
    reach = 2 * math.sin(reach_km / (2 * EARTH_RADIUS_KM))
    locations = gaps.groupBy("mcc", "net", "lat", "lon").agg(
        F.min("seq").alias("seq"), count("*").alias("weight")
    )
    locations = checkpoint(with_network(locations).withColumns(unit_vector()))
    is_large = col("count") > settings.rows_per_task(gaps.sparkSession) // _TASK_DIVISOR

    def run_greedy(table: pa.Table) -> pa.Table:
        return _pick_lazy_greedy(table, reach)

    remaining = locations.select("network", "seq", "weight", *SPHERE.axes)
    picks = []
    while True:
        sized = lookup_join(
            remaining, remaining.groupBy("network").count(), ["network"]
        )
        picks.append(
            sized.filter(~is_large)
            .groupBy("network")
            .applyInArrow(run_greedy, _PICK_SCHEMA)
        )
        remaining = sized.filter(is_large).drop("count")
        if remaining.isEmpty():
            return _rank_picks(locations.join(reduce(DataFrame.union, picks), "seq"))
        maxima = checkpoint(
            _find_local_maxima(add_coverage_counts(remaining, reach), reach)
        )
        picks.append(maxima.select("seq", "n_closed"))
        matched = find_nearest_site(
            remaining,
            maxima.withColumnRenamed("seq", "pick"),
            "pick",
            by="network",
            space=SPHERE,
        )
        remaining = checkpoint(
            matched.filter(col("distance") > reach).select(remaining.columns)
        )


def _rank_picks(picks: DataFrame) -> DataFrame:
    ranked = picks.withColumn("rank", -col("n_closed"))
    numbered = add_group_row_number(ranked, ["network"], ["rank", "seq"], "pick_no")
    # A network with n gaps has fewer than sqrt(2n) distinct counts, so window partitions are small.
    lower_tiers_window = (
        Window.partitionBy("network")
        .orderBy("n_closed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tiers = (
        numbered.groupBy("network", "n_closed")
        .agg(F.max("pick_no").alias("last_no"), F.sum("n_closed").alias("closed"))
        .withColumn(
            "left_after", coalesce(F.sum("closed").over(lower_tiers_window), lit(0))
        )
    )
    n_left = col("left_after") + (col("last_no") - col("pick_no")) * col("n_closed")
    return lookup_join(numbered, tiers, ["network", "n_closed"]).select(
        "mcc", "net", "pick_no", "seq", "lat", "lon", "n_closed", n_left.alias("n_left")
    )


def _cube_keys(cube_size: float) -> dict[str, Column]:
    return {f"cube_{axis}": floor(col(axis) / cube_size) for axis in SPHERE.axes}


def _explode_to_neighbor_cubes(df: DataFrame, cube_cols: list[str]) -> DataFrame:
    """Replicate each row to its own grid cube and the 26 adjacent cubes."""
    df = df.withColumn(
        "step", explode(lit([list(offset) for offset in _NEIGHBOR_OFFSETS]))
    )
    shifted_keys = {
        name: col(name) + col("step")[axis] for axis, name in enumerate(cube_cols)
    }
    return df.withColumns(shifted_keys).drop("step")


def add_coverage_counts(
    locations: DataFrame, reach: float, block_spots: int = _BLOCK_SIZE
) -> DataFrame:
    """Add ``n_closed``, the total ``weight`` of same-network locations within chord ``reach``.

    A block entirely within reach of another contributes its total weight. Pairwise distances are
    computed only for block pairs on the boundary of the reach, so dense areas cost far less than
    an all-pairs comparison.
    """

    def sum_weights_within_reach(batches):
        for batch in batches:
            for left, right in zip(*batch.columns):
                (seq, _, *coords_a), (_, weights, *coords_b) = (
                    left.values.flatten(),
                    right.values.flatten(),
                )
                in_reach = _is_within_reach(
                    np.array(coords_a), np.array(coords_b), reach
                )
                yield pa.record_batch(
                    {"seq": seq, "n_closed": in_reach @ weights.to_numpy()}
                )

    blocks = _build_spatial_blocks(locations, reach, block_spots)
    pairs = checkpoint(_find_block_pairs(blocks, reach))
    left = blocks.selectExpr("box.block AS a", "spots AS own")
    right = blocks.selectExpr("box.block AS b", "spots AS near")
    interior = (
        pairs.filter("is_inside").groupBy("a").agg(F.sum("weight").alias("n_closed"))
    )
    interior = interior.join(left, "a").select(
        explode("own.seq").alias("seq"), "n_closed"
    )
    boundary = (
        pairs.filter("NOT is_inside")
        .join(left, "a")
        .join(right, "b")
        .select("own", "near")
    )
    partials = interior.unionByName(
        boundary.mapInArrow(sum_weights_within_reach, _PICK_SCHEMA)
    )
    return locations.join(
        partials.groupBy("seq").agg(F.sum("n_closed").alias("n_closed")), "seq"
    )


def _build_spatial_blocks(
    locations: DataFrame, reach: float, block_spots: int
) -> DataFrame:
    """Split each cube's locations into Z-ordered blocks, each with its bounding ``box``."""
    cube_keys = _cube_keys(reach)
    fine_keys = _cube_keys(reach / 2**_Z_ORDER_LEVELS).values()
    keys = ["network", *cube_keys]

    def octant(level):
        return sum(getbit(cell, level) * 2**axis for axis, cell in enumerate(fine_keys))

    z_order = transform(sequence(lit(_Z_ORDER_LEVELS - 1), lit(0)), octant)
    indexed = locations.withColumns(
        cube_keys | {"curve": array_join(z_order.cast("array<string>"), "")}
    )
    bounding_box = struct(
        F.min("seq").alias("block"),
        F.sum("weight").alias("weight"),
        array(*map(F.min, SPHERE.axes)).alias("low"),
        array(*map(F.max, SPHERE.axes)).alias("high"),
    )
    members = collect_list(struct("seq", "weight", *SPHERE.axes))
    return checkpoint(
        add_group_row_number(indexed, keys, ["curve", "seq"], "place")
        .groupBy(*keys, ceil(col("place") / block_spots))
        .agg(bounding_box.alias("box"), members.alias("spots"))
        .select(*keys, "box", "spots")
    )


def _find_block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Return the block pairs ``a``, ``b`` whose bounding boxes are within reach.

    ``weight`` is the total weight of ``b``. ``is_inside`` marks pairs entirely within reach.
    """
    cube_cols = list(_cube_keys(reach))
    join_keys = ["network", *cube_cols]
    left, right = (blocks.select(*join_keys, col("box").alias(side)) for side in "ab")

    def box_distance(bound, other_bound):
        deltas = [
            greatest(
                *[
                    col(p)[bound][axis] - col(q)[other_bound][axis]
                    for p, q in ("ab", "ba")
                ]
            )
            for axis in range(len(SPHERE.axes))
        ]
        return sqrt(sum(greatest(delta, lit(0.0)) ** 2 for delta in deltas))

    min_distance = box_distance("low", "high")
    max_distance = box_distance("high", "low")
    return (
        left.join(_explode_to_neighbor_cubes(right, cube_cols), join_keys)
        .filter(min_distance <= reach * (1 + _ROUNDING_TOLERANCE))
        .withColumn("is_inside", max_distance <= reach * (1 - _ROUNDING_TOLERANCE))
        .selectExpr("a.block AS a", "b.block AS b", "b.weight AS weight", "is_inside")
    )


def _find_local_maxima(locations: DataFrame, reach: float) -> DataFrame:
    """Return the top location per cube of side ``2 * reach``, unless a neighbor has a better one."""
    cube_keys = _cube_keys(2 * reach)
    keys = ["network", *cube_keys]
    rank = struct(-col("n_closed"), "seq", "n_closed", *SPHERE.axes)
    cube_best = checkpoint(
        locations.withColumns(cube_keys).groupBy(keys).agg(F.min(rank).alias("best"))
    )
    neighborhood_best = (
        _explode_to_neighbor_cubes(cube_best, list(cube_keys))
        .groupBy(keys)
        .agg(F.min("best").alias("best"))
    )
    maxima = cube_best.join(neighborhood_best, [*keys, "best"]).select(
        "network", "best.*"
    )
    return maxima.select("network", "seq", "n_closed", *SPHERE.axes)


def _pick_lazy_greedy(table: pa.Table, reach: float) -> pa.Table:
    """Return all picks for a small network, recomputing a count only when it tops the heap."""
    coords = np.array(table.select(SPHERE.axes).columns)
    weights = table["weight"].to_numpy().copy()
    cubes = list(map(tuple, (coords.T // reach).tolist()))
    members = defaultdict(list)
    for idx, cube in enumerate(cubes):
        members[cube].append(idx)

    @cache
    def get_candidates(x, y, z):
        return np.array(
            [
                i
                for dx, dy, dz in _NEIGHBOR_OFFSETS
                for i in members.get((x + dx, y + dy, z + dz), ())
            ]
        )

    def find_uncovered_neighbors(idx):
        candidates = get_candidates(*cubes[idx])
        candidates = candidates[weights[candidates] > 0]
        return candidates[
            _is_within_reach(coords[:, [idx]], coords[:, candidates], reach)[0]
        ]

    heap = [(-math.inf, seq, idx) for idx, seq in enumerate(table["seq"].to_pylist())]
    heapq.heapify(heap)
    picks = []
    while heap:
        neg_upper_bound, seq, idx = heapq.heappop(heap)
        if weights[idx]:
            neighbors = find_uncovered_neighbors(idx)
            n_closed = int(weights[neighbors].sum())
            if n_closed < -neg_upper_bound:
                heapq.heappush(heap, (-n_closed, seq, idx))
            else:
                picks.append({"seq": seq, "n_closed": n_closed})
                weights[neighbors] = 0
    return pa.Table.from_pylist(picks)


def _is_within_reach(
    coords_a: np.ndarray, coords_b: np.ndarray, reach: float
) -> np.ndarray:
    return norm(coords_a[:, :, None] - coords_b[:, None, :]) <= reach
