"""Find near-duplicate vectors with an exact epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least ``c`` are at most ``epsilon = sqrt(2 - 2c)``
apart, and projection never increases that distance. Vectors are sorted by their cell in a grid of
width epsilon over the leading principal components. Two intervals of this ordering are joined by
recursively splitting them, pruning pairs whose bounding boxes are more than epsilon apart. Spark
runs the recursion down to block pairs, and a task continues it for each pair down to short leaf
intervals. Leaf pairs are prefiltered with an upper bound on cosine similarity that uses additional
principal components, and the exact similarity is computed only for the remaining candidates.

Pruning is most effective when the variance is concentrated in a few dimensions. If it is spread
evenly over many, no box can be pruned and the prefilter cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from lexmast import settings
from lexmast.llm.arrays import lengths_to_offsets, expand_ranges
from lexmast.llm.components import UnionFind, connected_components, relabel
from lexmast.operators.layout import to_list_array
from lexmast.operators.ranking import add_group_row_number
from lexmast.scratch import checkpoint, checkpoint_to_parquet

# Maximum total number of vector components per block, which bounds task memory.
_BLOCK_COMPONENTS = 2**22

# Normalization and projection make several temporary copies, so they run in batches of this size.
_COMPONENTS_PER_BATCH = 2**18

# Blocks are never shrunk below this size just to increase parallelism.
_MIN_BLOCK_VECTORS = 4_096

_LEAF_SIZE = 256
_FAN_OUT_BITS = 3

# PCA uses at most this many leading dimensions, to bound the size of the covariance matrix.
_MAX_COVARIANCE_DIM = 512

# Added to the squared epsilon so that rounding errors never prune a true match.
_TOLERANCE = 1e-9

# The prefilter uses this fraction of the principal components, which covers at least the same
# fraction of their variance. It runs in single precision, with rounding error below the tolerance.
_PREFILTER_FRACTION = 3 / 8
_PREFILTER_TOLERANCE = 1e-4


class Grid(NamedTuple):
    """Orthonormal projection ``axes`` (as columns) and the cosine similarity threshold."""

    axes: np.ndarray
    min_cosine: float

    @property
    def squared_epsilon(self) -> float:
        """The squared distance beyond which two unit vectors cannot match."""
        return 2 - 2 * self.min_cosine + _TOLERANCE

    def project(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Normalize the vectors and project them onto the axes."""
        return _normalize_vectors(vectors, len(self.axes)) @ self.axes

    def abridge(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Project the vectors and append the norm of each residual.

        By Cauchy-Schwarz, the dot product of two rows is an upper bound on their cosine similarity.
        """
        points = self.project(vectors)
        residual_norms = np.sqrt(np.maximum(1 - (points * points).sum(axis=1), 0))
        return np.column_stack([points, residual_norms]).astype(np.float32)


def find(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    grid_dimensions: int = 8,
    block_vectors: int | None = None,
) -> DataFrame:
    """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors whose ``embedding`` has a cosine similarity of at least
    ``min_cosine`` with this one, in double precision. ``component_id`` is the minimum id in the
    connected component, and that vector is marked ``kept``. A vector has no matches if it is null,
    empty or zero, or has a null or non-finite element. Vectors of different lengths never match.
    Rows are deduplicated by ``vec_id``, keeping the greatest embedding if they differ. Rows with a
    null ``vec_id`` are dropped, and an empty input produces an empty result.

    Args:
        block_vectors: Vectors per block, from ``block_size`` by default. Does not affect results.
    """
    settings.require_positive(
        grid_dimensions=grid_dimensions, block_vectors=block_vectors
    )
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    digest = struct(*[xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"])
    vectors = checkpoint_to_parquet(
        embeddings.select(col("vec_id").cast("long"), "embedding")
        .dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max(when(is_valid, col("embedding"))).alias("embedding"))
        .withColumn("digest", digest),
        "vectors",
    )
    # Deduplicate identical vectors, keeping the minimum id. Results join back on a 128-bit digest.
    unique_vectors = checkpoint_to_parquet(
        vectors.dropna(subset="embedding")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("original"), count("*").alias("copies")),
        "originals",
    )
    n_vectors, width = unique_vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    block_vectors = block_vectors or block_size(n_vectors, width, n_cores)
    axes = _compute_principal_axes(unique_vectors, min(width, _MAX_COVARIANCE_DIM))
    grid = Grid(axes[:, :grid_dimensions], min_cosine)
    prefilter = Grid(axes[:, : math.ceil(_PREFILTER_FRACTION * len(axes))], min_cosine)
    blocks = assign_grid_order(unique_vectors.drop("digest"), grid, block_vectors)
    edges = checkpoint_to_parquet(
        _join_blocks(blocks, find_candidate_block_pairs(blocks, grid), grid, prefilter),
        "links",
    )

    neighbor_counts = edges.groupBy(col("first").alias("original")).agg(
        F.sum("n_near").alias("n_near")
    )
    components = connected_components(edges)
    labelled = relabel(
        unique_vectors.drop("embedding"), "original", components, "component_id"
    )
    n_links = col("copies") - 1 + coalesce("n_near", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return vectors.join(
        labelled.join(neighbor_counts, "original", "left"), "digest", "left"
    ).select(
        "vec_id",
        coalesce(n_links, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def block_size(n_vectors: int, width: int, n_cores: int) -> int:
    """Return the largest block size that fits in a task and still yields a block pair per core.

    A block is replicated once for each pair it is in, so doubling its size halves the shuffle.
    """
    n_blocks = math.ceil((math.sqrt(8 * n_cores + 1) - 1) / 2)
    size_for_parallelism = max(math.ceil(n_vectors / n_blocks), _MIN_BLOCK_VECTORS)
    return min(size_for_parallelism, math.ceil(_BLOCK_COMPONENTS / width))


def assign_grid_order(
    unique_vectors: DataFrame, grid: Grid, block_vectors: int
) -> DataFrame:
    """Add each vector's ``length``, projected ``point``, grid-order rank ``place`` and ``block``."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        points = grid.project(vectors)
        return to_list_array(np.full(len(points), points.shape[1]), points.ravel())

    projected = unique_vectors.withColumns(
        {"length": size("embedding"), "point": project("embedding")}
    )
    cell = F.transform("point", lambda x: floor(x / math.sqrt(grid.squared_epsilon)))
    projected = checkpoint_to_parquet(projected.withColumn("cell", cell), "cells")
    ranked = add_group_row_number(
        projected, ["length"], ["cell", "point", "original"], "place"
    )
    block_id = floor((col("place") - 1) / block_vectors)
    return checkpoint_to_parquet(
        ranked.drop("cell", "group_size").withColumn("block", block_id), "blocks"
    )


def find_candidate_block_pairs(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return block pairs ``a <= b`` of equal ``length`` whose bounding boxes are within epsilon."""
    axes = range(grid.axes.shape[1])

    def compute_bounding_boxes(df, block_id, low_col, high_col):
        return df.groupBy("length", block_id.alias("block")).agg(
            array(*[F.min(col(low_col)[axis]) for axis in axes]).alias("low"),
            array(*[F.max(col(high_col)[axis]) for axis in axes]).alias("high"),
        )

    def axis_distance(axis):
        low_a, high_a, low_b, high_b = (
            col(f"{bound}_{side}")[axis] for side in "ab" for bound in ("low", "high")
        )
        return greatest(low_a - high_b, low_b - high_a, lit(0.0))

    boxes = checkpoint(compute_bounding_boxes(blocks, col("block"), "point", "point"))
    n_bits = (boxes.agg(F.max("block")).first()[0] or 1).bit_length()
    pairs = boxes.filter(col("block") == 0).selectExpr(
        "length", "block AS a", "block AS b"
    )
    for shift in reversed(range(0, n_bits, _FAN_OUT_BITS)):
        level_boxes = compute_bounding_boxes(
            boxes, shiftright("block", shift), "low", "high"
        )
        for side in "ab":
            first_child = shiftleft(side, _FAN_OUT_BITS)
            children = explode(
                sequence(first_child, first_child + 2**_FAN_OUT_BITS - 1)
            )
            side_boxes = level_boxes.toDF("length", side, f"low_{side}", f"high_{side}")
            pairs = pairs.withColumn(side, children).join(side_boxes, ["length", side])
        is_within_epsilon = (
            sum(axis_distance(axis) ** 2 for axis in axes) <= grid.squared_epsilon
        )
        pairs = checkpoint(
            pairs.filter((col("a") <= col("b")) & is_within_epsilon).select(
                "length", "a", "b"
            )
        )
    return pairs


def _join_blocks(
    blocks: DataFrame, pairs: DataFrame, grid: Grid, prefilter: Grid
) -> DataFrame:
    """Return each matched vector's neighbor count ``n_near`` and component root, per block pair."""

    def join_pair(table: pa.Table) -> pa.Table:
        return _join_block_pair(table.sort_by("place"), grid, prefilter)

    directed_pairs = [
        struct(col(side).alias("block"), col(other_side).alias("other"))
        for side, other_side in ("ab", "ba")
    ]
    exploded_pairs = inline(array_distinct(array(*directed_pairs)))
    # Assign pairs round-robin. Hash partitioning would give some tasks several and others none.
    spark = pairs.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        pairs.count() or 1, max(n_partitions, spark.sparkContext.defaultParallelism)
    )
    pair_index = shiftright(col("b") * (col("b") + 1), 1) + col("a") + col("length")
    return (
        blocks.join(pairs.select("length", exploded_pairs), ["length", "block"])
        .withColumns({"a": least("block", "other"), "b": greatest("block", "other")})
        .drop("other", "point")
        .withColumn("task", (pair_index % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "length", "a", "b")
        .applyInArrow(join_pair, "first long, n_near long, second long")
    )


def _join_block_pair(table: pa.Table, grid: Grid, prefilter: Grid) -> pa.Table:
    block_ids, copy_counts, vec_ids = (
        table[name].to_numpy() for name in ("block", "copies", "original")
    )
    left_range = range(np.searchsorted(block_ids, block_ids[0], side="right"))
    right_range = range(np.searchsorted(block_ids, block_ids[-1]), len(block_ids))
    length = table["length"][0].as_py()
    batches = table.to_batches(math.ceil(_COMPONENTS_PER_BATCH / length))
    points, reduced_vectors, unit_vectors = (
        np.vstack([transform(batch["embedding"]) for batch in batches])
        for transform in (
            grid.project,
            prefilter.abridge,
            partial(_normalize_vectors, width=length),
        )
    )

    neighbor_counts = np.zeros(len(table), np.int64)
    union_find = UnionFind(len(table))
    for a, b in _iter_candidate_leaf_pairs(
        points, left_range, right_range, grid.squared_epsilon
    ):
        is_candidate = (
            reduced_vectors[a] @ reduced_vectors[b].T
            >= grid.min_cosine - _PREFILTER_TOLERANCE
        )
        is_candidate = np.triu(is_candidate, 1) if a == b else is_candidate
        if not is_candidate.any():
            continue
        indices_a, indices_b = (
            np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
        )
        src = a.start + indices_a
        dst = b.start + indices_b
        is_edge = is_candidate[indices_a][:, indices_b] & (
            unit_vectors[src] @ unit_vectors[dst].T >= grid.min_cosine
        )
        neighbor_counts[src] += is_edge @ copy_counts[dst]
        neighbor_counts[dst] += copy_counts[src] @ is_edge
        union_find.link(src, dst, is_edge)
    edges = pa.table(
        {
            "first": vec_ids,
            "n_near": neighbor_counts,
            "second": vec_ids[union_find.lowest()],
        }
    )
    return edges.filter(neighbor_counts > 0)


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left_range: range, right_range: range, squared_epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf pairs with bounding boxes within epsilon, from two equal or disjoint ranges."""

    @cache
    def get_bounding_box(interval):
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def join_intervals(a, b):
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        axis_distances = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
        if axis_distances @ axis_distances > squared_epsilon:
            return
        shorter, longer = sorted((a, b), key=len)
        if len(longer) <= _LEAF_SIZE:
            yield slice(a.start, a.stop), slice(b.start, b.stop)
            return
        head = longer[: len(longer) // 2]
        tail = longer[len(longer) // 2 :]
        self_join_pairs = [(head, head), (head, tail), (tail, tail)]
        for pair in self_join_pairs if a == b else [(head, shorter), (tail, shorter)]:
            yield from join_intervals(*pair)

    return join_intervals(left_range, right_range)


def _compute_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the PCA axes of the unit vectors' first ``width`` dimensions, by descending variance."""

    def compute_partial_moments(batches):
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.insert(
                _normalize_vectors(batch["embedding"], width), 0, 1.0, axis=1
            )
            moments += rows.T @ rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_moments = vectors.select("embedding").mapInArrow(
        compute_partial_moments, "cell long, moment double"
    )
    moment_sums = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[moment_sums["cell"].to_numpy()] = moment_sums["moment"].to_numpy()
    scatter_matrix = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1].copy()


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    # Divide by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    normalized = np.zeros((len(lengths), width))
    normalized[np.arange(width) < lengths[:, None]] = values[
        expand_ranges(starts, np.minimum(lengths, width))
    ]
    return normalized
