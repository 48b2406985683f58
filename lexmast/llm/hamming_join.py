"""Compute the connected components of a Hamming self-join without materializing all pairs.

Signatures are bucketed by their multi-index keys, so any two within the index's radius are
guaranteed to share a bucket. Each bucket is searched in tiles of bounded size. Pairs that are
already connected are skipped, and each tile emits only a spanning forest of its verified edges.

A large cluster of near-duplicates would cause quadratic work in many buckets. Hot buckets are
therefore pruned first: members are compared with a few pivots, which connects such a cluster in
linear time. The exhaustive search that follows has little work left there, and no edge is lost.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from lexmast.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    from_binary,
    batch_slices,
)
from lexmast.llm.components import connected_components, merge_components, relabel
from lexmast.llm.minhash import SHINGLE_DTYPE, SIGNATURE_DTYPE, MultiIndex
from lexmast.scratch import checkpoint, checkpoint_to_parquet

_log = logging.getLogger(__name__)

# A tile is a pair of blocks from one bucket. A document takes one slot, or several if it is long.
BLOCK_SLOTS = 256
_SHINGLES_PER_SLOT = 2_048

# A bucket is hot if it has more than this many blocks outside its largest component.
_HOT_BUCKET_BLOCKS = 2
_PIVOTS_PER_DOCUMENT = 4

# Searching this many tiles is cheaper than another pruning pass.
_SMALL_TILE_COUNT = 400

_PAIRS_PER_BATCH = 50_000


class HammingJoin:
    """Links documents with close signatures and a Jaccard similarity of at least ``similarity``.

    Args:
        signatures_df: Materialized DataFrame with one row per ``doc_id`` and the columns
            ``signature``, ``n_shingles`` and ``text_hash``.
        load_sets: Takes distinct ``doc_id`` and ``text_hash`` rows and returns the ``shingles``
            of each document.
    """

    def __init__(
        self,
        signatures_df: DataFrame,
        index: MultiIndex,
        similarity: Fraction,
        load_sets: Callable[[DataFrame], DataFrame],
        block_places: int = BLOCK_SLOTS,
    ):
        self._signed = signatures_df
        self._index = index
        self._similarity = similarity
        self._load_sets = load_sets
        self._block_places = block_places

    def components(self) -> DataFrame:
        """Return each ``node`` connected to a lower ID, with the minimum ID as ``component``."""
        members = self._shared_postings()
        components_df = None
        max_tiles = float("inf")
        for iteration in count():
            buckets = self._open_buckets(members, iteration)
            is_hot = col("n_active") > _HOT_BUCKET_BLOCKS
            (n_slots,) = (
                buckets.filter(is_hot).selectExpr("sum(size * n_active)").first()
            )
            n_tiles = (n_slots or 0) // (2 * self._block_places)
            _log.info("crowded buckets would fill %d tiles", n_tiles)
            # Keep pruning while the tile count is large and each pass at least halves it.
            # Buckets that aren't hot are searched right away.
            is_last = not _SMALL_TILE_COUNT < n_tiles <= max_tiles
            search_df = members.join(
                buckets if is_last else buckets.filter(~is_hot), "key"
            )
            if not is_last:
                hot_members = checkpoint(members.join(buckets.filter(is_hot), "key"))
                search_df = search_df.unionByName(
                    _build_pivot_buckets(hot_members, iteration)
                )
            merges = connected_components(self._links(search_df))
            components_df = (
                merges
                if components_df is None
                else merge_components(components_df, merges)
            )
            if is_last:
                return components_df
            members = relabel(hot_members.select(members.columns), "component", merges)
            max_tiles = n_tiles / 2

    def _shared_postings(self) -> DataFrame:
        """Return one row per document and key, for keys shared by multiple documents."""
        index = self._index

        @arrow_udf("array<long>")
        def compute_keys(signature: pa.Array) -> pa.Array:
            keys = index.keys(_decode_signatures(signature, index))
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )

        postings = self._signed.select(
            "doc_id",
            ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
            posexplode_outer(compute_keys("signature")).alias("probe", "key"),
        )
        # Materialize the aggregate so it is a plain join input and Spark can split skewed keys.
        shared_keys = checkpoint_to_parquet(
            postings.groupBy("key").count().filter("count > 1").select("key"), "keys"
        )
        postings = checkpoint_to_parquet(
            postings.join(shared_keys.hint("shuffle_hash"), "key"), "postings"
        )
        return postings.withColumn("component", col("doc_id"))

    def _open_buckets(self, members: DataFrame, iteration: int) -> DataFrame:
        """Return the buckets with multiple components, each with a pivot and its largest component.

        The largest component is ``passive``: its members need not be compared with each other.
        ``n_active`` and ``n_passive`` are block counts.
        """
        sample_hash = xxhash64("key", "doc_id", lit(iteration))
        component_stats = members.groupBy("key", "component").agg(
            F.sum("places").alias("size"),
            F.min(sample_hash).alias("drawn"),
            min_by("doc_id", sample_hash).alias("pivot"),
        )
        size = F.sum("size")
        largest = F.max(struct("size", "component"))
        buckets = component_stats.groupBy("key").agg(
            size.alias("size"),
            min_by("pivot", "drawn").alias("pivot"),
            largest["component"].alias("passive"),
            ceil((size - largest["size"]) / self._block_places).alias("n_active"),
            ceil(largest["size"] / self._block_places).alias("n_passive"),
        )
        return checkpoint_to_parquet(buckets.filter(col("n_active") > 0), "buckets")

    def _links(self, members: DataFrame) -> DataFrame:
        """Return verified edges between components, loading shingle sets only for candidates."""
        signatures = self._signed.select("doc_id", "text_hash", "signature")
        rows = _assign_tiles(members).join(signatures, "doc_id")
        candidates = _apply_per_tile(
            rows, partial(_filter_candidate_rows, self._index), rows.schema
        )
        candidates = checkpoint_to_parquet(candidates, "suspects")
        shingle_sets = self._load_sets(
            candidates.select("doc_id", "text_hash").distinct()
        )
        verify = partial(_build_verified_forest, self._index, self._similarity)
        return _apply_per_tile(
            candidates.join(shingle_sets, "doc_id"), verify, "first long, second long"
        )


def _build_pivot_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Make the pivot each bucket's only active member and cap the buckets per non-pivot."""
    is_pivot = col("doc_id") == col("pivot")
    is_active = col("component") != col("passive")
    sample_window = Window.partitionBy("doc_id").orderBy(
        xxhash64(lit(iteration), "doc_id", "key")
    )
    return (
        members.filter(is_pivot | is_active)
        .withColumn("turn", row_number().over(sample_window))
        .filter(is_pivot | (col("turn") <= _PIVOTS_PER_DOCUMENT))
        .drop("turn")
        .withColumns(
            {
                "passive": when(~is_pivot, col("component")),
                "n_passive": col("n_active"),
                "n_active": lit(1),
                "probe": lit(None).cast("int"),
            }
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles, which pair an active block with itself or a later one."""
    n_active = col("n_active")
    n_blocks = col("n_active") + col("n_passive")
    is_passive = col("component").eqNullSafe(col("passive"))
    doc_hash = xxhash64("doc_id")
    passive_block = n_active + pmod(doc_hash, "n_passive")
    own_block = when(is_passive, passive_block).otherwise(pmod(doc_hash, n_active))
    paired_blocks = sequence(lit(0), when(is_passive, n_active).otherwise(n_blocks) - 1)
    return members.select(
        "*", own_block.alias("own"), explode(paired_blocks).alias("other")
    ).select(
        xxhash64("key", least("own", "other"), greatest("own", "other")).alias("tile"),
        signum(col("own") - col("other")).cast("byte").alias("side"),
        "probe",
        "doc_id",
        "component",
    )


def _apply_per_tile(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles; most tiles are too small for a call each."""

    def process_partition(batches):
        for tiles in _rebatch_by_tile(batches):
            yield from func(tiles).to_batches()

    sorted_df = rows.repartition("tile").sortWithinPartitions("tile", "side", "doc_id")
    return sorted_df.mapInArrow(process_partition, schema)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _decode_signatures(
    signature: pa.Array | pa.ChunkedArray, index: MultiIndex
) -> np.ndarray:
    return from_binary(signature, SIGNATURE_DTYPE)[0].reshape(-1, index.n_symbols)


def _iter_candidate_pairs(
    index: MultiIndex, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of unconnected pairs within the radius.

    To avoid duplicates, a pair is emitted only under its first shared key. Pivot buckets, which
    have a null ``probe``, are exempt.
    """
    tile, side, component = (
        rows[name].to_numpy() for name in ("tile", "side", "component")
    )
    signatures = _decode_signatures(rows["signature"], index)
    probe = rows["probe"].fill_null(-1).to_numpy()
    starts = np.searchsorted(tile, tile)
    ends = np.searchsorted(tile, tile, side="right")
    row_idx = np.arange(len(tile))
    right_side_offsets = lengths_to_offsets(side > 0)
    n_pairs = np.select(
        [side == 0, side < 0],
        [ends - row_idx - 1, right_side_offsets[ends] - right_side_offsets[starts]],
    )
    for batch in batch_slices(n_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(row_idx[batch], n_pairs[batch])
        right = expand_ranges(ends[batch] - n_pairs[batch], n_pairs[batch])
        is_unconnected = component[left] != component[right]
        left = left[is_unconnected]
        right = right[is_unconnected]
        first_probe = index.first_probes(
            signatures.take(left, axis=0) == signatures.take(right, axis=0)
        )
        is_candidate = (first_probe >= 0) & (
            (first_probe == probe[left]) | (probe[left] < 0)
        )
        yield left[is_candidate], right[is_candidate]


def _filter_candidate_rows(index: MultiIndex, rows: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(index, rows):
        is_candidate[left] = is_candidate[right] = True
    return rows.filter(is_candidate)


def _build_verified_forest(
    index: MultiIndex, similarity: Fraction, rows: pa.Table
) -> pa.Table:
    """Return a spanning forest of the components joined by pairs that meet ``similarity``."""
    shingles, offsets = from_binary(rows["shingles"], SHINGLE_DTYPE)
    component_ids, component_idx = np.unique(
        rows["component"].to_numpy(), return_inverse=True
    )
    sizes = np.diff(offsets)
    roots = np.arange(len(component_ids))
    for left, right in _iter_candidate_pairs(index, rows):
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            row, candidates = left[start], right[start:end]
            candidates = candidates[
                roots[component_idx[candidates]] != roots[component_idx[row]]
            ]
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            candidate_shingles = shingles[
                expand_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
            )
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                intersection * similarity.denominator >= union * similarity.numerator
            ]
            if len(matches):
                merged_roots = roots[component_idx[np.append(matches, row)]]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"first": component_ids[is_merged], "second": component_ids[roots[is_merged]]}
    )
