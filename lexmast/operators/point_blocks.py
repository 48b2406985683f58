"""Cache points as packed array blocks for repeated passes of an iterative fit."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexmast import settings
from lexmast.operators.layout import ColumnLayout
from lexmast.operators.sizing import BLOCK_ROWS, rebatch_into_blocks, get_task_count

_BLOCKS_PER_TASK = 32
_PACKED_SCHEMA = "size long, groups binary, weights binary, coords binary"

# One block per Arrow batch lets Python process a block while the JVM prepares the next.
_ONE_BLOCK_PER_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

# Shifts and masks that spread the low 32 bits of an integer over its even bit positions.
_MORTON_SHIFT_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


class Block(NamedTuple):
    """A batch of points as NumPy arrays; ``coords`` has shape (axes, points)."""

    groups: np.ndarray
    weights: np.ndarray
    coords: np.ndarray

    @staticmethod
    def of(table: pa.Table, layout: ColumnLayout, weight: str | None = None) -> "Block":
        """Build a block sorted by group and Z-order, so that nearby points are adjacent."""
        groups, coords = layout.locate(table)
        weights = (
            table[weight].to_numpy().astype(np.float64)
            if weight
            else np.ones(len(groups))
        )
        order = np.lexsort((compute_z_order(coords), groups))
        return Block(groups[order], weights[order], coords.take(order, 1))


class PointBlocks:
    """A DataFrame of points, packed once into blocks that tasks can read without conversion.

    Use as a context manager to cache the blocks. Lineage is preserved, so blocks on a lost
    executor are recomputed from the input. Each pass processes every block once per entry in
    ``variants``, adding that value to the block's group ids.
    """

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        layout: ColumnLayout,
        weight: str | None = None,
        variants: Sequence[int] = (0,),
    ):
        spark = points.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = get_task_count(spark, n_points)
        if n_tasks <= n_cores:
            # With one wave of tasks, every pass waits for the largest partition, so rebalance once.
            points = points.repartition(n_tasks)
        else:
            # Tasks stream blocks, so partitions can be large. Fewer tasks emit fewer partial sums.
            n_tasks = max(2 * n_cores, n_points // (_BLOCKS_PER_TASK * BLOCK_ROWS))
            points = points.coalesce(n_tasks)

        def pack_partition(batches):
            for table in rebatch_into_blocks(batches):
                yield _pack(Block.of(table, layout, weight))

        self._packed = points.mapInArrow(pack_partition, _PACKED_SCHEMA)
        self._variants, self._n_tasks = variants, n_tasks
        self._collect_limit = settings.max_broadcast_rows(spark)

    def __enter__(self) -> "PointBlocks":
        self._packed.persist()
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def total(
        self,
        block_fn: Callable[[Block], pa.Table],
        schema: pa.Schema,
        keys: Sequence[str],
        n_keys: int,
    ) -> pa.Table:
        """Apply ``block_fn`` to every block in a single pass and sum the results by key.

        ``n_keys`` is the estimated number of distinct keys. With few tasks, partial sums are
        collected directly, which saves a stage. With many, they are first aggregated in a shuffle.
        """
        variants = self._variants

        def aggregate_partition(batches):
            acc = schema.empty_table()
            for block in _unpack_blocks(batches):
                partials = [
                    block_fn(block._replace(groups=block.groups + v)) for v in variants
                ]
                acc = sum_by(pa.concat_tables([acc, *partials]), keys)
            yield from acc.to_batches()

        sums = self._packed.mapInArrow(aggregate_partition, from_arrow_schema(schema))
        if self._n_tasks * n_keys > self._collect_limit:
            value_cols = [name for name in schema.names if name not in keys]
            sums = sums.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in value_cols]
            )
        with settings.defaults(sums.sparkSession, _ONE_BLOCK_PER_BATCH):
            return sum_by(sums.toArrow(), keys)


def sum_by(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by ``keys`` and sum all other columns. The result is sorted by key."""
    columns = {name: table[name].to_numpy() for name in table.column_names}
    key_values = np.array([columns[key] for key in keys])
    order = np.lexsort(key_values[::-1])
    is_first = np.ones(len(order), dtype=bool)
    is_first[1:] = np.diff(key_values[:, order]).any(axis=0)
    starts = np.flatnonzero(is_first)
    return pa.table(
        {
            name: (
                values[order[starts]]
                if name in keys
                else np.add.reduceat(values[order], starts)
            )
            for name, values in columns.items()
        }
    )


def _pack(block: Block) -> pa.RecordBatch:
    """Serialize a block as one row, storing constants only once to reduce transfer per pass."""
    groups, weights = (
        values[:1] if np.ptp(values) == 0 else values for values in block[:2]
    )
    fields = [
        len(block.groups),
        groups.tobytes(),
        weights.tobytes(),
        block.coords.tobytes(),
    ]
    return pa.record_batch(
        [[field] for field in fields], names=["size", *Block._fields]
    )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for size, groups, weights, coords in zip(*batch.columns):
            yield Block(
                np.broadcast_to(
                    np.frombuffer(groups.as_buffer(), np.int64), size.as_py()
                ),
                np.broadcast_to(np.frombuffer(weights.as_buffer()), size.as_py()),
                np.frombuffer(coords.as_buffer()).reshape(-1, size.as_py()),
            )


def compute_z_order(coords: np.ndarray) -> np.ndarray:
    """Return each point's Z-order (Morton) code."""
    bits = ((np.nan_to_num(coords[:2]).clip(-255, 255) + 256) * 2**22).astype(np.int64)
    for shift, mask in _MORTON_SHIFT_MASKS:
        bits = (bits | bits << shift) & mask
    return bits[0] << 1 | bits[-1]
