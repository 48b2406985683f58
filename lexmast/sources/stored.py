"""Crash-safe persistent state backed by Parquet files and a commit log.

Writes are append-only: Parquet files go to a new path first, then a small commit log entry
references them. Uncommitted files left by an interrupted run are never read. Supports a single
writer and any number of concurrent readers.
"""

import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, xxhash64

from lexmast import settings
from lexmast.operators.joins import lookup_join
from lexmast.scratch import checkpoint
from lexmast.sources import files

_log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame], DataFrame]


class Journal:
    """A directory of versioned JSON entries, each a full snapshot of the state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        versions = [
            int(name.split(".")[0])
            for name in files.list_names(spark, folder, "*.json")
        ]
        self._known_length = max(versions, default=-1) + 1

    def latest(self) -> dict | None:
        """Return the latest entry that is not corrupt, or ``None`` if there is none."""
        for version in reversed(range(self._length())):
            try:
                return json.loads(files.read_bytes(self._spark, self._path(version)))
            except ValueError:
                continue
        return None

    def append(self, entry: dict) -> None:
        """Commit an entry as the next version."""
        files.write_bytes(
            self._spark, self._path(self._length()), json.dumps(entry).encode()
        )

    def _length(self) -> int:
        """Return the current entry count, probing for new versions to avoid relisting the log."""
        length = self._known_length
        while files.exists(self._spark, self._path(length)):
            length += 1
        self._known_length = length
        return length

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class MergedTable:
    """A merge-on-read table that applies each batch exactly once, identified by batch ID.

    Each batch is reduced and written as a separate part, so write cost scales with the batch size.
    Size-tiered compaction merges parts once ``fan_in`` of similar size have accumulated. This keeps
    write amplification low and never rewrites a large part just to absorb small ones.

    Args:
        keys: Non-null key columns; ``merge_fn`` combines only rows with equal keys.
        merge_fn: Reduces rows with the table's schema. Must be commutative and associative.
        in_sequence: Set if only the latest batch can be replayed, so earlier IDs are not retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        fan_in: int = 8,
        in_sequence: bool = False,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._merge = merge_fn
        self._fan_in = fan_in
        self._in_sequence = in_sequence
        self._data = f"{path}/data"
        self._journal = Journal(spark, f"{path}/journal")
        self._own_parts: set[str] = set()

    def deliveries(self) -> list[str]:
        """Return the IDs of the applied batches, oldest first."""
        return self._state()["applied"]

    def notes(self) -> dict:
        """Return the metadata committed with the batches so far; the latest value per key wins."""
        return self._state()["notes"]

    def apply(self, batch_id: str, df: DataFrame, metadata: dict | None = None) -> None:
        """Merge a batch and its JSON ``metadata``; a no-op if ``batch_id`` was already applied."""
        state = self._state()
        if batch_id in state["applied"]:
            _log.info("%s has the delivery %s already", self._data, batch_id)
            return
        parts = state["parts"] | self._write(df)
        while to_compact := self._due_for_rewrite(parts):
            remaining = {
                part: n_rows for part, n_rows in parts.items() if part not in to_compact
            }
            parts = remaining | self._write(self._scan(to_compact))
        applied_ids = [batch_id] if self._in_sequence else [*state["applied"], batch_id]
        metadata = state["notes"] | (metadata or {})
        self._journal.append(
            {"parts": parts, "applied": applied_ids, "notes": metadata}
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to the distinct keys in ``only``.

        Later batches do not affect the snapshot. When the smaller parts fit within the broadcast
        limit, rows of the largest part are shuffled only if they share a key with those parts.
        """
        parts = self._state()["parts"]
        if only is not None and parts:
            return self._merge(
                lookup_join(self._scan(parts), only.select(self._keys), self._keys)
            )
        if len(parts) <= 1:
            return self._scan(parts)
        *delta_parts, base_part = sorted(parts, key=parts.get)
        base_df = self._scan([base_part])
        delta_df = self._scan(delta_parts)
        if sum(map(parts.get, delta_parts)) > settings.max_broadcast_rows(self._spark):
            return self._merge(self._scan(parts)).select(base_df.columns)
        keys_df = broadcast(delta_df.select(self._keys))
        merged_df = self._merge(
            base_df.join(keys_df, self._keys, "semi").unionByName(delta_df)
        )
        return (
            base_df.join(keys_df, self._keys, "anti")
            .unionByName(merged_df)
            .select(base_df.columns)
        )

    def compact(self) -> None:
        """Compact the table into a single part so that reads need no merge."""
        state = self._state()
        if len(state["parts"]) > 1:
            self._journal.append(
                state | {"parts": self._write(self._scan(state["parts"]))}
            )

    def retire(self) -> list[str]:
        """Vacuum unreferenced parts written by this instance, invalidating earlier snapshots.

        Returns the paths of unreferenced parts from other runs, which are left for the caller.
        """
        stale_parts = {*files.list_names(self._spark, self._data, "*")} - {
            *self._state()["parts"]
        }
        for part in self._own_parts & stale_parts:
            files.delete_folder(self._spark, f"{self._data}/{part}")
        return sorted(f"{self._data}/{part}" for part in stale_parts - self._own_parts)

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Merge ``df``, write it as a new part, and return ``{part name: row count}``."""
        part = uuid.uuid4().hex
        observation = Observation()
        merged_df = self._merge(df).observe(observation, count("*").alias("n_rows"))
        merged_df.write.parquet(f"{self._data}/{part}")
        self._own_parts.add(part)
        return {part: observation.get["n_rows"]}

    def _due_for_rewrite(self, parts: dict[str, int]) -> list[str]:
        size_tiers = defaultdict(list)
        for part, n_rows in parts.items():
            size_tiers[int(math.log(n_rows or 1, self._fan_in))].append(part)
        return next(
            (tier for tier in size_tiers.values() if len(tier) >= self._fan_in), []
        )

    def _state(self) -> dict:
        return self._journal.latest() or {"parts": {}, "applied": [], "notes": {}}

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self._data}/{part}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)


def compute_fingerprint(df: DataFrame, set_aside: Column) -> tuple[str, DataFrame]:
    """Compute an order-independent content hash of ``df`` for use as a batch ID.

    Rows matching ``set_aside`` are checkpointed in the same scan and returned with the hash.
    """
    aggs = count("*").alias("n_rows"), F.sum(xxhash64("*").cast("decimal(38)")).alias(
        "total"
    )
    observation = Observation()
    rejected_df = checkpoint(df.observe(observation, *aggs).filter(set_aside))
    # Spark optimizes the scan away if the schema shows that no row can match the filter.
    was_scanned = rejected_df.rdd.getNumPartitions() > 0
    n_rows, hash_sum = (
        observation.get.values() if was_scanned else df.agg(*aggs).first()
    )
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}", rejected_df
