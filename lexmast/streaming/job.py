"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import StreamingQuery

from lexmast import settings
from lexmast.operators.joins import lookup_join
from lexmast.sources import files
from lexmast.sources.stored import MergeFunction, MergedTable

# Each micro-batch writes only its own rows; this many similarly sized parts trigger a compaction.
_BATCHES_PER_REWRITE = 16

# Use RocksDB because vocabulary state outgrows Spark's default on-heap state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results under ``path``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. All writes are
    keyed by that ID, so a replay neither loses nor duplicates rows.

    Attributes:
        copy_keys: Deduplication keys, which must be non-null long columns of the transformed
            stream. Only one row per key is stored, however far apart the duplicates arrive.
    """

    output_mode = "append"
    copy_keys: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` (e.g. ``1 minute``).

        If ``interval`` is omitted, the query processes all available input and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
        )
        with settings.defaults(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:010d}"
        if self.copy_keys:
            self._store_unseen(batch, batch_name)
        else:
            with _cached_batch(batch):
                self.store(batch, batch_name)

    def _store_unseen(self, batch: DataFrame, batch_name: str) -> None:
        """Deduplicate the micro-batch and store only rows whose keys have not been seen before.

        Duplicates within the batch are reduced map-side; previously seen keys are not shuffled.
        """
        keys = list(self.copy_keys)
        schema = ", ".join(f"{key} long" for key in keys)
        seen_table = self._table("seen", schema, keys, lambda keys_df: keys_df)
        if batch_name not in seen_table.deliveries():
            with _cached_batch(batch.dropDuplicates(keys)) as deduped_df:
                seen_df = seen_table.read(only=deduped_df).withColumn(
                    "_seen", lit(True)
                )
                new_df = (
                    lookup_join(deduped_df, seen_df, keys, "left")
                    .filter(isnull("_seen"))
                    .drop("_seen")
                )
                self.store(new_df, batch_name)
                seen_table.apply(batch_name, new_df.select(keys))

    def _table(
        self, name: str, schema: str, keys: Sequence[str], merge_fn: MergeFunction
    ) -> MergedTable:
        path = f"{self.path}/{name}"
        fan_in = _BATCHES_PER_REWRITE
        return MergedTable(
            self.spark, path, schema, keys, merge_fn, fan_in, in_sequence=True
        )

    def _append(self, subdir: str, batch_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{subdir}/{batch_name}", mode="overwrite")

    def _appended(self, subdir: str, schema: str) -> DataFrame:
        path = f"{self.path}/{subdir}"
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@contextmanager
def _cached_batch(batch: DataFrame) -> Iterator[DataFrame]:
    try:
        # Materialize the whole batch, since Spark updates its state store as the batch is computed.
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()
