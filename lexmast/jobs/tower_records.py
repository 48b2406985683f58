"""Base class for persisted tower tables that merge exports and incremental updates."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnull, lit, struct

from lexmast.sources.stored import MergedTable, compute_fingerprint
from lexmast.sources.tables import TOWER_FIELDS, overwrite_table

_log = logging.getLogger(__name__)

# Prefer the latest record, then an update over an export row, then the higher update_id or seq.
_PRECEDENCE = ("updated", "from_report", "source_id")
_RECORD_SCHEMA = f"{TOWER_FIELDS}, from_report boolean, source_id long"

METADATA_COLUMNS = ("from_report", "source_id", "in_export")


class TowerRecords:
    """The highest-precedence record per value of ``keys``. Rows with a null key are quarantined.

    Precedence is stored with each record, so the result is unaffected by batching, arrival order or
    duplicates. Batches are identified by a content fingerprint, and an interrupted merge leaves the
    previous table readable.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._keys = keys
        self._quarantine = f"{path}/quarantine"
        schema = f"{_RECORD_SCHEMA}, in_export boolean"
        self.stored = MergedTable(spark, path, schema, keys, self._winners)

    def load_export(self, towers: DataFrame) -> None:
        """Upsert an export, unless an identical batch has already been merged."""
        self._merge(towers.withColumnRenamed("seq", "source_id"), from_report=False)

    def apply_updates(self, updates: DataFrame) -> None:
        """Upsert update records, unless an identical batch has already been merged."""
        records = updates.withColumnRenamed("update_id", "source_id").drop("landed_at")
        self._merge(records, from_report=True)

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined rows from all batches."""
        reader = self._spark.read.schema(_RECORD_SCHEMA)
        return reader.parquet(self._quarantine, recursiveFileLookup=True)

    def _merge(self, records: DataFrame, from_report: bool) -> None:
        fingerprint, invalid = compute_fingerprint(
            records, set_aside=self._lacks_a_key()
        )
        batch_id = f"{'updates' if from_report else 'export'}-{fingerprint}"
        if batch_id in self.stored.deliveries():
            _log.info("%s is merged already", batch_id)
            return
        source_flag = {"from_report": lit(from_report)}
        overwrite_table(
            invalid.withColumns(source_flag), f"{self._quarantine}/{batch_id}"
        )
        valid = records.filter(~self._lacks_a_key()).withColumns(source_flag)
        self.stored.apply(batch_id, valid.withColumn("in_export", lit(not from_report)))

    def _lacks_a_key(self) -> Column:
        return greatest(*map(isnull, self._keys))

    def _winners(self, records: DataFrame) -> DataFrame:
        precedence_cols = [name for name in _PRECEDENCE if name not in self._keys]
        value_cols = records.drop(*self._keys, *precedence_cols, "in_export").columns
        return (
            records.groupBy(*self._keys)
            .agg(
                F.max(struct(*precedence_cols, *value_cols)).alias("winner"),
                F.max("in_export").alias("in_export"),
            )
            .select(*self._keys, "winner.*", "in_export")
        )
