"""Maintain one current record per tower by upserting an export and subsequent updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lexmast.jobs.tower_records import METADATA_COLUMNS, TowerRecords
from lexmast.operators.towers import TOWER_KEYS


class TowerTable(TowerRecords):
    """The latest record for each tower whose key columns are all non-null."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TOWER_KEYS)

    def read(self) -> DataFrame:
        """Return all 14 fields of each tower and its ``outcome``: inserted, updated or kept."""
        outcome = when(~col("in_export"), "inserted").when(
            col("from_report"), "updated"
        )
        towers = self.stored.read().withColumn("outcome", outcome.otherwise("kept"))
        return towers.drop(*METADATA_COLUMNS)
