"""Tower version history (SCD Type 2), for clustering the towers as of any past date."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, floor, lead, sequence, when

from lexmast.jobs.tower_records import METADATA_COLUMNS, TowerRecords
from lexmast.operators.ranking import max_row_per_key, add_row_number
from lexmast.operators.towers import TOWER_KEYS

_VERSION_KEYS = (*TOWER_KEYS, "updated")

# Consecutive versions per window partition; small enough to distribute evenly across tasks.
_CHUNK_SIZE = 1_024


class TowerHistory(TowerRecords):
    """One record per tower and ``updated`` value; rows with a null ``updated`` are quarantined too.

    Only the start of each version is stored. Its end is the start of the next version, so a
    late-arriving update splits the validity interval it falls in without rewriting any stored row.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _VERSION_KEYS)

    def versions(self) -> DataFrame:
        """Return all 14 fields of each version, valid over [``valid_from``, ``valid_to``).

        Versions are numbered in sorted ranges, and ``lead`` is evaluated within small chunks of row
        numbers. Unlike a window per tower, this avoids skew by spreading a frequently updated tower
        across many tasks.
        """
        records = self.stored.read().drop(*METADATA_COLUMNS)
        chunk_id = floor(col("place") / _CHUNK_SIZE)
        # Copy each chunk's first version into the previous chunk, whose last version it may close.
        chunk_ids = sequence(floor((col("place") - 1) / _CHUNK_SIZE), chunk_id)
        window = Window.partitionBy("run").orderBy("place")
        same_tower = reduce(
            and_, [lead(name).over(window) == col(name) for name in TOWER_KEYS]
        )
        return (
            add_row_number(records, _VERSION_KEYS, "place")
            .withColumn("run", explode(chunk_ids))
            .withColumn("valid_to", when(same_tower, lead("updated").over(window)))
            .filter(col("run") == chunk_id)
            .select(*records.columns, col("updated").alias("valid_from"), "valid_to")
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of all 14 fields of each tower known at ``timestamp``."""
        history = (
            self.stored.read()
            .filter(col("updated") <= timestamp)
            .drop(*METADATA_COLUMNS)
        )
        return max_row_per_key(history, TOWER_KEYS, ["updated"]).select(history.columns)
