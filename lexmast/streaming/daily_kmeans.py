"""Streaming k-means over tower reports, with cluster centers updated once per day."""

from functools import cached_property, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lexmast import settings
from lexmast.functions.dates import utc_date
from lexmast.functions.geo import PLANE, is_valid_position
from lexmast.functions.sums import stable_mean
from lexmast.operators.nearest import find_nearest_site
from lexmast.operators.ranking import max_row_per_key
from lexmast.operators.sizing import (
    Rows,
    to_dataframe,
    collect_if_small,
    materialize_and_count,
)
from lexmast.operators.towers import is_lte
from lexmast.scratch import checkpoint
from lexmast.sources.stored import MergedTable
from lexmast.streaming.towers import ReportJob

_CENTER_COLUMNS = ["cluster_id", *PLANE.axes, "weight"]
_HISTORY_SCHEMA = (
    "day date, cluster_id long, lat double, lon double, weight long, batch string"
)
_POINTS_SCHEMA = "lat double, lon double, batch string, day date"


class DailyKMeans(ReportJob):
    """Maintain each center as the mean of its initial position (weight 1) and all assigned points.

    Points are assigned to the nearest center as of the start of their ingestion date. They are
    stored partitioned by day, and each micro-batch recomputes the centers from its earliest day
    onward. Files can therefore arrive out of order; if they arrive in order, earlier days are not
    reprocessed.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = utc_date("landed_at").alias("day")
        return stream_df.filter(is_valid_position() & ~is_lte()).select(
            "update_id", day, *PLANE.axes
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        first_day = batch_df.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        writer = (
            batch_df.drop("update_id").hint("rebalance", "day").write.partitionBy("day")
        )
        writer.parquet(f"{self.path}/points/batch={batch_name}", mode="overwrite")
        points_df = self.spark.read.schema(_POINTS_SCHEMA).parquet(
            f"{self.path}/points"
        )
        days_df = points_df.filter(col("day") >= first_day).select("day").distinct()

        centers, k = materialize_and_count(
            self._last_of(self.history().filter(col("day") < first_day))
        )
        centers = collect_if_small(centers)
        days_per_chunk = max(1, settings.max_broadcast_rows(self.spark) // (k or 1))
        for day_chunk in batched(
            sorted(row.day for row in days_df.collect()), days_per_chunk
        ):
            snapshots = []
            for day in day_chunk:
                centers = _update_centers(centers, points_df.filter(col("day") == day))
                version_cols = {"day": lit(day), "batch": lit(batch_name)}
                snapshots.append(
                    to_dataframe(self.spark, centers).withColumns(version_cols)
                )
            self._history.apply(
                f"{batch_name}:{day}", reduce(DataFrame.unionByName, snapshots)
            )

    def result(self) -> DataFrame:
        return self._last_of(self.history())

    def history(self) -> DataFrame:
        """Return the end-of-day snapshot of the centers for each day."""
        return self._history.read().select("day", *_CENTER_COLUMNS)

    @cached_property
    def _history(self) -> MergedTable:
        keys = ["day", "cluster_id"]

        def keep_latest(df):
            return max_row_per_key(df, keys, ["batch"])

        return self._table("centers", _HISTORY_SCHEMA, keys, keep_latest)

    def _last_of(self, history_df: DataFrame) -> DataFrame:
        last_day = history_df.agg(F.max("day")).first()[0]
        if last_day is not None:
            return history_df.filter(col("day") == last_day).select(_CENTER_COLUMNS)
        return _add_unit_weight(to_dataframe(self.spark, self.centers))


def _update_centers(centers: Rows, points_df: DataFrame) -> Rows:
    """Update the centers with one day's points. The number of centers does not change."""
    assigned_df = find_nearest_site(
        points_df.select(*PLANE.axes), centers, "cluster_id"
    )
    updated_df = (
        _add_unit_weight(assigned_df.dropna(subset="cluster_id"))
        .unionByName(to_dataframe(points_df.sparkSession, centers))
        .groupBy("cluster_id")
        .agg(
            *[stable_mean(axis, "weight").alias(axis) for axis in PLANE.axes],
            F.sum("weight").alias("weight"),
        )
    )
    return (
        updated_df.toArrow()
        if isinstance(centers, pa.Table)
        else checkpoint(updated_df)
    )


def _add_unit_weight(df: DataFrame) -> DataFrame:
    return df.withColumn("weight", lit(1).cast("long")).select(_CENTER_COLUMNS)
