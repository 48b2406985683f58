"""Streaming jobs that assign tower reports to fixed cluster centers."""

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, unix_micros, when

from lexmast.functions.dates import MICROS_PER_HOUR
from lexmast.functions.geo import is_valid_position, zero_if_negligible
from lexmast.operators import kmeans
from lexmast.operators.nearest import find_nearest_site
from lexmast.operators.ranking import max_row_per_key
from lexmast.operators.runs import mean_position
from lexmast.operators.sizing import collect_if_small
from lexmast.operators.towers import TOWER_KEYS, has_tower_keys, is_lte
from lexmast.sources.stored import Journal, MergedTable
from lexmast.sources.tables import SCHEMAS
from lexmast.streaming.job import StreamJob


class ReportJob(StreamJob):
    """Base class for jobs that assign tower reports to ``centers``.

    The centers are persisted on the first run and reloaded on restart, so that all results under
    one path refer to the same centers.

    Args:
        centers: Cluster centers with ``cluster_id``, ``lat`` and ``lon`` columns.
        parameters: JSON-serializable parameters used to compute the centers. Restarting with
            different parameters raises ``ValueError``.
    """

    copy_keys = ("update_id",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        centers: DataFrame,
        parameters: dict | None = None,
    ):
        super().__init__(spark, path)
        commit_log = Journal(spark, f"{path}/start")
        parameters = json.loads(json.dumps(parameters))
        if (metadata := commit_log.latest()) is None:
            metadata = {
                "parameters": parameters,
                "centers": f"start/{uuid.uuid4().hex}",
            }
            centers = centers.withColumn("cluster_id", col("cluster_id").cast("long"))
            centers.write.parquet(f"{path}/{metadata['centers']}")
            commit_log.append(metadata)
        if metadata["parameters"] != parameters:
            raise ValueError(
                f"{path} holds a run with {metadata['parameters']}, not {parameters}"
            )
        self.centers = collect_if_small(
            spark.read.parquet(f"{path}/{metadata['centers']}")
        )


class ReportLabels(ReportJob):
    """Label each non-LTE report with its nearest center and append it to the ``labels`` directory."""

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_lat = when(is_valid_position(), col("lat")).alias("lat")
        return stream.filter(~is_lte()).select("update_id", valid_lat, "lon")

    def store(self, batch: DataFrame, name: str) -> None:
        labels = kmeans.label(batch, self.centers).select(
            "update_id",
            "cluster_id",
            zero_if_negligible(col("distance")).alias("distance"),
        )
        self._append("labels", name, labels)

    def result(self) -> DataFrame:
        return self._appended(
            "labels", "update_id long, cluster_id long, distance double"
        )


class ClusterActivity(ReportJob):
    """Count reports per center in sliding event-time windows, including windows that are still open.

    Lateness is based on each report's delay from ``updated`` to ``landed_at`` rather than on a
    watermark, so the result doesn't depend on micro-batch boundaries. Late reports and reports
    with a null event time are written to the ``late`` directory.
    """

    window, slide, max_delay_hours = "24 hours", "6 hours", 48

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_position())

    def store(self, batch: DataFrame, name: str) -> None:
        delay = unix_micros("landed_at") - unix_micros("updated")
        is_late = isnull("updated") | (delay > self.max_delay_hours * MICROS_PER_HOUR)
        self._append("late", name, batch.filter(is_late))
        on_time_reports = batch.filter(~is_late).select(
            "updated", "lat", "lon", is_lte().cast("long").alias("n_lte")
        )
        reports = find_nearest_site(on_time_reports, self.centers, "cluster_id").select(
            F.window("updated", self.window, self.slide)["start"].alias("window_start"),
            "cluster_id",
            lit(1).alias("n_reports"),
            "n_lte",
        )
        self._activity.apply(name, reports.filter(isnotnull("cluster_id")))

    def result(self) -> DataFrame:
        return self._activity.read()

    def late_reports(self) -> DataFrame:
        """Return the reports excluded for arriving late or having a null event time."""
        return self._appended("late", SCHEMAS["tower_updates"])

    @cached_property
    def _activity(self) -> MergedTable:
        def sum_counts(df):
            return df.groupBy("window_start", "cluster_id").agg(
                F.sum("n_reports").alias("n_reports"), F.sum("n_lte").alias("n_lte")
            )

        schema = "window_start timestamp, cluster_id long, n_reports long, n_lte long"
        return self._table(
            "activity", schema, ["window_start", "cluster_id"], sum_counts
        )


class ClusterMembership(ReportJob):
    """Track each non-LTE tower's latest position and nearest center, and aggregate per center.

    Reports are upserted into a table that keeps the latest one per tower, so duplicate and stale
    reports need no streaming state.
    """

    copy_keys = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = stream.filter(is_valid_position() & has_tower_keys() & ~is_lte())
        return reports.select(*TOWER_KEYS, "updated", "update_id", "lat", "lon")

    def store(self, batch: DataFrame, name: str) -> None:
        self._towers.apply(
            name, find_nearest_site(batch, self.centers, "cluster_id").drop("distance")
        )

    def result(self) -> DataFrame:
        members = self.towers().filter(isnotnull("cluster_id"))
        return members.groupBy("cluster_id").agg(
            count("*").alias("n_towers"), *mean_position()
        )

    def towers(self) -> DataFrame:
        """Return one row per tower, with its current position and center."""
        return self._towers.read()

    @cached_property
    def _towers(self) -> MergedTable:
        def get_latest_reports(df):
            return max_row_per_key(df, TOWER_KEYS, ["updated", "update_id"])

        schema = (
            "radio string, mcc int, net int, area long, cell long, "
            "updated timestamp, update_id long, lat double, lon double, cluster_id long"
        )
        return self._table("towers", schema, TOWER_KEYS, get_latest_reports)
