"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``path`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from lexmast.operators.runs import get_latest_centers
from lexmast.operators.towers import select_seeds
from lexmast.plans.inputs import N_SEEDS, read_located_towers, read_stored_points
from lexmast.scratch import new_scratch_path
from lexmast.sources.tables import read_table_stream
from lexmast.streaming.daily_kmeans import DailyKMeans
from lexmast.streaming.towers import (
    ClusterActivity,
    ClusterMembership,
    ReportJob,
    ReportLabels,
)
from lexmast.streaming.words import DailyTopWords, RunningWordCount


def stream_word_count(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain running word counts over the stream of book lines.

    The result matches ``word_count`` over all lines processed so far.
    """
    job = RunningWordCount(spark, path or new_scratch_path(spark, "running-counts"))
    return job.run(read_table_stream(spark, data_dir, "book_lines"))


def stream_daily_top_words(
    spark: SparkSession, data_dir: str, path: str | None = None, n: int = 10
) -> DataFrame:
    """Maintain the top ``n`` words per day, handling late and duplicate lines.

    Returns ``day`` (the UTC scan date), ``place``, ``word`` and ``count``.
    """
    job = DailyTopWords(spark, path or new_scratch_path(spark, "daily-top-words"), n)
    return job.run(read_table_stream(spark, data_dir, "book_lines"))


def stream_nearest_center(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Label each incoming report with the nearest cluster from the latest stored run.

    Returns ``update_id``, ``cluster_id`` and ``distance``. Reports without a valid position get
    cluster -1 and a null distance, and LTE reports are excluded. A restarted job reuses the centers
    it first started with.
    """
    centers = get_latest_centers(read_stored_points(spark, data_dir))
    job = ReportLabels(spark, path or new_scratch_path(spark, "report-labels"), centers)
    return job.run(read_table_stream(spark, data_dir, "tower_updates"))


def stream_cluster_activity(
    spark: SparkSession, data_dir: str, path: str | None = None, k: int = N_SEEDS
) -> DataFrame:
    """Count reports by nearest center over sliding 24-hour windows.

    The counts show where the network is changing. Returns ``window_start``, ``center_seq``,
    ``n_reports`` and ``n_lte``.
    """
    return _run_with_lte_centers(ClusterActivity, spark, data_dir, path, k)


def stream_cluster_membership(
    spark: SparkSession, data_dir: str, path: str | None = None, k: int = N_SEEDS
) -> DataFrame:
    """Maintain each cluster's tower count and mean position as towers are added or move.

    Returns ``center_seq``, ``n_towers``, ``lat`` and ``lon``.
    """
    return _run_with_lte_centers(ClusterMembership, spark, data_dir, path, k)


def stream_kmeans_daily(
    spark: SparkSession, data_dir: str, path: str | None = None, k: int = N_SEEDS
) -> DataFrame:
    """Update k-means centers incrementally from each day's reports, without reprocessing old ones.

    Returns ``center_seq``, ``lat``, ``lon`` and the center's cumulative ``weight``.
    """
    return _run_with_lte_centers(DailyKMeans, spark, data_dir, path, k)


def _run_with_lte_centers(
    job_type: type[ReportJob],
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    k: int,
) -> DataFrame:
    """Run a streaming job with the first ``k`` LTE towers as centers, keyed by ``seq``."""
    centers = select_seeds(read_located_towers(spark, data_dir), k, id_from="seq")
    job = job_type(spark, path or new_scratch_path(spark, "reports"), centers, {"k": k})
    result = job.run(read_table_stream(spark, data_dir, "tower_updates"))
    return result.withColumnRenamed("cluster_id", "center_seq")
