"""Build a SparkSession tuned for this library. All functions also work with your own session."""

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Clustering runs one short job per iteration, so per-job overhead matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lexmast",
    master: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    If ``master`` is omitted, the cluster and its resources come from ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_CONF)
    if master is not None:
        builder = builder.master(master)
    if master is not None and master.startswith("local"):
        # Saves about 40 ms per Python task. Local only: socket paths can be too long on a cluster.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=extra_conf or {}).getOrCreate()
