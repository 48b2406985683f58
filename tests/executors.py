"""Simulate executor loss, as far as is possible in local mode."""


def kill_all_executors(spark):
    """Simulate losing all executors by dropping their cached blocks and shuffle output."""
    java_context = spark.sparkContext._jsc
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    java_context.sc().env().mapOutputTracker().removeOutputsOnHost(
        java_context.sc().env().blockManager().blockManagerId().host()
    )
