"""Count the rows read, written and shuffled by a block of code, using Spark task metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def rows_moved(spark) -> Iterator[Counter]:
    """Yield a counter of rows ``read``, ``written`` and ``shuffled``, populated on block exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics["read"] += stage.inputRecords()
        metrics["written"] += stage.outputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
