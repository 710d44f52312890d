"""Collect Spark stage metrics for the jobs run in a block of code."""

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def measured(spark):
    """Yield an object that is populated on exit with metrics for the jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        id
        for job in tracker.getJobIdsForGroup(group_id)
        for id in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(id) for id in stage_ids if tracker.getStageInfo(id)
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
    rows_per_task = (
        stage.shuffleWriteRecords() / stage.numTasks() for stage in buffering_stages
    )
    metrics.rows_held_per_task = max(rows_per_task, default=0)
