"""Helpers for capturing Spark shuffle metrics and physical plans."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from studylog import scratch


@dataclass
class ShuffleMetrics:
    """Shuffle rows written per stage and the maximum shuffle rows read by a single task.

    ``rows_scanned`` holds the number of input rows each stage read from its sources.
    """

    rows_written: list[int] = field(default_factory=list)
    most_rows_read: int = 0
    rows_scanned: list[int] = field(default_factory=list)


@contextmanager
def shuffles_of(spark) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for jobs run inside the block. The metrics are populated on exit."""
    metrics = ShuffleMetrics()
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = status_store.lastStageAttempt(stage_id)
        metrics.rows_written.append(stage.shuffleWriteRecords())
        metrics.rows_scanned.append(stage.inputRecords())
        tasks = status_store.taskList(
            stage_id, stage.attemptId(), max(1, stage.numTasks())
        )
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if task_metrics.isDefined():
                n_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                metrics.most_rows_read = max(metrics.most_rows_read, n_read)


def capture_staged_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of every table staged after this call."""
    plans, original_store = [], scratch._store

    def store_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return plans
