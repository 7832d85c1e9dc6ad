"""Helpers for capturing Spark stage metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_read: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with the metrics of the block's stages when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, sorted(stage_ids)):
        stages.append(
            StageMetrics(
                stage.numCompleteTasks(),
                stage.inputRecords(),
                stage.shuffleWriteRecords(),
                stage.outputRecords(),
            )
        )
