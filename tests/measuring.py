"""Helpers for measuring the I/O and shuffle metrics of Spark actions."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, actions: Callable[[], object]) -> int:
    """Return the total number of rows the actions read from files, across all scans."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, actions))


def measure_disk_bytes(spark: SparkSession, actions: Callable[[], object]) -> int:
    """Return the total shuffle write, disk spill and output bytes of the actions."""
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes()
        for s in _collect_stage_metrics(spark, actions)
    )


def measure_shuffled_rows(spark: SparkSession, actions: Callable[[], object]) -> int:
    """Return the total number of shuffle records written by the actions."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, actions)
    )


def _collect_stage_metrics(spark: SparkSession, actions: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    actions()
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
