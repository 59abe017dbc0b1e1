"""Helpers for tracking Spark task counts and tracing method calls in worker processes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def trace_calls(
    monkeypatch: pytest.MonkeyPatch,
    target_class: type,
    method_name: str,
    log_path: Path,
) -> Callable[[], list[str]]:
    """Log the argument of each call to a method. Return a function that drains the log and returns its entries sorted."""
    original_method = getattr(target_class, method_name)

    def traced(self, argument):
        with log_path.open("a", encoding="utf-8") as file:
            file.write(f"{argument}\n")
        return original_method(self, argument)

    def drain_calls() -> list[str]:
        calls = log_path.read_text(encoding="utf-8").splitlines()
        log_path.write_text("")
        return sorted(calls)

    log_path.write_text("")
    monkeypatch.setattr(target_class, method_name, traced)
    return drain_calls


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage this thread started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts.extend(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
