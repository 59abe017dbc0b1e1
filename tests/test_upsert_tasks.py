"""Tests that upsert parallelism is based on the size of the stored arrivals table."""

import re

from tests.support.compare import explain_plan
from timepoint.operators import sizing
from timepoint.plans.loading.queries import upsert_arrivals


def test_upsert_partition_count_scales_with_table_size(spark, folders, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(sizing, "tasks_for", lambda rows: num_tasks)
    assert re.search(
        rf"stop_sequence#\d+, {num_tasks}\)",
        explain_plan(upsert_arrivals(spark, folders["odd"])),
    )
