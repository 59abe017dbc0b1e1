"""Tests that partitions are sized by entity count, not bytes, since stop updates are shuffled in packed form."""

import re
from datetime import date

from pyspark.sql.functions import array_repeat, flatten

from tests.support.builders import at, entity, create_df, snapshot_json, snapshot_path
from tests.support.compare import explain_plan
from timepoint import tables
from timepoint.operators.realtime import accepted_predictions
from timepoint.sources.snapshots import read_snapshots

DAY = date(2024, 4, 1)


def test_partition_count_scales_with_entity_count(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    file_row = (
        snapshot_path("A", DAY, 0),
        None,
        None,
        snapshot_json(entity("T", (1, at(DAY, 0)))),
    )
    snapshots_df = read_snapshots(create_df(spark, tables.FEED_SNAPSHOTS, [file_row]))
    large_df = snapshots_df.withColumn(
        "entities", flatten(array_repeat("entities", 25_000 * num_partitions))
    )
    assert re.search(
        rf"hashpartitioning\(.*trip_id#\d+, {num_partitions}\)",
        explain_plan(accepted_predictions(large_df)),
    )
