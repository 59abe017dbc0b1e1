"""Tests that partition count scales with row count, regardless of compression ratio."""

from datetime import date

from tests.support.builders import at, create_df
from timepoint import tables
from timepoint.operators.sizing import ROWS_PER_TASK
from timepoint.operators.visits import planned_visits, visits_for_editions

DAY = date(2024, 4, 1)


def test_visit_partition_count_scales_with_arrival_count(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    single_arrival_df = create_df(
        spark, tables.ARRIVALS, [("A", DAY, "T", 1, at(DAY, 70))]
    )
    arrivals_df = (
        spark.range(num_partitions * ROWS_PER_TASK)
        .crossJoin(single_arrival_df)
        .drop("id")
    )
    planned_df = planned_visits(
        create_df(spark, tables.STOP_TIMES, [("A", DAY, "T", 1, "S", 60, 60)])
    )
    editions_df = create_df(
        spark, "agency string, archive_date date, start_date date", [("A", DAY, DAY)]
    )
    assert (
        visits_for_editions(arrivals_df, planned_df, editions_df).rdd.getNumPartitions()
        == num_partitions
    )
