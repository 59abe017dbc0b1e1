"""Tests that predictions are joined to the timetable per entity rather than per stop update."""

from datetime import date

from tests.support.builders import at, entity, create_df, snapshot_json, snapshot_path
from tests.support.compare import assert_same_rows, explain_plan
from timepoint import tables
from timepoint.operators.alerts import earliest_scheduled_times, late_predictions
from timepoint.operators.realtime import explode_entities
from timepoint.sources.snapshots import read_snapshots

DAY = date(2024, 4, 1)


def test_late_predictions_does_not_join_on_stop_sequence(spark):
    stop_times = [
        ("A", DAY, "T", n, "S", time)
        for n, time in [(1, 60), (1, 500), (2, 120), (3, None), (None, 0)]
    ]
    schedule_df = earliest_scheduled_times(
        create_df(spark, tables.STOP_TIMES, stop_times)
    )
    text = snapshot_json(entity("T", *((n, at(DAY, 400)) for n in range(1, 5))))
    files_df = create_df(
        spark, tables.FEED_SNAPSHOTS, [(snapshot_path("A", DAY, 0), None, None, text)]
    )
    late_df = late_predictions(explode_entities(read_snapshots(files_df)), schedule_df)
    assert not any(
        "Join" in line and "stop_sequence" in line
        for line in explain_plan(late_df).splitlines()
    )
    assert_same_rows(late_df.select("stop_sequence", "predicted_delay"), [(1, 340)])
