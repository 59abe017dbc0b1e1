"""Tests that a micro-batch's predictions are pre-aggregated before being merged into streaming state."""

from datetime import date

from pyspark.sql.functions import substring

from tests.support.builders import at, entity, create_df, snapshot_json, snapshot_path
from tests.support.compare import assert_same_rows, explain_plan
from timepoint import tables
from timepoint.operators.realtime import (
    explode_trip_appearances,
    readable_snapshots_by_feed,
)
from timepoint.sources.snapshots import read_snapshots
from timepoint.streaming.feed_state import get_matches_by_segment, compute_state_updates
from timepoint.streaming.tracking import _arrivals

DAY = date(2024, 4, 1)


def test_consecutive_snapshots_produce_one_segment_per_stop(spark):
    files = [
        (
            snapshot_path("A", DAY, n),
            None,
            None,
            snapshot_json(entity("T", (1, at(DAY, 9 - n)))),
        )
        for n in (0, 1, 2, 4)
    ]
    snapshots_df = readable_snapshots_by_feed(
        read_snapshots(create_df(spark, tables.FEED_SNAPSHOTS, files))
    )
    numbered_df = snapshots_df.withColumn(
        "snapshot_no", substring("file_path", -6, 1).cast("long")
    )
    segments_df = get_matches_by_segment(
        explode_trip_appearances(numbered_df), _arrivals("Asia/Tokyo"), [str(DAY)]
    )
    assert explain_plan(segments_df).count(
        "Exchange"
    ) == 1 and "SortAggregate" not in explain_plan(segments_df)
    result_df = segments_df.select(
        "first_snapshot", "last_snapshot", "finding.details.actual_arrival_time"
    )
    assert_same_rows(result_df, [(0, 2, at(DAY, 7)), (4, 4, at(DAY, 5))])


def test_segments_are_hash_aggregated_and_end_at_first_gap(spark):
    stops = {0: [1, 2], 1: [], 2: [2], 4: [1, 3], 5: [], 6: []}
    payloads = {
        n: snapshot_json(entity("T", *((stop, at(DAY, n)) for stop in stops[n])))
        for n in stops
    } | {3: snapshot_json()}
    files_df = create_df(
        spark,
        tables.FEED_SNAPSHOTS,
        [(snapshot_path("A", DAY, n), None, None, payloads[n]) for n in payloads],
    )
    tracking_spec = _arrivals("Asia/Tokyo")
    segments_df = compute_state_updates(
        create_df(spark, tracking_spec.state_table(), []),
        readable_snapshots_by_feed(read_snapshots(files_df)),
        tracking_spec,
        [str(DAY)],
    )
    assert "SortAggregate" not in explain_plan(segments_df)
    result_df = segments_df.select(
        "trip_id",
        "slot",
        "first_snapshot",
        "last_snapshot",
        "finding.details.actual_arrival_time",
    )
    expected_matches = [("T", 1, 0, 0, at(DAY, 0)), ("T", 2, 0, 2, at(DAY, 2))]
    assert_same_rows(
        result_df,
        [(None, None, 0, 6, None), ("T", None, 0, 2, None), *expected_matches],
    )
