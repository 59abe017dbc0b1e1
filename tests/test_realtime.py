"""Tests for filtering real-time predictions and deriving actual arrivals from them."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import by_hand
from tests.support.builders import at, entity, create_df, snapshot_json, snapshot_path
from tests.support.compare import assert_same_rows, collect_rows
from timepoint import tables
from timepoint.operators.realtime import actual_arrivals, rejected_records
from timepoint.sources.scratch import materialize
from timepoint.sources.snapshots import read_snapshots

DAY = date(2024, 1, 9)


def build_trip_update(trip_id, *times, relationship=None):
    return entity(
        trip_id, *((1, at(DAY, time)) for time in times), relationship=relationship
    )


def parse_snapshot_files(spark, files):
    rows = [(path, at(DAY, 0), at(DAY, 0), text) for path, text in files]
    return materialize(read_snapshots(create_df(spark, tables.FEED_SNAPSHOTS, rows)))


def single_day_files(payloads):
    return [
        (snapshot_path("A", DAY, f"{index:03}"), text)
        for index, text in enumerate(payloads)
    ]


def test_arrivals_use_only_first_contiguous_snapshot_series_per_trip(spark):
    payloads = [
        snapshot_json(
            build_trip_update("last wins", 60),
            build_trip_update("gap", 10),
            build_trip_update("doubled", 10),
            build_trip_update("doubled", 20),
            build_trip_update("silent", 10),
            build_trip_update("cancelled", 10),
            build_trip_update("listed twice", 50, 15),
            build_trip_update("shadowed"),
            build_trip_update("shadowed", 10),
            build_trip_update("added", 10, relationship="ADDED"),
            build_trip_update(None, 10),
        ),
        '{"entity": [',  # Synthetic truncated file; does not count as a gap in the series.
        snapshot_json(
            build_trip_update("last wins", 90),
            build_trip_update("silent"),
            build_trip_update("cancelled", relationship="CANCELED"),
        ),
        snapshot_json(
            build_trip_update("last wins", 30, relationship="SCHEDULED"),
            *(
                build_trip_update(trip_id, 20)
                for trip_id in ("gap", "silent", "cancelled")
            ),
            build_trip_update("empty poll", 10),
        ),
        snapshot_json(),
        snapshot_json(
            build_trip_update("empty poll", 20), build_trip_update("late start", 40)
        ),
    ]
    expected = {
        "last wins": 30,
        "gap": 10,
        "doubled": 10,
        "silent": 20,
        "cancelled": 10,
        "listed twice": 15,
        "empty poll": 10,
        "late start": 40,
    }
    assert_same_rows(
        actual_arrivals(parse_snapshot_files(spark, single_day_files(payloads))),
        [("A", DAY, trip_id, 1, at(DAY, time)) for trip_id, time in expected.items()],
    )


def test_series_continues_across_feeds_only_when_contiguous(spark):
    polls = {
        ("TripUpdate", 1): ["through", "returns"],
        ("TripUpdate", 2): ["through", "skips a feed"],
        ("TripUpdate_b", 1): ["through", "returns"],
        ("TripUpdate_c", 1): ["through", "returns", "skips a feed"],
    }
    files = [
        (
            snapshot_path("A", DAY, name, feed),
            snapshot_json(*(build_trip_update(trip_id, time) for trip_id in trips)),
        )
        for time, ((feed, name), trips) in enumerate(polls.items())
    ]
    result_df = actual_arrivals(parse_snapshot_files(spark, files)).select(
        "trip_id", "actual_arrival_time"
    )
    assert_same_rows(
        result_df,
        [
            ("through", at(DAY, 3)),
            ("returns", at(DAY, 0)),
            ("skips a feed", at(DAY, 1)),
        ],
    )


ENTITY_STRATEGY = st.builds(
    lambda trip_id, times, relationship: build_trip_update(
        trip_id, *times, relationship=relationship
    ),
    st.sampled_from(["T", "T", "t", None]),
    st.lists(st.integers(0, 99), max_size=2),
    st.sampled_from([None, None, "SCHEDULED", "CANCELED"]),
)
PATH_STRATEGY = st.builds(
    snapshot_path,
    st.sampled_from("ABCD"),
    st.just(DAY),
    st.integers(0, 11),
    st.sampled_from(["TripUpdate", "TripUpdate 2", "TripUpdate_3"]),
)
TEXT_STRATEGY = st.lists(ENTITY_STRATEGY, max_size=4).map(
    lambda entities: snapshot_json(*entities)
) | st.just("")


@settings(max_examples=6, deadline=None, database=None)
@given(st.dictionaries(PATH_STRATEGY, TEXT_STRATEGY, min_size=20, max_size=40))
def test_arrivals_match_sequential_replay(spark, files):
    payloads_by_agency = by_hand.group_by_prefix(
        [(path.split("/")[1], files[path]) for path in sorted(files)], 1
    )
    expected = [
        (agency, DAY, *visit, time)
        for (agency,), payloads in payloads_by_agency.items()
        for visit, time in by_hand.replay_day(text for (text,) in payloads).items()
    ]
    assert_same_rows(
        actual_arrivals(parse_snapshot_files(spark, files.items())), expected
    )


def test_readable_snapshot_requires_single_valid_json_object(spark):
    # Synthetic malformed and edge-case JSON documents.
    readable = [
        "{}",
        ' \n{"entity": null}\n',
        '{"seal": 1, "faulty": "x"}',
        '{"entity": 5}',
    ]
    unreadable = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    unreadable.append('{"entity":[{"tripUpdate":{"trip":{"tripId":"a\\q"}}}]}')
    result_df = (
        parse_snapshot_files(spark, single_day_files(readable + unreadable))
        .orderBy("file_path")
        .select("readable")
    )
    assert collect_rows(result_df) == [(True,)] * len(readable) + [(False,)] * len(
        unreadable
    )


def test_rejected_records_preserve_content(spark):
    millis_update = build_trip_update("T", 0)
    millis_update["tripUpdate"]["stopTimeUpdate"][0]["arrival"]["time"] = 1704754800000
    # The synthetic HTML payload simulates a server error response.
    rejected_df = rejected_records(
        parse_snapshot_files(
            spark,
            single_day_files(
                ["<html>", snapshot_json(millis_update, build_trip_update(None))]
            ),
        )
    )
    expected = [
        ("unreadable_file", None, None, "<html>"),
        (
            "bad_arrival_time",
            0,
            0,
            '{"stopSequence":1,"arrival":{"time":"1704754800000"}}',
        ),
        ("no_trip_id", 1, None, '{"tripUpdate":{"trip":{}}}'),
    ]
    assert_same_rows(
        rejected_df.select("reason", "entity_pos", "stop_pos", "content"), expected
    )
