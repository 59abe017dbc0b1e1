"""Tests for delays, sections and cleaning, using a timetable small enough to verify by hand."""

from datetime import date

import pytest

from tests.support.builders import at, create_df, seconds
from tests.support.compare import assert_same_rows
from timepoint import tables
from timepoint.operators.cleaning import clean_delays
from timepoint.operators.delays import (
    count_null_delays,
    filter_delays_by_trips,
    stop_delays,
    trips_serving_stop,
)
from timepoint.operators.sections import hops, scheduled_sections, section_delays
from timepoint.operators.stops import conflicting_stops
from timepoint.operators.visits import observed_visits, planned_visits

JAN_1, JAN_9, JAN_10, AS_OF = (date(2024, 1, day) for day in (1, 9, 10, 20))


def call(
    start_date, trip_id, stop_sequence, stop_id, arrival_time, departure_time=None
):
    return (
        "A",
        start_date,
        trip_id,
        stop_sequence,
        stop_id,
        seconds(arrival_time),
        seconds(departure_time or arrival_time),
    )


STOP_TIMES = [
    call(JAN_1, "T1", 0, "S1", "08:00"),
    call(JAN_1, "T1", 1, "S2", "08:05", "08:06"),
    call(JAN_1, "T1", 2, "HUB_1", "08:10"),
    call(JAN_1, "T1", 3, "S4", "08:20"),
    call(JAN_1, "T2", 1, "S1", "09:00"),
    call(JAN_1, "T2", 2, "S2", "09:05"),
    call(JAN_1, "T2", 3, "S1", "09:10"),
    call(JAN_1, "T2", 4, "S2", "09:17"),
    call(JAN_10, "T1", 0, "S1", "08:02"),
    call(JAN_10, "T1", 1, "S2", "08:07"),
    call(JAN_10, "T1", 2, "S4", "08:15"),
]
# Day, trip, stop sequence, actual arrival, delay, and whether cleaning keeps the row.
OBSERVED = [
    (JAN_9, "T1", 0, "08:00:30", 30, False),
    (JAN_9, "T1", 1, "08:06", 60, True),
    (JAN_9, "T1", 2, "08:12", 120, True),
    (JAN_9, "T1", 3, "08:19", -60, False),
    (JAN_9, "T2", 1, "09:00", 0, True),
    (JAN_9, "T2", 2, "09:06", 60, True),
    (JAN_9, "T2", 3, "09:11", 60, True),
    (JAN_9, "T2", 4, "09:19", 120, False),
    (JAN_10, "T1", 0, "08:02", 0, False),
    (JAN_10, "T1", 2, "08:16", 60, True),
    (JAN_10, "T1", 3, "08:25", None, False),
]
OUT_OF_RANGE_ARRIVALS = [
    (date(2023, 12, 31), "T1", 1, "08:05"),
    (AS_OF, "T1", 1, "08:07"),
]
VISIT_KEY = ["archive_date", "trip_id", "stop_sequence"]


@pytest.fixture(scope="module")
def stop_times(spark):
    return create_df(spark, tables.STOP_TIMES, reversed(STOP_TIMES))


@pytest.fixture(scope="module")
def arrivals(spark):
    rows = [
        ("A", day, trip, n, at(day, time))
        for day, trip, n, time, *_ in OBSERVED + OUT_OF_RANGE_ARRIVALS
    ]
    return create_df(spark, tables.ARRIVALS, rows)


@pytest.fixture(scope="module")
def delays(spark, arrivals, stop_times):
    return spark.createDataFrame(
        stop_delays(arrivals, stop_times, AS_OF).toArrow(), tables.DELAYS.schema
    )


def test_delays_use_timetable_version_effective_on_each_day(delays):
    assert_same_rows(
        delays.select(*VISIT_KEY, "delay"), [(*row[:3], row[4]) for row in OBSERVED]
    )
    assert count_null_delays(delays) == 1


def test_cleaning_drops_sequence_zero_and_last_stop_across_all_days(delays):
    assert_same_rows(
        clean_delays(delays).select(*VISIT_KEY), [row[:3] for row in OBSERVED if row[5]]
    )


@pytest.mark.parametrize("limit", [3600, 60])
def test_cleaning_delay_limit_is_inclusive(spark, limit):
    values = [-limit - 1, -limit, limit, limit + 1, 0]
    rows = [
        ("A", JAN_9, "T", n, "S", None, None, delay)
        for n, delay in enumerate(values, 1)
    ]
    cleaned_df = clean_delays(create_df(spark, tables.DELAYS, rows), limit)
    assert_same_rows(cleaned_df.select("delay"), [(-limit,), (limit,)])


def test_station_extract_includes_full_trips_even_in_versions_that_skip_the_station(
    delays, stop_times
):
    extract_df = filter_delays_by_trips(
        delays, trips_serving_stop(stop_times, "A", "HUB")
    )
    assert_same_rows(
        extract_df.select(*VISIT_KEY), [row[:3] for row in OBSERVED if row[1] == "T1"]
    )


@pytest.mark.parametrize(
    "agency, prefix", [("A", "hub"), ("A", "S_"), ("A", "%"), ("B", "HUB")]
)
def test_station_prefix_is_matched_literally(stop_times, agency, prefix):
    assert trips_serving_stop(stop_times, agency, prefix).isEmpty()


def test_scheduled_section_time_excludes_origin_dwell_time(stop_times):
    sections_df = scheduled_sections(stop_times).filter(
        "trip_id = 'T1' AND start_date = '2024-01-01'"
    )
    expected = [("S1", "S2", 300), ("S2", "HUB_1", 240), ("HUB_1", "S4", 600)]
    assert_same_rows(sections_df.select("o_id", "d_id", "section_time"), expected)


def test_sections_match_on_origin_and_destination_stops(arrivals, stop_times):
    unique_sections = [
        ("S1", "S2", 30),
        ("S2", "HUB_1", 120),
        ("HUB_1", "S4", -180),
        ("S2", "S1", 0),
    ]
    repeated_sections = [("S1", "S2", delay) for delay in (60, -60, 180, 60)]
    result_df = section_delays(arrivals, stop_times, AS_OF).select(
        "o_id", "d_id", "delay"
    )
    assert_same_rows(
        result_df, [*unique_sections, *repeated_sections, ("S1", "S4", None)]
    )


def test_hops_match_by_position(arrivals, stop_times):
    result_df = hops(observed_visits(arrivals, planned_visits(stop_times), AS_OF))
    expected = [
        ("T1", 0, 30),
        ("T1", 1, 60),
        ("T1", 2, -180),
        ("T2", 1, 60),
        ("T2", 2, 0),
        ("T2", 3, 60),
    ]
    assert_same_rows(result_df.select("trip_id", "stop_sequence", "delay"), expected)


def test_visit_matches_earliest_scheduled_time_within_delay_limit(spark):
    candidates = [
        ("b", "08:00"),
        ("a", "08:00"),
        ("c", "08:30"),
        ("d", "12:00"),
        (None, "07:59"),
    ]
    stop_times = create_df(
        spark, tables.STOP_TIMES, [call(JAN_1, "T", 1, *row) for row in candidates]
    )
    expected_stops = {
        "06:59:59": None,
        "07:00": "a",
        "09:00": "a",
        "09:00:01": "c",
        "10:00": None,
        "11:00": "d",
    }
    time_by_day = {date(2024, 1, n): time for n, time in enumerate(expected_stops, 1)}
    arrivals = create_df(
        spark,
        tables.ARRIVALS,
        [("A", d, "T", 1, at(d, t)) for d, t in time_by_day.items()] * 2,
    )
    visits_df = observed_visits(arrivals, planned_visits(stop_times), AS_OF)
    expected = [
        (day, expected_stops[time])
        for day, time in time_by_day.items()
        if expected_stops[time]
    ]
    assert_same_rows(visits_df.select("archive_date", "stop_id"), expected)


def test_conflicting_stops_uses_null_safe_equality(spark):
    rows = [
        ("A", JAN_1, "same", "Park"),
        ("A", JAN_10, "same", "Park"),
        ("B", JAN_1, "same", "Other"),
        ("A", JAN_1, "renamed", "Park"),
        ("A", JAN_10, "renamed", "park"),
        ("A", JAN_1, "adopted", "Park"),
        ("A", JAN_10, "adopted", "Park", None, None, None, "P"),
    ]
    result_df = conflicting_stops(create_df(spark, tables.STOPS, rows))
    assert_same_rows(result_df, [("A", "renamed", 2), ("A", "adopted", 2)])
