"""Tests that retiming improves punctuality while satisfying layover and transfer constraints."""

from datetime import date
from statistics import fmean

import pytest

from tests.support.builders import at, create_df, seconds
from tests.support.by_hand import group_by_prefix
from tests.support.compare import collect_rows, run_sql, reference_sql_rows
from timepoint.models.retiming import (
    MIN_LAYOVER,
    _build_constraint_edges,
    on_time_shares,
    propose_timetable,
)
from timepoint.operators.visits import observed_visits, planned_visits
from timepoint.plans.study import AS_OF, HOLDOUT_PERIOD
from timepoint.sources.scratch import materialize
from timepoint.tables import ARRIVALS, STOP_TIMES, STOPS, TRIPS

QUERIES = ["propose_retimed_timetable"]
OLD, NEW = date(2024, 3, 1), date(2024, 4, 1)


def test_time_shifts_propagate_through_vehicle_blocks_and_transfers(spark):
    # Maps (trip, route, vehicle block) to a list of (stop, scheduled time, typical delay).
    timetable = {
        ("slow", "R1", "B1"): [
            ("a", "08:00", 0),
            ("b", "08:10", 280),
            ("hub", "08:20", 560),
        ],
        ("same vehicle", "R1", "B1"): [("c", "08:22", 0), ("d", "08:30", 0)],
        ("connecting", "R2", "B2"): [("hub", "08:23", 0), ("e", "08:40", 0)],
        ("after connecting", "R2", "B2"): [("e", "08:41", 0), ("f", "08:50", 0)],
        ("much later", "R2", "B2"): [("f", "23:50", 0), ("g", "00:05", 0)],
    }
    stop_times = [
        (key[0], n, *row)
        for key, trip_stops in timetable.items()
        for n, row in enumerate(trip_stops)
    ]
    days = [date(2024, 3, day) for day in range(1, 31)]
    stop_times_df = create_df(
        spark,
        STOP_TIMES,
        [
            ("A", OLD, trip, n, stop, seconds(t), seconds(t) + 10)
            for trip, n, stop, t, _ in stop_times
        ],
    )
    arrivals_df = create_df(
        spark,
        ARRIVALS,
        [
            ("A", d, trip, n, at(d, seconds(t) + delay))
            for d in days
            for trip, n, _, t, delay in stop_times
        ],
    )
    trips_df = create_df(
        spark, TRIPS, [("A", OLD, t, r, 0, "daily", b) for t, r, b in timetable]
    )
    visits_df = materialize(
        observed_visits(arrivals_df, planned_visits(stop_times_df), NEW)
    )
    proposal_df = materialize(
        propose_timetable(
            visits_df, stop_times_df, trips_df, create_df(spark, STOPS, []), NEW
        )
    )

    times = {row[2:4]: row[5] for row in collect_rows(proposal_df)}
    assert (
        times["slow", 0] == seconds("08:00")
        and times["slow", 2] >= seconds("08:20") + 260
    )
    assert times["same vehicle", 0] == times["slow", 2] + MIN_LAYOVER
    assert times["connecting", 0] == times["slow", 2] + 120
    assert (
        times["after connecting", 0]
        == times["connecting", 1] + MIN_LAYOVER
        > seconds("08:41")
    )
    assert times["much later", 0] == seconds("23:50") and times[
        "much later", 1
    ] >= seconds("24:05")
    assert proposal_df.filter("departure_time != arrival_time + 10").isEmpty()
    assert on_time_shares(
        visits_df.filter("trip_id = 'slow'"), proposal_df
    ) == pytest.approx((2 / 3, 1))


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_proposed_stop_times_are_complete_unique_and_ordered(results, folders, tables):
    proposal = sorted(
        collect_rows(results.get("propose_retimed_timetable", tables)),
        key=lambda r: r[:4],
    )
    expected_keys_sql = f"""
        SELECT DISTINCT agency, DATE '{AS_OF}', trip_id, stop_sequence
        FROM (FROM stop_times WHERE start_date < '{AS_OF}'
              QUALIFY start_date = max(start_date) OVER (PARTITION BY agency))
        WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL"""
    assert [row[:4] for row in proposal] == sorted(
        collect_rows(run_sql(folders[tables], expected_keys_sql))
    )
    timed_rows = [row for row in proposal if row[5] is not None]
    assert all(row[-1] >= 0 for row in timed_rows)
    for times in group_by_prefix(
        [(*row[:3], row[5]) for row in timed_rows], 3
    ).values():
        assert times == sorted(times)


@pytest.mark.parametrize("tables", ["medium"])
def test_proposal_improves_on_time_rate_on_holdout_set(results, folders, tables):
    proposal = collect_rows(results.get("propose_retimed_timetable", tables))
    visits = reference_sql_rows(folders[tables], "visit_facts")
    times = {(row[0], row[8], *row[2:4]): row[5] for row in proposal}
    delay_pairs = [
        (delay, (actual - at(day, times[agency, edition, trip, n])).total_seconds())
        for agency, day, trip, n, _, _, actual, delay, edition in visits
        if day >= AS_OF - HOLDOUT_PERIOD and (agency, edition, trip, n) in times
    ]
    baseline_rate, proposed_rate = (
        fmean(-60 <= delay <= 300 for delay in delays) for delays in zip(*delay_pairs)
    )
    assert proposed_rate > baseline_rate + 0.01


def test_trips_with_same_block_and_route_share_strand_id(spark):
    block_by_trip = {"T0": "B", "T1": "B", "T2": "B", "T3": None, "T4": None}
    stop_times = [
        (
            "A",
            OLD,
            trip,
            n,
            f"{n}:{trip}",
            "R",
            block,
            f"S{n}",
            600 * trip_index + 60 * n,
            600 * trip_index + 90 * n,
        )
        for trip_index, (trip, block) in enumerate(block_by_trip.items())
        for n in range(2)
    ]
    key_schema = "agency string, start_date date, trip_id string"
    detail_schema = "stop_sequence int, node string, route_id string, block_id string, station_id string"
    draft_df = create_df(
        spark,
        f"{key_schema}, {detail_schema}, planned_seconds long, draft_seconds long",
        stop_times,
    )
    days_df = create_df(
        spark,
        f"{key_schema}, day_kind long",
        [("A", OLD, trip, 0) for trip in block_by_trip],
    )
    targets_by_strand = group_by_prefix(
        collect_rows(
            _build_constraint_edges(draft_df, days_df).select("strand", "target")
        ),
        1,
    )
    assert sorted(map(len, targets_by_strand.values())) == [1, 1, 5]
