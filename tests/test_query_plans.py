"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from tests.support.compare import explain_plan
from timepoint.analytics import diagnostics, punctuality
from timepoint.operators import realtime
from timepoint.operators.sections import section_delays
from timepoint.operators.visits import derive_visits, observed_visits
from timepoint.plans.study import AnalysisContext
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.timetable_files import STOP_TIME_FILES, read_records


@pytest.fixture(scope="module")
def study(spark, folders):
    """Return an analysis context with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return AnalysisContext(session, folders["odd"])


def exchanges_above(plan, node_text):
    """Return the Exchange nodes between each plan line containing ``node_text`` and the root."""
    exchanges, ancestors = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [(d, text) for d, text in ancestors if d < depth] + [(depth, line)]
        if node_text in line:
            exchanges.append([text for _, text in ancestors if "Exchange" in text])
    return exchanges


def count_shuffles_above(plan, node_text):
    return list(map(len, exchanges_above(plan, node_text)))


def test_scans_use_date_filter_pushdown_and_column_pruning(study):
    plan = explain_plan(study.delays())
    assert "LessThan(archive_date,2024-03-28)" in plan
    assert "stop_headsign" not in plan and "departure_time" not in plan


@pytest.mark.parametrize(
    "analysis",
    [
        AnalysisContext.visits,
        AnalysisContext.hops,
        AnalysisContext.runs,
        lambda context: punctuality.late_streaks(context.visits()),
    ],
)
def test_run_and_trip_analyses_reuse_visit_partitioning(study, analysis):
    plan = explain_plan(analysis(study))
    # The first shuffle joins each day to its edition; it is avoided when the editions can be broadcast.
    ((*other_shuffles, day_shuffle),) = exchanges_above(plan, "arrivals.parquet")
    assert len(other_shuffles) == 2 and re.search(
        r"hashpartitioning\(agency#\d+, archive_date#\d+, \d+\)", day_shuffle
    )
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_delays_avoid_agency_only_shuffle_and_join_only_active_editions(study):
    plan = explain_plan(study.delays())
    assert not re.search(r"hashpartitioning\(agency#\d+, \d+\)", plan)
    assert plan.count("stop_times.parquet") == 1 and re.search(
        r"start_date#\d+\], LeftSemi", plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        AnalysisContext.visits,
        AnalysisContext.known_delays,
        AnalysisContext.clean_delays,
        lambda context: observed_visits(
            context.arrivals, context.planned_visits(routes=True), None
        ),
        lambda context: section_delays(context.arrivals, context.stop_times, None),
        lambda context: diagnostics.null_delay_causes(
            context.arrivals, context.stop_times, context.as_of
        ),
    ],
)
def test_stop_time_join_keys_include_edition(study, analysis):
    plan = explain_plan(analysis(study))
    join_keys = re.findall(r"Join \[([^]]*stop_sequence[^]]*)\]", plan)
    assert join_keys and all("start_date" in keys for keys in join_keys)
    assert re.search(r"start_date#\d+\], LeftSemi", plan) and not re.search(
        r">= start_date", plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        AnalysisContext.runs,
        lambda context: derive_visits(
            context.arrivals, context.stop_times, None, context.trips
        ),
    ],
)
def test_inactive_editions_are_filtered_before_trip_window(study, analysis):
    lines = explain_plan(analysis(study)).splitlines()
    window_index = next(
        i for i, line in enumerate(lines) if "lag(stop_sequence" in line
    )
    scan_index = next(
        i for i in range(window_index, len(lines)) if "stop_times.parquet" in lines[i]
    )
    assert any("LeftSemi" in line for line in lines[window_index:scan_index])


def test_stop_updates_are_scanned_and_shuffled_once_without_collect_list(study):
    plan = explain_plan(realtime.actual_arrivals(study.snapshots()))
    (shuffles,) = exchanges_above(plan, "stopTimeUpdate:array")
    assert len(shuffles) == 1 and "trip_id" in shuffles[0]
    assert (
        count_shuffles_above(plan, "partial_max_by") == [0]
        and "collect_list" not in plan
    )


def test_snapshot_json_is_parsed_once_when_filtered(study):
    filtered_df = read_snapshots(study.feed_snapshots).filter(
        "readable AND size(entities) > 0"
    )
    assert explain_plan(filtered_df).count("from_json") == 1


def test_timetable_files_are_parsed_in_one_scan_without_python_udfs(study):
    plan = explain_plan(read_records(study.timetable_files, STOP_TIME_FILES))
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_section_delays_avoid_extra_arrival_shuffles(study):
    plan = explain_plan(section_delays(study.arrivals, study.stop_times, None))
    ((output_shuffle, trip_shuffle, stop_time_shuffle, edition_shuffle),) = (
        exchanges_above(plan, "arrivals.parquet")
    )
    assert (
        "chunk" in output_shuffle
        and "stop_sequence" in stop_time_shuffle
        and "trip_id" not in edition_shuffle
    )
    assert re.search(r"hashpartitioning\(agency#\d+, trip_id#\d+, \d+\)", trip_shuffle)


def test_section_delays_scan_timetable_once_and_build_sections_in_one_shuffle(study):
    plan = explain_plan(section_delays(study.arrivals, study.stop_times, None))
    ((*_, stop_time_shuffle, trip_shuffle, edition_shuffle),) = exchanges_above(
        plan, "stop_times.parquet"
    )
    assert "stop_sequence" in stop_time_shuffle and "trip_id" not in edition_shuffle
    assert re.search(r"start_date#\d+, trip_id#\d+, \d+\)", trip_shuffle)
