"""Tests for batch jobs: idempotency, failure recovery, quarantine reports and incremental writes."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from tests.support import builders
from tests.support.builders import (
    at,
    days_of,
    entity,
    list_active_files,
    create_df,
    snapshot_json,
    snapshot_path,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import Stopped, FaultInjectingWarehouse
from timepoint import cli, tables
from timepoint.jobs import arrivals, delays, timetables
from timepoint.operators.delays import stop_delays

MON, TUE, WED, THU, FRI = (date(2024, 4, day) for day in range(1, 6))
STOPS = ["S0", "HUB_1", "S2", "S3"]


def build_run_arrivals(agency, day, late=0):
    return [(agency, day, "T", n, at(day, 28_800 + 300 * n + late)) for n in range(4)]


def edition(agency, start_date, offset_seconds=0):
    return [
        (agency, start_date, "T", n, s, *[28_800 + 300 * n + offset_seconds] * 2)
        for n, s in enumerate(STOPS)
    ]


def build_snapshot_file(agency, day, late=0):
    return snapshot_path(agency, day, 0), snapshot_json(
        entity("T", *(r[3:] for r in build_run_arrivals(agency, day, late)))
    )


def build_archive_row(day, *agencies, late=0):
    content = builders.archive(
        build_snapshot_file(agency, day, late) for agency in agencies
    )
    return builders.archive_path(day), at(day, 0), content


def edition_files(agency, start_date, minutes=5, name="Hub"):
    stop_time_lines = [
        f"T,{n},{s},8:{minutes * n:02}:00,8:{minutes * n:02}:00"
        for n, s in enumerate(STOPS)
    ]
    file_contents = {
        "stop_times": "\n".join(
            [
                "trip_id,stop_sequence,stop_id,arrival_time,departure_time",
                *stop_time_lines,
            ]
        ),
        "stops": f"stop_id,stop_name\nHUB_1,{name}",
        "trips": "trip_id,route_id\nT,R",
    }
    return [
        (f"site/gtfs/{agency}/{start_date}/{file_type}.txt", text)
        for file_type, text in file_contents.items()
    ]


def rewritten_days(warehouse, table, action):
    files_before = list_active_files(warehouse[table])
    action()
    return days_of(files_before ^ list_active_files(warehouse[table]))


def test_append_rejects_agency_filter(spark, warehouse):
    archives_df = create_df(
        spark, tables.FEED_ARCHIVES, [build_archive_row(MON, "A", "B")]
    )
    with pytest.raises(ValueError, match="all agencies"):
        arrivals.load_arrivals(archives_df, warehouse, "append", agencies=["A"])


def test_corrupt_archive_is_quarantined_and_retried(spark, warehouse):
    def append(*archives):
        arrivals.load_arrivals(
            create_df(spark, tables.FEED_ARCHIVES, archives), warehouse, "append"
        )

    path, landed_at, content = build_archive_row(MON, "A", "B")
    append((path, landed_at, content[:-9]), build_archive_row(TUE, "A"))
    assert_same_rows(warehouse[tables.ARRIVALS].read(), build_run_arrivals("A", TUE))
    quarantine_df = (
        warehouse[tables.ARCHIVE_QUARANTINE].read().select("archive_path", "reason")
    )
    assert_same_rows(quarantine_df, [(path, "damaged_archive")])

    repaired = [
        build_archive_row(MON, "A", "B"),
        build_archive_row(TUE, "A", "B", late=60),
    ]
    assert rewritten_days(warehouse, tables.ARRIVALS, lambda: append(*repaired)) == {
        MON
    }
    assert (
        rewritten_days(warehouse, tables.ARRIVALS, lambda: append(*repaired)) == set()
    )
    expected = [
        *build_run_arrivals("A", MON),
        *build_run_arrivals("B", MON),
        *build_run_arrivals("A", TUE),
    ]
    assert_same_rows(warehouse[tables.ARRIVALS].read(), expected)
    assert warehouse[tables.ARCHIVE_QUARANTINE].read().isEmpty()


def test_retry_after_partial_write_loads_all_agencies(spark, warehouse):
    def write_single_agency(write, base, df, *args, **kwargs):
        write(base, df.filter("agency = 'A'"), *args, **kwargs)

    archives_df = create_df(
        spark, tables.FEED_ARCHIVES, [build_archive_row(MON, "A", "B")]
    )
    failing_warehouse = FaultInjectingWarehouse(
        warehouse, tables.ARRIVALS, "_write", write_single_agency
    )
    with pytest.raises(Stopped):
        arrivals.load_arrivals(archives_df, failing_warehouse, "append")
    arrivals.load_arrivals(archives_df, warehouse, "append")
    assert_same_rows(
        warehouse[tables.ARRIVALS].read(),
        build_run_arrivals("A", MON) + build_run_arrivals("B", MON),
    )


def test_full_load_overwrites_table_and_applies_timezone_and_agency_filter(
    spark, warehouse
):
    warehouse[tables.ARRIVALS].replace(
        create_df(spark, tables.ARRIVALS, build_run_arrivals("A", FRI))
    )
    archives_df = create_df(
        spark, tables.FEED_ARCHIVES, [build_archive_row(MON, "A", "B")]
    )
    arrivals.load_arrivals(archives_df, warehouse, "all", "Asia/Shanghai", ["B"])
    assert_same_rows(
        warehouse[tables.ARRIVALS].read(), build_run_arrivals("B", MON, late=-3600)
    )


def test_agency_reload_preserves_quarantine_records_of_other_agencies(spark, warehouse):
    def reload(text, agencies):
        content = builders.archive(
            (snapshot_path(agency, MON, 0), text) for agency in "AB"
        )
        archives_df = create_df(
            spark,
            tables.FEED_ARCHIVES,
            [(builders.archive_path(MON), at(MON, 0), content)],
        )
        arrivals.reload_archive_days(archives_df, warehouse, agencies=agencies)

    reload("", None)
    reload("{}", ["A"])
    assert_same_rows(
        warehouse.require(tables.ARCHIVE_QUARANTINE).select("agency", "reason"),
        [("B", "empty_file")],
    )


def test_upsert_rewrites_only_changed_partitions(spark, warehouse):
    existing_rows = [
        *build_run_arrivals("A", MON),
        *build_run_arrivals("A", TUE),
        *build_run_arrivals("B", TUE),
        *build_run_arrivals("A", WED),
    ]
    warehouse[tables.ARRIVALS].replace(create_df(spark, tables.ARRIVALS, existing_rows))
    files = [build_snapshot_file("A", TUE, late=-30), build_snapshot_file("A", WED)]
    snapshots_df = create_df(
        spark, tables.FEED_SNAPSHOTS, [(p, at(TUE, 0), at(TUE, 0), t) for p, t in files]
    )

    def upsert():
        arrivals.upsert_arrivals(snapshots_df, warehouse)

    assert rewritten_days(warehouse, tables.ARRIVALS, upsert) == {TUE}
    assert rewritten_days(warehouse, tables.ARRIVALS, upsert) == set()
    expected = [
        *build_run_arrivals("A", MON),
        *build_run_arrivals("A", TUE, -30),
        *build_run_arrivals("B", TUE),
        *build_run_arrivals("A", WED),
    ]
    assert_same_rows(warehouse[tables.ARRIVALS].read(), expected)


def test_timetable_merge_keeps_stops_and_sections_consistent(spark, warehouse):
    initial_df = create_df(
        spark, tables.TIMETABLE_FILES, edition_files("A", MON) + edition_files("B", MON)
    )
    timetables.load_timetables(initial_df, warehouse)
    updates_df = create_df(
        spark, tables.TIMETABLE_FILES, edition_files("A", MON, minutes=7, name="New")
    )
    timetables.merge_timetables(updates_df, warehouse)

    sections_df = (
        warehouse[tables.SCHEDULED_SECTIONS].read().select("agency", "section_time")
    )
    assert_same_rows(sections_df, [("A", 420), ("B", 300)] * 3)
    stop_names_df = warehouse[tables.STOPS].read().select("agency", "stop_name")
    assert_same_rows(stop_names_df, [("A", "New"), ("B", "Hub")])


def test_delay_cleaning_is_idempotent(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "timepoint")
    arrivals_df = create_df(
        spark,
        tables.ARRIVALS,
        [*build_run_arrivals("A", MON), ("A", MON, "?", 1, at(MON, 0))],
    )
    stop_times_df = create_df(spark, tables.STOP_TIMES, edition("A", MON))
    for in_place_flags in ([False, False, True, True, False], [True]):
        assert delays.write_delays(arrivals_df, stop_times_df, warehouse).count() == 5
        for in_place in in_place_flags:
            cleaned_df = delays.write_clean_delays(warehouse, in_place=in_place)
            assert_same_rows(cleaned_df.select("stop_sequence"), [(1,), (2,)])
        assert warehouse[tables.DELAYS].read().count() == 2
    assert {"1 rows have no delay", "5 rows before cleaning, 2 after"} <= set(
        caplog.messages
    )


def test_delay_cleaning_rejects_missing_table_and_conflicting_limit(spark, warehouse):
    with pytest.raises(ValueError, match="no table delays"):
        delays.write_clean_delays(warehouse)
    warehouse[tables.DELAYS].replace(create_df(spark, tables.DELAYS, []), stamp=3600)
    with pytest.raises(ValueError, match="limit of 3600"):
        delays.write_clean_delays(warehouse, limit=60)


def test_repair_rewrites_only_stale_partitions_and_is_idempotent(
    spark, warehouse, caplog
):
    caplog.set_level(logging.INFO, "timepoint")
    arrivals_df = create_df(
        spark,
        tables.ARRIVALS,
        build_run_arrivals("A", MON)
        + build_run_arrivals("A", TUE)
        + build_run_arrivals("B", TUE),
    )
    stop_times_df = create_df(
        spark,
        tables.STOP_TIMES,
        edition("A", MON) + edition("A", TUE, 60)[1:] + edition("B", MON),
    )
    delays.write_delays(arrivals_df, stop_times_df, warehouse)

    def repair():
        assert_same_rows(
            delays.repair_stale_days(arrivals_df, stop_times_df, warehouse).select(
                "delay"
            ),
            [(0,)] * 12,
        )

    assert rewritten_days(warehouse, tables.DELAYS, repair) == {TUE}
    repair()
    assert {f"{n} rows had no delay before the repair, 0 after" for n in (0, 1)} <= set(
        caplog.messages
    )


def test_cli_passes_options_to_query(spark, warehouse, tmp_path, caplog):
    builders.write_table(tmp_path, tables.ARRIVALS, build_run_arrivals("A", MON))
    builders.write_table(tmp_path, tables.STOP_TIMES, edition("A", MON))
    builders.write_table(
        tmp_path, tables.TIMETABLE_FILES, [("site/gtfs/A/latest/stops.txt", "")]
    )
    base_args = [
        "query",
        "station_delays",
        f"--input={tmp_path}",
        f"--output={tmp_path}/extract",
    ]
    with pytest.raises(ValueError, match="needs --station-agency"):
        cli.main(base_args)
    cli.main([*base_args, "--station-agency=A", "--station-prefix=HUB_"])
    assert spark.read.parquet(f"{tmp_path}/extract").count() == 4

    cli.main(
        [
            "query",
            "read_stop_files",
            f"--input={tmp_path}",
            f"--reports={warehouse.root}",
        ]
    )
    assert warehouse.require(tables.REJECTED_FILES).count() == 1
    assert tables.REJECTED_FILES.home_in(warehouse.root) in caplog.text
