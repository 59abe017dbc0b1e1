"""Streaming tests for late-arriving files, duplicates, failures and restarts."""

import time
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import builders, by_hand
from tests.support.builders import (
    at,
    list_parquet_files,
    entity,
    create_df,
    snapshot_json,
    snapshot_path,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import Stopped, FaultInjectingWarehouse
from timepoint import tables
from timepoint.operators.changes import net_corrections
from timepoint.sources import warehouse as storage
from timepoint.sources.folders import read_parquet_stream
from timepoint.sources.snapshots import read_snapshots
from timepoint.streaming.runner import StreamLauncher, run_named_stream
from timepoint.streaming.snapshot_log import SnapshotLog
from timepoint.streaming.trip_state import stream_accepted_predictions

MON, TUE = date(2024, 4, 1), date(2024, 4, 2)
SCHEDULED_TIMES = {1: "22:40", 2: "23:10", 3: "23:40", 4: "24:10"}


class StreamHarness:
    """Writes input files to a folder and processes them, starting a new streaming query each time."""

    def __init__(self, warehouse, folder):
        self._warehouse = warehouse
        self._folder = folder
        self._deliveries = 0

    @contextmanager
    def stopping_after_change_to(self, table, method):
        """Fail the stream after it writes to the table but before it commits the batch."""

        def complete_write(write, *args, **kwargs):
            write(*args, **kwargs)

        original_warehouse = self._warehouse
        self._warehouse = FaultInjectingWarehouse(
            original_warehouse, table, method, complete_write
        )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            yield
        self._warehouse = original_warehouse

    def catch_up(self, stream):
        run_named_stream(stream, str(self._folder), self._warehouse)

    def files(self, stream, *files):
        builders.write_files(self._folder, files)
        self.catch_up(stream)

    def arrivals(self, stream, *sequences, day=MON):
        self._deliveries += 1
        rows = [("A", day, "T", *late(sequence, 600, day)) for sequence in sequences]
        builders.write_table(
            self._folder, tables.ARRIVALS, rows, f"delivery{self._deliveries}"
        )
        self.catch_up(stream)


@pytest.fixture
def feeder(spark, warehouse, tmp_path):
    calls = [
        ("A", MON, "T", n, f"S{n}", builders.seconds(time_str))
        for n, time_str in SCHEDULED_TIMES.items()
    ]
    warehouse[tables.STOP_TIMES].replace(create_df(spark, tables.STOP_TIMES, calls))
    warehouse[tables.TRIPS].replace(
        create_df(spark, tables.TRIPS, [("A", MON, "T", "R")])
    )
    return StreamHarness(warehouse, tmp_path / "inbox")


def late(sequence, delay, day=MON):
    return sequence, at(day, builders.seconds(SCHEDULED_TIMES[sequence]) + delay)


def poll(snapshot_no, *predictions, agency="A", feed="TripUpdate"):
    text = snapshot_json(entity("T", *predictions)) if predictions else snapshot_json()
    return snapshot_path(agency, MON, snapshot_no, feed), text


def build_archive_file(site, *polls):
    return builders.archive_path(MON, site), builders.archive(polls)


def test_late_snapshot_can_retract_rows_of_omitted_trip(feeder, warehouse):
    other_agency_poll = poll(1, late(1, 5), agency="B")
    feeder.files(
        "trips",
        poll(1, late(1, 10)),
        poll(3, late(1, 30), late(2, 30)),
        other_agency_poll,
    )
    live = warehouse[tables.LIVE_ARRIVALS]
    unaffected_row = ("B", MON, "T", *late(1, 5))
    assert_same_rows(
        live.read(), [*(("A", MON, "T", *late(n, 30)) for n in (1, 2)), unaffected_row]
    )

    feeder.files("trips", poll(2))
    assert_same_rows(live.read(), [("A", MON, "T", *late(1, 10)), unaffected_row])

    files_before = list_parquet_files(warehouse.root)
    feeder.catch_up("trips")
    assert list_parquet_files(warehouse.root) == files_before


def test_in_order_snapshots_are_processed_without_reading_log(feeder, warehouse):
    def poll_second_feed(snapshot_no, *predictions):
        return poll(snapshot_no, *predictions, feed="TripUpdate2")

    def assert_live_arrivals(*predictions):
        assert_same_rows(
            warehouse.require(tables.LIVE_ARRIVALS),
            [("A", MON, "T", *pred) for pred in predictions],
        )

    feeder.files(
        "trips", poll(1, late(1, 10), late(2, 10)), poll_second_feed(1, late(2, 50))
    )
    for log_file in Path(warehouse.root).glob("streams/*/snapshots.parquet/*/*/part-*"):
        log_file.write_text(
            "deliberately spoilt for the test, so that reading it fails"
        )
    feeder.files(
        "trips",
        poll(2, late(1, 20), late(2, 20)),
        poll_second_feed(2),
        poll_second_feed(3, late(3, 70)),
    )
    assert_live_arrivals(late(1, 20), late(2, 50))
    feeder.files("trips", poll(3))
    assert_live_arrivals(late(1, 20), late(2, 20))
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        feeder.files("trips", poll(0))


def test_running_stream_counts_empty_and_underscore_prefixed_files(
    warehouse, tmp_path, monkeypatch
):
    look_for_files = StreamLauncher.look_for_files
    deadline = time.monotonic() + 300

    def add_file_then_stop(launcher):
        builders.write_files(tmp_path, [(snapshot_path("_B", MON, "_1"), "")])
        look_for_files(launcher)
        if (
            tmp_path / "warehouse/streams/feed_health/checkpoint/commits/1"
        ).exists() or time.monotonic() > deadline:
            raise Stopped

    monkeypatch.setattr(StreamLauncher, "look_for_files", add_file_then_stop)
    builders.write_files(tmp_path, [poll(0)])
    with pytest.raises(Stopped):
        run_named_stream("feed_health", str(tmp_path), warehouse, every="1 second")
    health = warehouse.require(tables.FEED_HEALTH).select(
        "agency", "files", "unreadable_files"
    )
    assert_same_rows(health, [("A", 1, 0), ("_B", 1, 1)])


def test_alert_persists_after_delay_recovery_but_is_retracted_by_late_gap(
    feeder, warehouse
):
    feeder.files(
        "alerts", poll(1, late(1, 300)), poll(3, late(1, 301)), poll(4, late(1, 0))
    )
    alerts = warehouse[tables.LATE_ALERTS]
    assert_same_rows(alerts.read().select("trip_id", "predicted_delay"), [("T", 301)])
    feeder.files("alerts", poll(2))
    assert alerts.read().isEmpty()


def test_batch_retry_does_not_lose_or_duplicate_rows(feeder, warehouse):
    # Synthetic bad input: a truncated file and an entity without a trip ID.
    bad_files = [
        (snapshot_path("A", MON, 2), "{"),
        (snapshot_path("A", MON, 9), snapshot_json(entity(None))),
    ]
    with feeder.stopping_after_change_to(tables.LIVE_DELAYS, "merge"):
        feeder.files("delays", poll(1, late(1, 10), late(2, 10)), *bad_files)
    feeder.files("delays", poll(3, late(2, 20)))

    live = warehouse[tables.LIVE_DELAYS].read()
    assert_same_rows(live.select("stop_id", "delay"), [("S1", 10), ("S2", 20)])
    quarantined = SnapshotLog(warehouse, tables.LIVE_DELAYS).faults().select("reason")
    assert_same_rows(quarantined, [("unreadable_file",), ("no_trip_id",)])


def test_same_day_archives_are_combined_across_batches(feeder, warehouse):
    corrupt_file = (builders.archive_path(TUE), b"made-up bytes that are no archive")
    feeder.files(
        "archives",
        build_archive_file("one", poll(1, late(1, 10)), poll(3, late(1, 30))),
        corrupt_file,
    )
    feeder.files("archives", build_archive_file("two", poll(2)))
    assert_same_rows(warehouse[tables.ARRIVALS].read(), [("A", MON, "T", *late(1, 10))])
    quarantined = SnapshotLog(warehouse, tables.ARRIVALS).faults()
    assert_same_rows(
        quarantined.select("archive_path", "reason"),
        [(corrupt_file[0], "damaged_archive")],
    )


def test_redelivered_archive_fully_replaces_previous_version(feeder, warehouse):
    def get_corrections_since(batch_id):
        corrections = net_corrections(
            warehouse.require(tables.ARRIVAL_CORRECTIONS), batch_id
        )
        return corrections.select(
            "stop_sequence", "old_time", "new_time", "change_kind"
        )

    arrivals = warehouse[tables.ARRIVALS]
    read_faults = SnapshotLog(warehouse, tables.ARRIVALS).faults
    path, valid_content = build_archive_file("one", poll(1, late(1, 10), late(2, 10)))
    # Truncate the archive to simulate corruption.
    feeder.files("corrections", (path, valid_content[:-9]))
    assert arrivals.read().isEmpty() and read_faults().count() == 1

    with feeder.stopping_after_change_to(tables.ARRIVAL_CORRECTIONS, "append"):
        feeder.files("corrections", (path, valid_content))
    feeder.catch_up("corrections")
    assert_same_rows(arrivals.read(), [("A", MON, "T", *late(n, 10)) for n in (1, 2)])
    assert (
        read_faults().isEmpty()
        and warehouse.require(tables.ARRIVAL_CORRECTIONS).count() == 2
    )

    feeder.files(
        "corrections", build_archive_file("one", poll(1, late(2, 20), late(3, 20)))
    )
    old, new = (dict(late(n, delay) for n in SCHEDULED_TIMES) for delay in (10, 20))
    expected = [
        (1, old[1], None, "withdrawn"),
        (2, old[2], new[2], "updated"),
        (3, None, new[3], "inserted"),
    ]
    assert_same_rows(get_corrections_since(1), expected)

    feeder.files("corrections", build_archive_file("one"))
    assert arrivals.partitions() == [] and get_corrections_since(0).isEmpty()
    paths_before = set(Path(warehouse.root).rglob("*"))
    feeder.catch_up("corrections")
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_batch_affects_both_delivered_and_removed_agencies(feeder, warehouse):
    def build_polls(*agencies):
        return (poll(1, late(1, 10), agency=agency) for agency in agencies)

    feeder.files(
        "archives",
        build_archive_file("north", *build_polls("A", "B")),
        build_archive_file("south", *build_polls("C")),
    )
    feeder.files("archives", build_archive_file("north", *build_polls("B", "D")))
    assert sorted(SnapshotLog(warehouse, tables.ARRIVALS).agencies_of(1)) == [
        "A",
        "B",
        "D",
    ]
    assert_same_rows(
        warehouse.require(tables.ARRIVALS),
        [(agency, MON, "T", *late(1, 10)) for agency in "BCD"],
    )


def test_batch_writes_affected_trips_without_rewriting_partition(feeder, warehouse):
    def ingest_and_count_written_rows(snapshot_no, num_trips):
        files_before = list_parquet_files(warehouse.root)
        text = snapshot_json(
            *(
                entity(f"T{trip}", *(late(n, snapshot_no) for n in SCHEDULED_TIMES))
                for trip in range(num_trips)
            )
        )
        feeder.files("trips", (snapshot_path("A", MON, snapshot_no), text))
        new_files = (
            Path(warehouse.root, name)
            for name in list_parquet_files(warehouse.root) - files_before
        )
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    assert (
        ingest_and_count_written_rows(1, 500) > 4000
        and ingest_and_count_written_rows(2, 1) < 30
    )
    assert warehouse.require(tables.LIVE_ARRIVALS).count() == 2000


def test_out_of_order_and_redelivered_snapshots_match_batch_result(
    feeder, warehouse, monkeypatch
):
    def generate_snapshot_json():
        trips = (trip for trip in "TUVW" if rng.random() < 0.85)
        text = snapshot_json(
            *(
                entity(
                    trip, late(rng.choice(list(SCHEDULED_TIMES)), rng.randrange(600))
                )
                for trip in trips
            )
        )
        return text if rng.random() < 0.9 else text[:-1]

    monkeypatch.setattr(storage, "MOST_LAYERS", 2)
    rng, texts, live = Random(5), {}, warehouse[tables.LIVE_ARRIVALS]
    agencies = [f"A{i}" for i in range(30)]
    paths = [
        snapshot_path(a, MON, n, f"TripUpdate{feed}")
        for a in agencies
        for feed in range(3)
        for n in range(3)
    ]
    for _ in range(5):
        batch = {path: generate_snapshot_json() for path in rng.sample(paths, 50)}
        feeder.files("trips", *batch.items())
        texts |= batch
        expected = {
            a: by_hand.replay_day(
                texts[path] for path in sorted(texts) if f"/{a}/" in path
            )
            for a in agencies
        }
        assert_same_rows(
            live.read(),
            [
                (a, MON, *visit, ts)
                for a in expected
                for visit, ts in expected[a].items()
            ],
        )
        assert len(live.usage(MON)) <= 2


def test_visit_is_counted_exactly_once_across_batches_and_failures(feeder, warehouse):
    with feeder.stopping_after_change_to(
        tables.PUNCTUALITY_WINDOWS, "replace_partitions"
    ):
        feeder.arrivals("punctuality", 3, 3)
    feeder.arrivals("punctuality", 3, 4)
    window_starts = ["23:00", "23:15", "23:30", "23:45", "24:00", "24:15"]
    expected = [
        (at(MON, start), n, n, 600.0)
        for start, n in zip(window_starts, [1, 1, 2, 2, 1, 1])
    ]
    windows = warehouse[tables.PUNCTUALITY_WINDOWS].read()
    assert_same_rows(
        windows.select("window_start", "visits", "late", "mean_delay"), expected
    )


def test_out_of_order_visit_merges_two_episodes_across_midnight(feeder, warehouse):
    def build_episode(first, last):
        return "A", "R", late(first, 600)[1], late(last, 600)[1], last - first + 1, 600

    feeder.arrivals("disruptions", 1, 2, 4)
    assert_same_rows(
        warehouse[tables.DISRUPTIONS].read(), [build_episode(1, 2), build_episode(4, 4)]
    )
    feeder.arrivals("disruptions", 3, 2)
    assert_same_rows(warehouse[tables.DISRUPTIONS].read(), [build_episode(1, 4)])


def test_late_event_does_not_rewrite_later_partitions(feeder, warehouse):
    folder = tables.DISRUPTIONS.home_in(warehouse.root)
    feeder.arrivals("disruptions", 1, day=TUE)
    files_before = list_parquet_files(folder)
    feeder.arrivals("disruptions", 1)
    assert (
        files_before < list_parquet_files(folder)
        and warehouse.require(tables.DISRUPTIONS).count() == 2
    )


def land_snapshots(folder, *polls):
    """Write one batch of snapshots containing trip T, one per ``(agency, day, snapshot_no)`` tuple."""
    text = snapshot_json(entity("T", late(1, 0)))
    rows = [
        (snapshot_path(agency, day, snapshot_no), None, None, text, snapshot_no)
        for agency, day, snapshot_no in polls
    ]
    builders.write_table(
        folder, tables.NUMBERED_POLLS, rows, f"delivery{time.time_ns()}"
    )


def test_keyed_state_tracks_gaps_and_keeps_lagging_and_future_dated_rows(
    feeder, warehouse, tmp_path
):
    initial = [("A", MON, 1), ("A", MON, 2), ("A", date(2099, 1, 1), 1)]
    lagging = [("B", date(2024, 3, 1), 1), ("B", date(2024, 3, 1), 2)]
    for polls in (initial, [("A", MON, 4), lagging[0]], lagging[1:]):
        land_snapshots(tmp_path / "inbox", *polls)
        feeder.catch_up("predictions")
    accepted = warehouse.require(tables.ACCEPTED_PREDICTIONS).select(
        "agency", "archive_date", "snapshot_no"
    )
    assert_same_rows(accepted, initial + lagging)


def test_keyed_state_evicts_inactive_runs(spark, tmp_path):
    def ingest_and_count_state_rows(*polls):
        land_snapshots(tmp_path / "inbox", *polls)
        snapshots = read_snapshots(
            read_parquet_stream(
                spark, f"{tmp_path}/inbox", tables.NUMBERED_POLLS.schema
            )
        )
        writer = stream_accepted_predictions(
            snapshots, forget_after=1
        ).writeStream.trigger(availableNow=True)
        query = writer.start(format="noop", checkpointLocation=f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert ingest_and_count_state_rows(("A", MON, 1), ("B", MON, 1)) == 2
    time.sleep(1)
    assert ingest_and_count_state_rows(("B", MON, 2)) == 1
