"""Tests for parsing archives directly into a stream's snapshot log."""

from datetime import date
from functools import partial

from tests.support.builders import archive, archive_path, at, create_df, snapshot_path
from tests.support.compare import assert_same_rows
from timepoint import tables
from timepoint.sources import snapshots
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming.snapshot_log import DAILY_ARCHIVES, SnapshotLog

MON, TUE = date(2024, 4, 1), date(2024, 4, 2)


def read_logged_snapshots(warehouse, archives):
    rows = [
        (archive_path(day), at(day, 0), content) for day, content in archives.items()
    ]
    log = SnapshotLog(warehouse, tables.ARRIVALS)
    log.add(create_df(warehouse.spark, tables.FEED_ARCHIVES, rows), DAILY_ARCHIVES, 0)
    return log.landed(0).select("archive_date", "file_path", "readable")


def test_valid_archives_are_logged_without_scratch_copy(spark, tmp_path, monkeypatch):
    def guarded_hold(scratch, rows, original_hold=ScratchDir.hold):
        assert rows.sparkSession is not session
        return original_hold(scratch, rows)

    session = spark.newSession()
    path = snapshot_path("A", MON, 0)
    monkeypatch.setattr(ScratchDir, "hold", guarded_hold)
    logged = read_logged_snapshots(
        Warehouse(session, str(tmp_path)),
        {MON: archive([(path, "{}")]), TUE: archive([])},
    )
    assert_same_rows(logged, [(MON, path, True)])


def test_invalidated_archive_members_are_removed_from_log(warehouse, monkeypatch):
    monkeypatch.setattr(
        snapshots, "stage_members", partial(snapshots.stage_members, buffer_bytes=1)
    )
    path = snapshot_path("A", MON, 0)
    # Synthetic bad input: a malformed member superseded by a later one, and a truncated archive.
    archives = {
        MON: archive([(path, "{{"), (path, "{}")]),
        TUE: archive([(snapshot_path("A", TUE, 0), "{}")])[:-4],
    }
    assert_same_rows(
        read_logged_snapshots(warehouse, archives),
        [(MON, path, True), (TUE, None, False)],
    )
