"""Tests for directory listing, file discovery and manifest writes when polling a directory tree."""

import os
from datetime import date

import pytest

from tests.support.builders import snapshot_path, write_files
from tests.support.compare import assert_same_rows
from tests.support.failures import Stopped
from tests.support.tracing import trace_calls
from timepoint.sources.file_store import FileStore
from timepoint.sources.folder_watch import MANIFEST_SCHEMA, FolderWatcher
from timepoint.sources.folders import SNAPSHOT_FILTER

DAYS = [date(2024, 4, day) for day in range(1, 6)]
INITIAL_FILES = [
    (snapshot_path(agency, day, 1), False) for agency in "AB" for day in DAYS
]


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory tree with modification times far in the past."""
    root = tmp_path / "inbox"
    write_files(root, [(path, "{}") for path, _ in INITIAL_FILES])
    for path in [root, *root.rglob("*")]:
        os.utime(path, (10**9, 10**9))
    return root


def watch(spark, inbox, **options):
    return FolderWatcher(
        spark, str(inbox), SNAPSHOT_FILTER, str(inbox.parent / "state"), **options
    )


def manifest(spark, inbox):
    df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        str(inbox.parent / "state/manifest"), recursiveFileLookup=True
    )
    return df.select("file_path", "resent")


def test_poll_lists_only_changed_directories_and_detects_backfills(
    spark, inbox, monkeypatch
):
    get_listed_dirs = trace_calls(
        monkeypatch, FileStore, "entries", inbox.parent / "listed"
    )
    watch(spark, inbox).poll()
    assert len(get_listed_dirs()) == 16
    existing_paths = set(inbox.parent.rglob("*"))
    watch(spark, inbox).poll()
    assert get_listed_dirs() == [] and set(inbox.parent.rglob("*")) == existing_paths

    backfills = [
        snapshot_path("A", DAYS[0], 0),
        snapshot_path("B", date(2001, 1, 1), 0),
    ]
    write_files(inbox, [(path, "{}") for path in backfills])
    os.utime(inbox / backfills[0], (1, 1))
    watch(spark, inbox).poll()
    assert get_listed_dirs() == sorted(
        [*map(os.path.dirname, backfills), "data/B/TripUpdate"]
    )
    assert_same_rows(
        manifest(spark, inbox), [*INITIAL_FILES, *((path, False) for path in backfills)]
    )


def test_rename_is_detected_on_next_poll_and_overwrite_on_full_scan(spark, inbox):
    (renamed, _), (overwritten, _), (deleted, _) = INITIAL_FILES[:3]
    watcher = watch(spark, inbox, sweep_every=2)
    watcher.poll()
    write_files(inbox, [(f"{renamed}.tmp", "[]"), (overwritten, "[]")])
    (inbox / f"{renamed}.tmp").rename(inbox / renamed)
    (inbox / deleted).unlink()
    (inbox / deleted).parent.rmdir()

    watcher.poll()
    assert_same_rows(manifest(spark, inbox), [*INITIAL_FILES, (renamed, True)])
    watcher.poll()
    assert_same_rows(
        manifest(spark, inbox), [*INITIAL_FILES, (renamed, True), (overwritten, True)]
    )


@pytest.mark.parametrize("offsets_stored", [False, True])
def test_interrupted_poll_does_not_lose_or_duplicate_files(
    spark, inbox, monkeypatch, offsets_stored
):
    watcher = watch(spark, inbox)
    original_merge = watcher._offsets.merge

    def failing_merge(changes, stamp):
        if offsets_stored:
            original_merge(changes, stamp=stamp)
        raise Stopped

    monkeypatch.setattr(watcher._offsets, "merge", failing_merge)
    with pytest.raises(Stopped):
        watcher.poll()
    watch(spark, inbox).poll()
    assert_same_rows(manifest(spark, inbox), INITIAL_FILES)
