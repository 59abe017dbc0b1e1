"""Tests that archive Arrow batches stay small, so Python worker memory doesn't grow with partition size."""

from datetime import date
from random import Random

import pytest

from tests.support.builders import archive, archive_path, create_df, snapshot_path
from timepoint import tables
from timepoint.sources import archives
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.snapshots import read_archived_snapshots


def test_output_batch_size_is_bounded(spark, monkeypatch):
    def checked_in_batches(*args):
        for batch in original_in_batches(*args):
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch has {batch.nbytes} bytes")
            yield batch

    day = date(2024, 4, 1)
    original_in_batches = archives.in_batches
    monkeypatch.setattr(archives, "in_batches", checked_in_batches)
    archive_bytes = archive(
        (snapshot_path("A", day, n), " " * 500_000) for n in range(20)
    )
    files_df = create_df(
        spark, tables.FEED_ARCHIVES, [(archive_path(day), None, archive_bytes)]
    )
    assert archives.unpack_archives(files_df).count() == 20


@pytest.mark.parametrize(
    "read",
    [
        archives.unpack_archives,
        archives.audit_archives,
        lambda files_df: read_archived_snapshots(
            files_df, ScratchDir(files_df.sparkSession)
        ),
    ],
)
def test_input_batch_size_is_bounded(spark, monkeypatch, read):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch has {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, func, *args, **kwargs):
        checked_func = (
            (lambda batches: func(check_batch_sizes(batches)))
            if df.sparkSession is session
            else func
        )
        return original_map_in_arrow(df, checked_func, *args, **kwargs)

    day = date(2024, 4, 1)
    session = spark.newSession()
    archive_bytes = archive(
        [(snapshot_path("A", day, 0), "{}"), ("filler", Random(1).randbytes(500_000))]
    )
    files_df = create_df(
        session,
        tables.FEED_ARCHIVES,
        [(archive_path(day, f"site{n}"), None, archive_bytes) for n in range(20)],
    )
    original_map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    assert read(files_df.coalesce(1)).count() == 20
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
