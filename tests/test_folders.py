"""Tests for reading raw files from a directory tree."""

import gzip
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.support.builders import (
    archive,
    archive_path,
    create_df,
    snapshot_path,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tracing import trace_calls
from timepoint import tables
from timepoint.sources import file_store
from timepoint.sources.archives import (
    audit_archives,
    filter_daily_archives,
    unpack_archives,
)
from timepoint.sources.folders import read_timetable_folder
from timepoint.sources.raw_files import RawFileReader
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.timetable_files import (
    STOP_FILES,
    STOP_TIME_FILES,
    read_records,
    rejected_files,
)

DAY = date(2024, 4, 1)
AGENCY = "Tram & Bus+ 100% 交通"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "raw files+"


@pytest.mark.parametrize("site, named", [("", "./"), ("north/", "north/")])
def test_reads_timetables_from_single_and_multi_site_layouts(spark, root, site, named):
    files = {
        f"{AGENCY}/2024-04-01/stops.txt": '\ufeffstop_name,stop_id\r\n"Park, ""East""",007\r\n\r\n',
        "other/2024-04-01/stops.txt": "stop_id,stop_lat\n7,35.5",
        "other/latest/stops.txt": "stop_id\n8",
        "other/2024-04-02/stops.txt": "",
        "other/2024-04-02/stop_times.txt": "trip_id,arrival_time, stop_id,stop_sequence\nT,8:00:00,7,1",
    }
    write_files(root, [(f"{site}gtfs/{path}", text) for path, text in files.items()])
    timetables_df = RawFileReader(spark, root).timetables()

    columns = ["agency", "start_date", "stop_id", "stop_name", "stop_lat"]
    expected_stops = [
        (AGENCY, DAY, "007", 'Park, "East"', None),
        ("other", DAY, "7", None, 35.5),
    ]
    assert_same_rows(
        read_records(timetables_df, STOP_FILES).select(*columns), expected_stops
    )
    assert_same_rows(
        read_records(timetables_df, STOP_FILES, [AGENCY]).select(*columns),
        expected_stops[:1],
    )
    rejection_reasons = {
        "latest/stops.txt": "folder is not a date",
        "2024-04-02/stops.txt": "file is empty",
        "2024-04-02/stop_times.txt": "header lacks departure_time, stop_id",
    }
    assert_same_rows(
        rejected_files(timetables_df, [STOP_FILES, STOP_TIME_FILES]),
        [
            (f"{named}gtfs/other/{path}", reason)
            for path, reason in rejection_reasons.items()
        ],
    )


def test_splits_of_any_size_read_each_line_exactly_once(root):
    header = "\ufeffa,b\r\n".encode()
    lines = "1,停留所\r\n\n\n2,a long line\n3\r".encode()
    write_files(root, [("file", header + lines)])
    store = file_store.FileStore(root.as_uri())
    for size in range(1, 50):
        splits = [
            store.lines("file", start, start + size)
            for start in range(0, len(header + lines), size)
        ]
        assert all(split.startswith(header) for split in splits)
        assert b"".join(split.removeprefix(header) for split in splits) == lines


def test_large_timetable_file_is_split_across_tasks(spark, root):
    text = "\ufeffstop_name,stop_id\r\n" + "".join(
        f'"駅, {n % 7}",{n // 2}\r\n' for n in range(3000)
    )
    files = [(f"site/gtfs/A/{folder}/stops.txt", text) for folder in (DAY, "latest")]
    write_files(root, files)
    split_df = read_timetable_folder(spark, root, split_bytes=1000)
    unsplit_df = create_df(spark, tables.TIMETABLE_FILES, files)

    split_stats_df = split_df.groupBy("file_path").agg(
        count_distinct("_metadata.file_name"), F.max(F.length("file_text"))
    )
    assert all(
        num_tasks > 1 and max_length < 1100
        for _, num_tasks, max_length in collect_rows(split_stats_df)
    )
    assert_same_rows(
        read_records(split_df, STOP_FILES),
        collect_rows(read_records(unsplit_df, STOP_FILES)),
    )
    assert_same_rows(
        rejected_files(split_df, [STOP_FILES]), [(files[1][0], "folder is not a date")]
    )


def test_archive_larger_than_buffer_is_read_once_and_bad_checksum_discards_members(
    spark, root, monkeypatch
):
    valid_archive = archive(
        (snapshot_path("A", DAY, number % 5), f'{{"n": {number}}}')
        for number in range(7)
    )
    # Deliberately corrupt the second archive's checksum.
    files = [
        (archive_path(DAY, "a"), valid_archive),
        (archive_path(DAY, "b"), valid_archive[:-8] + bytes(8)),
    ]
    write_files(root, files)
    get_opened_paths = trace_calls(
        monkeypatch, file_store.FileStore, "open", root.parent / "opened"
    )

    result_df = unpack_archives(
        RawFileReader(spark, root).archives(), buffer_bytes=10
    ).select("archive_path", "member_text")
    assert_same_rows(
        result_df,
        [
            (files[1][0], None),
            *((files[0][0], f'{{"n": {number}}}') for number in range(2, 7)),
        ],
    )
    assert result_df.count() == 6 and get_opened_paths() == [path for path, _ in files]


def test_empty_snapshots_are_flagged_as_unreadable(spark, root):
    files = {1: "{}", 2: "", 3: b'{"id": "\xff"}', ".hidden": "{}"}
    write_files(
        root, [(snapshot_path(AGENCY, DAY, name), text) for name, text in files.items()]
    )
    result_df = read_snapshots(RawFileReader(spark, root).snapshots()).select(
        "file_path", "readable"
    )
    assert_same_rows(
        result_df, [(snapshot_path(AGENCY, DAY, n), n != 2) for n in (1, 2, 3)]
    )


def test_empty_archives_are_flagged_as_damaged(spark, root):
    valid_archive = archive([(snapshot_path(AGENCY, DAY, 1), "{}")])
    write_files(
        root, [(archive_path(DAY, "a"), valid_archive), (archive_path(DAY, "b"), b"")]
    )
    result_df = unpack_archives(RawFileReader(spark, root).archives()).select(
        "archive_path", "agency", "damaged"
    )
    assert_same_rows(
        result_df,
        [(archive_path(DAY, "a"), AGENCY, False), (archive_path(DAY, "b"), None, True)],
    )


def test_archives_excluded_by_date_filter_are_not_opened(spark, root):
    excluded_day = date(2024, 3, 1)
    write_files(root, [(archive_path(day), b"bytes") for day in (DAY, excluded_day)])
    archives_df = RawFileReader(spark, root).archives()
    (root / archive_path(excluded_day)).unlink()
    filtered_df = filter_daily_archives(archives_df).filter(
        ~col("archive_date").isin([excluded_day])
    )
    assert_same_rows(
        unpack_archives(filtered_df).select("archive_path", "damaged"),
        [(archive_path(DAY), True)],
    )


@pytest.mark.parametrize("task_names", [file_store.TASK_NAMES, 6])
def test_directory_source_matches_table_source(spark, root, monkeypatch, task_names):
    monkeypatch.setattr(file_store, "TASK_NAMES", task_names)
    sites = ["s2", "north/s1", "_far/.away/data/zip/s3"]
    timetables = [
        (f"{site}/gtfs/_{n}/{DAY}/stops.txt", "stop_id\nS" * n)
        for n, site in enumerate(sites)
    ]
    payloads = {"0": "{}", "_1": ""}
    snapshots = [
        (snapshot_path(agency, DAY, name), payloads[name])
        for agency in ("A", "_B")
        for name in payloads
    ]
    archives = [
        (archive_path(DAY, site), archive(snapshots)[: 999 * n])
        for n, site in enumerate(sites)
    ]
    write_files(root, [*timetables, *snapshots, *archives])

    reader = RawFileReader(spark, root)
    archives_df = create_df(
        spark, tables.FEED_ARCHIVES, [(p, None, b) for p, b in archives]
    )
    assert_same_rows(reader.timetables(), timetables)
    assert_same_rows(reader.snapshots().select("file_path", "file_text"), snapshots)
    assert_same_rows(
        unpack_archives(reader.archives(), buffer_bytes=1),
        collect_rows(unpack_archives(archives_df)),
    )


def test_damaged_archives_are_classified_and_yield_no_members(spark, root):
    same_day_path = snapshot_path("A", DAY, 1)
    other_day_path = snapshot_path("A", date(2024, 4, 2), 1)
    members = [
        (same_day_path, "{}"),
        (same_day_path, "{ }"),
        (snapshot_path("B", DAY, 1), ""),
        *[(other_day_path, "{}")] * 2,
    ]
    valid_archive = archive([*members, ("log", "x"), ("data", None)])
    tar = gzip.decompress(valid_archive)
    # Archives deliberately corrupted for the test. The second member's header starts at byte 1024.
    corrupt_tars = [
        b"",
        b"no tar",
        tar[:513],
        tar[:1100],
        tar[:1024] + b"?" + tar[1025:],
        tar[:1024] + bytes(512) + tar[1536:],
    ]
    corruption_cases = [
        ("empty", b""),
        ("not_gzip", b"\x1f"),
        ("not_gzip", tar),
        *(
            ("truncated", valid_archive[:length])
            for length in (2, len(valid_archive) // 2, -1)
        ),
        ("truncated", gzip.compress(b"no tar" * 999)[:-9]),
        ("corrupt_gzip", valid_archive[:-8] + bytes(8)),
        ("corrupt_gzip", valid_archive[:10] + b"\xff" + valid_archive[11:]),
        *(("broken_tar", gzip.compress(content)) for content in corrupt_tars),
    ]
    files = [
        (archive_path(DAY, f"site{n}"), status, content)
        for n, (status, content) in enumerate(corruption_cases)
    ]
    write_files(
        root,
        [
            (archive_path(DAY), valid_archive),
            *((path, content) for path, _, content in files),
        ],
    )

    archives_df = RawFileReader(spark, root).archives()
    expected = [
        (path, DAY, len(content), status, *[None] * 5)
        for path, status, content in files
    ]
    assert_same_rows(
        audit_archives(archives_df),
        [
            (archive_path(DAY), DAY, len(valid_archive), "sound", 6, 10, 2, 2, 1),
            *expected,
        ],
    )
    unpacked_df = unpack_archives(archives_df).select("archive_path", "damaged")
    assert_same_rows(
        unpacked_df,
        [(archive_path(DAY), False)] * 2 + [(path, True) for path, *_ in files],
    )


def test_audits_archive_exceeding_binary_value_size_limit(spark, root):
    write_files(root, [(archive_path(DAY), b"")])
    os.truncate(root / archive_path(DAY), 3 * 2**30)
    result_df = audit_archives(RawFileReader(spark, root).archives()).select(
        "packed_bytes", "status"
    )
    assert_same_rows(result_df, [(3 * 2**30, "not_gzip")])
