"""Tests for exported GTFS files as read by an external consumer."""

import csv
from datetime import date

from tests.support.builders import at, create_df
from tests.support.compare import assert_same_rows
from timepoint.functions.clock import format_clock_time

MON, TUE = date(2024, 4, 1), date(2024, 4, 2)
AGENCY = 'Tram/"Bus", 交通'
NAME = ' Park, "East" \\'


def read_feed_files(feed_dir):
    rows_by_file = {}
    for part_path in feed_dir.glob("file=*/part-*.txt"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows_by_file[part_path.parent.name.removeprefix("file=")] = list(
                csv.reader(csv_file)
            )
    return rows_by_file


def test_format_clock_time_does_not_truncate_hours(spark):
    seconds_df = create_df(
        spark, "seconds long", [(0,), (3_599,), (215_999,), (216_000,), (360_061,)]
    )
    expected = ["00:00:00", "00:59:59", "59:59:59", "60:00:00", "100:01:01"]
    assert_same_rows(
        seconds_df.select(format_clock_time("seconds")), [(text,) for text in expected]
    )
