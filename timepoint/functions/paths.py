"""Expressions that extract metadata from file paths in a collector's directory layout.

::

    <site>/gtfs/<agency>/<YYYY-MM-DD>/<name>.txt             a timetable edition
    <site>/zip/<YYYY年MM月DD日>.tar.gz                        a daily snapshot archive
    data/<agency>/TripUpdate*/<YYYY年MM月DD日>/<name>.json    a snapshot, standalone or archived
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    lit,
    month,
    regexp_extract,
    split_part,
    translate,
    when,
    year,
)

from timepoint.functions import ColumnOrName, column
from timepoint.functions.text import is_full_match

# Captures the agency and the date label. Valid as both a Java and a Python regex.
SNAPSHOT_PATH_PATTERN = r"data/([^/]+)/TripUpdate[^/]*/([^/]+)/[^/.][^/]*\.json"

_ARCHIVE_PATH_PATTERN = r"/zip/([^/]+)\.tar\.gz\z"
_TIMETABLE_PATH_PATTERN = r"/gtfs/[^/]+/[^/]+/[^/]+\z"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_LABEL_PATTERN = r"(?!0000)[0-9]{4}年[0-9]{2}月[0-9]{2}日"


def segment(path: ColumnOrName, index: int) -> Column:
    """Return the path segment at ``index``, where 1 is the first and -1 is the last."""
    return split_part(path, lit("/"), lit(index))


def iso_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` directory name as a date, or return null if it is invalid."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_label(label: Column) -> Column:
    """Parse a ``YYYY年MM月DD日`` label as a date, or return null if it is invalid."""
    return when(
        is_full_match(label, _DATE_LABEL_PATTERN),
        translate(label, "年月日", "--").try_cast("date"),
    )


def day_label(day: ColumnOrName) -> Column:
    """Format a date as a label. Inverse of :func:`parse_date_label`."""
    return format_string("%04d年%02d月%02d日", year(day), month(day), dayofmonth(day))


def archive_day(path: ColumnOrName) -> Column:
    """Extract the date from a daily archive path, or return null for any other path."""
    return parse_date_label(regexp_extract(path, _ARCHIVE_PATH_PATTERN, 1))


def snapshot_day(path: ColumnOrName) -> Column:
    """Extract the date from a trip-update snapshot path, or return null for any other path."""
    return when(
        is_full_match(path, SNAPSHOT_PATH_PATTERN), parse_date_label(segment(path, 4))
    )


def is_timetable_file(path: ColumnOrName, file_name: str) -> Column:
    """Check whether the path points to ``file_name`` in a timetable edition directory."""
    return column(path).endswith(f"/{file_name}") & column(path).rlike(
        _TIMETABLE_PATH_PATTERN
    )
