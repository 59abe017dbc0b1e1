"""Read a collector's folder tree as DataFrames of raw files, one row per file.

The schemas match the corresponding tables in :mod:`timepoint.tables`, so every job accepts either
source. Archives are the exception: they can be of any size, so their rows carry a storage location
instead of the file content. Paths are relative to the root, and sites can be nested at any depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace, struct
from pyspark.sql.types import StructType

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE, epoch_to_local_time
from timepoint.sources.file_store import (
    SPLIT_BYTES,
    PathFilter,
    repartition_listing,
    list_files,
    with_content,
    with_content_splits,
)
from timepoint.sources.scratch import ScratchDir, materialize

# The streaming file source's maxFileAge defaults to one week, which would skip backfilled files.
_MAX_FILE_AGE = "36500d"

# Daily feed folders contain only snapshots and account for most files in a tree, so other listings prune them.
_FEED_DAY_PATTERN = r"(^|/)data/[^/]+/[^/]+/[0-9]{4}年[0-9]{2}月[0-9]{2}日$"

TIMETABLE_FILTER = PathFilter(
    r"(^|/)gtfs/[^/]+/[^/]+/(stop_times|stops|trips)\.txt$", _FEED_DAY_PATTERN
)
ARCHIVE_FILTER = PathFilter(r"(^|/)zip/[^/]+\.tar\.gz$", _FEED_DAY_PATTERN)
SNAPSHOT_FILTER = PathFilter(
    r"^data/[^/]+/TripUpdate[^/]*/[^/]+/[^/]+\.json$",
    r"^(?!data(/[^/]+(/TripUpdate.*)?)?$)",
)


def read_timetable_folder(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the timetable files under ``root``, materializing the result so they are read only once.

    Files larger than ``split_bytes`` are split into multiple rows, each with the file's path and header line.
    """
    with ScratchDir(spark) as scratch:
        splits_df = with_content_splits(
            list_files(spark, root, TIMETABLE_FILTER, scratch), split_bytes
        )
        return materialize(
            tables.TIMETABLE_FILES.conform(_to_text_files(splits_df, DEFAULT_ZONE))
        )


def read_archive_folder(
    spark: SparkSession, root: str, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """List the daily archives under ``root``. Archives filtered out downstream are never opened."""
    return listing_to_archives(
        list_files(spark, root, ARCHIVE_FILTER, ScratchDir(spark)), time_zone
    )


def read_snapshot_folder(
    spark: SparkSession, root: str, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Read the unarchived snapshots of the site at ``root``."""
    return listing_to_snapshots(
        list_files(spark, root, SNAPSHOT_FILTER, ScratchDir(spark)), time_zone
    )


def listing_to_archives(
    listing_df: DataFrame, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Convert a listing to archive rows, each with its ``size`` and storage location (``place``)."""
    return repartition_listing(listing_df).select(
        _site_path().alias("file_path"),
        epoch_to_local_time("modified", time_zone).alias("received_at"),
        "size",
        struct("root", "file_path").alias("place"),
    )


def listing_to_snapshots(
    listing_df: DataFrame, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Read the listed snapshots as text, using each file's mtime for ``polled_at`` and ``received_at``."""
    return tables.FEED_SNAPSHOTS.conform(
        _to_text_files(with_content(listing_df), time_zone)
    )


def read_parquet_stream(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive at any depth under ``root``."""
    return spark.readStream.load(
        root, "parquet", schema, recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )


def _site_path() -> Column:
    """Return ``file_path``, prefixed with the site name ``.`` when the root is itself a site."""
    return regexp_replace("file_path", r"\A(gtfs/[^/]+/[^/]+|zip)/[^/]+\z", "./$0")


def _to_text_files(files_df: DataFrame, time_zone: str) -> DataFrame:
    modified_at = epoch_to_local_time("modified", time_zone)
    return files_df.select(
        _site_path().alias("file_path"),
        modified_at.alias("polled_at"),
        modified_at.alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )
