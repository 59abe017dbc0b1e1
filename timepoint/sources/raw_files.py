"""Read the raw files under an input root, regardless of storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.sources import folders
from timepoint.sources.dataset import Dataset


class RawFileReader:
    """Reads raw files from a Parquet table under the root, falling back to the directory tree if there is none."""

    def __init__(self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE):
        self._spark = spark
        self._root = str(root)
        self._zone = zone
        self._dataset = Dataset(spark, self._root)

    def timetables(self) -> DataFrame:
        if self._dataset.has(tables.TIMETABLE_FILES):
            return self._dataset.timetable_files
        return folders.read_timetable_folder(self._spark, self._root)

    def archives(self) -> DataFrame:
        if self._dataset.has(tables.FEED_ARCHIVES):
            return self._dataset.feed_archives
        return folders.read_archive_folder(self._spark, self._root, self._zone)

    def snapshots(self) -> DataFrame:
        if self._dataset.has(tables.FEED_SNAPSHOTS):
            return self._dataset.feed_snapshots
        return folders.read_snapshot_folder(self._spark, self._root, self._zone)
