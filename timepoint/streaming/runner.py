"""Entry point for all streaming jobs, each of which watches a directory for new files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.operators.visits import planned_visits, with_routes
from timepoint.sources import folders
from timepoint.sources.file_store import PathFilter
from timepoint.sources.folder_watch import FolderWatcher
from timepoint.sources.scratch import materialize
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming import monitoring, tracking, trip_state
from timepoint.streaming.batches import get_stream_folder

# There are few archives, so all their directories are listed at startup and after this many polls.
ARCHIVE_FULL_SCAN_POLLS = 12


def run_named_stream(
    name: str,
    input_root: str,
    warehouse: Warehouse,
    zone: str = DEFAULT_ZONE,
    every: str | None = None,
) -> None:
    """Resume the named stream and process all available data, or poll at interval ``every`` until stopped.

    The stream uses the timetable as stored at startup.
    """
    if name not in STREAMS:
        raise ValueError(
            f"unknown stream {name!r}; the streams are {', '.join(STREAMS)}"
        )
    poll_seconds = every and math.ceil(
        warehouse.spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds()
    )
    launcher = StreamLauncher(warehouse, input_root, zone, every)
    query = STREAMS[name](launcher)
    try:
        while query.awaitTermination(poll_seconds) is False:
            launcher.look_for_files()
    finally:
        query.stop()


class StreamLauncher:
    """Starts streaming queries for a given input directory and warehouse."""

    def __init__(self, warehouse: Warehouse, root: str, zone: str, every: str | None):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._root = root
        self._zone = zone
        self._every = every
        self._watches: list[FolderWatcher] = []

    def look_for_files(self) -> None:
        for watcher in self._watches:
            watcher.poll()

    def archives(self) -> StreamingQuery:
        """Update the arrivals table from new or redelivered daily archives."""
        return tracking.ingest_archives(
            self._archives(), self._warehouse, self._zone, self._every
        )

    def corrections(self) -> StreamingQuery:
        """Run the archives stream and log each arrival it inserts, updates or deletes."""
        archives = self._archives()
        return tracking.ingest_archives(
            archives, self._warehouse, self._zone, self._every, publish_corrections=True
        )

    def trips(self) -> StreamingQuery:
        """Maintain each trip's latest arrival times from incoming snapshots."""
        files = self._snapshots(tables.LIVE_ARRIVALS)
        return tracking.track_trips(files, self._warehouse, self._zone, self._every)

    def predictions(self) -> StreamingQuery:
        """Log each accepted prediction from Parquet files of numbered polls that arrive in order."""
        polls = folders.read_parquet_stream(
            self._spark, self._root, tables.NUMBERED_POLLS.schema
        )
        return trip_state.log_predictions(
            read_snapshots(polls), self._warehouse, self._zone, self._every
        )

    def delays(self) -> StreamingQuery:
        """Maintain the live delay table from incoming snapshots."""
        return self._against_timetable(tracking.track_delays, tables.LIVE_DELAYS)

    def alerts(self) -> StreamingQuery:
        """Maintain one alert per run that incoming snapshots predict to be late."""
        return self._against_timetable(tracking.raise_late_alerts, tables.LATE_ALERTS)

    def feed_health(self) -> StreamingQuery:
        """Count files and data quality issues per agency and hour, ignoring redelivered snapshots."""
        first_versions = self._watch(
            folders.SNAPSHOT_FILTER, tables.FEED_HEALTH
        ).filter("NOT resent")
        files = folders.listing_to_snapshots(first_versions, self._zone)
        return monitoring.monitor_feeds(files, self._warehouse, every=self._every)

    def punctuality(self) -> StreamingQuery:
        """Aggregate punctuality over one-hour sliding windows from a Parquet stream of arrivals."""
        planned_df = materialize(
            planned_visits(self._warehouse.require(tables.STOP_TIMES))
        )
        return monitoring.monitor_punctuality(
            self._arrivals(), planned_df, self._warehouse, every=self._every
        )

    def disruptions(self) -> StreamingQuery:
        """Maintain each route's disruption episodes from a Parquet stream of arrivals."""
        planned_df = planned_visits(self._warehouse.require(tables.STOP_TIMES))
        planned_df = materialize(
            with_routes(planned_df, self._warehouse.require(tables.TRIPS))
        )
        return monitoring.monitor_disruptions(
            self._arrivals(), planned_df, self._warehouse, every=self._every
        )

    def _against_timetable(
        self, start_query: Callable[..., StreamingQuery], table: tables.Table
    ) -> StreamingQuery:
        stop_times = self._warehouse.require(tables.STOP_TIMES)
        return start_query(
            self._snapshots(table), stop_times, self._warehouse, self._zone, self._every
        )

    def _snapshots(self, table: tables.Table) -> DataFrame:
        return folders.listing_to_snapshots(
            self._watch(folders.SNAPSHOT_FILTER, table), self._zone
        )

    def _archives(self) -> DataFrame:
        return folders.listing_to_archives(
            self._watch(
                folders.ARCHIVE_FILTER, tables.ARRIVALS, ARCHIVE_FULL_SCAN_POLLS
            ),
            self._zone,
        )

    def _watch(
        self,
        path_filter: PathFilter,
        table: tables.Table,
        full_scan_polls: int | None = None,
    ) -> DataFrame:
        watcher = FolderWatcher(
            self._spark,
            self._root,
            path_filter,
            get_stream_folder(self._warehouse, table),
            full_scan_polls,
        )
        self._watches.append(watcher)
        watcher.poll()
        return watcher.stream()

    def _arrivals(self) -> DataFrame:
        return folders.read_parquet_stream(
            self._spark, self._root, tables.ARRIVALS.schema
        )


STREAMS: dict[str, Callable[[StreamLauncher], StreamingQuery]] = {
    "archives": StreamLauncher.archives,
    "corrections": StreamLauncher.corrections,
    "trips": StreamLauncher.trips,
    "predictions": StreamLauncher.predictions,
    "delays": StreamLauncher.delays,
    "alerts": StreamLauncher.alerts,
    "feed_health": StreamLauncher.feed_health,
    "punctuality": StreamLauncher.punctuality,
    "disruptions": StreamLauncher.disruptions,
}
