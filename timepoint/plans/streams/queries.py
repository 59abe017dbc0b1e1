"""Queries that replay a stored table through a streaming job and return its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_timestamp

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.operators.editions import filter_date_range
from timepoint.plans.study import AS_OF, AnalysisContext
from timepoint.sources.scratch import materialize
from timepoint.streaming import monitoring, tracking
from timepoint.streaming.replay import replay


def stream_archive_ingest(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Update the arrivals table incrementally as daily archives are received."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    replay(
        ctx.feed_archives,
        unix_timestamp("received_at"),
        lambda stream: tracking.ingest_archives(stream, warehouse, zone),
    )
    return warehouse[tables.ARRIVALS].read()


def stream_trip_tracking(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Track each trip's latest accepted arrival times from the snapshot stream."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    replay(
        ctx.feed_snapshots,
        unix_timestamp("received_at"),
        lambda stream: tracking.track_trips(stream, warehouse, zone),
    )
    return warehouse[tables.LIVE_ARRIVALS].read()


def stream_stop_delays(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build the live delay table by comparing incoming snapshots with the stored timetable."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    replay(
        ctx.feed_snapshots,
        unix_timestamp("received_at"),
        lambda stream: tracking.track_delays(stream, ctx.stop_times, warehouse, zone),
    )
    return warehouse[tables.LIVE_DELAYS].read()


def stream_late_alerts(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Emit one alert per run when the feed first predicts a delay of over five minutes."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    replay(
        ctx.feed_snapshots,
        unix_timestamp("received_at"),
        lambda stream: tracking.raise_late_alerts(
            stream, ctx.stop_times, warehouse, zone
        ),
    )
    return warehouse[tables.LATE_ALERTS].read()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, corrupt files, late deliveries and missing trip IDs per agency and hour."""
    ctx = AnalysisContext(spark, folder)
    warehouse = ctx.warehouse()
    replay(
        ctx.feed_snapshots,
        unix_timestamp("received_at"),
        lambda stream: monitoring.monitor_feeds(stream, warehouse),
    )
    return warehouse[tables.FEED_HEALTH].read()


def stream_punctuality_windows(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute punctuality in one-hour sliding windows, allowing for duplicate and late arrival events."""
    ctx = AnalysisContext(spark, folder, as_of)
    warehouse = ctx.warehouse()
    planned = materialize(ctx.planned_visits())
    replay(
        filter_date_range(ctx.arrivals, end=as_of),
        unix_timestamp("actual_arrival_time"),
        lambda stream: monitoring.monitor_punctuality(stream, planned, warehouse),
    )
    return warehouse[tables.PUNCTUALITY_WINDOWS].read().drop("total_delay")


def stream_disruption_sessions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect disruption sessions per route from a stream of arrivals."""
    ctx = AnalysisContext(spark, folder, as_of)
    warehouse = ctx.warehouse()
    planned = materialize(ctx.planned_visits(routes=True))
    replay(
        filter_date_range(ctx.arrivals, end=as_of),
        unix_timestamp("actual_arrival_time"),
        lambda stream: monitoring.monitor_disruptions(stream, planned, warehouse),
    )
    return warehouse[tables.DISRUPTIONS].read()
