"""Queries on the realtime snapshots that are not archived yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.analytics import feeds
from timepoint.functions.clock import DEFAULT_ZONE
from timepoint.jobs.arrivals import quarantine
from timepoint.operators import realtime
from timepoint.plans.study import AnalysisContext

_ENTITY_KEY = ["agency", "archive_date", "snapshot_no", "trip_id"]


def snapshot_index(
    spark: SparkSession, folder: str, reports: str | None = None
) -> DataFrame:
    """Number the snapshot files within each agency and day. Unreadable files are quarantined."""
    ctx = AnalysisContext(spark, folder)
    snapshots = ctx.snapshots()
    quarantine(
        snapshots.filter("NOT readable"),
        ctx.reports(reports),
        tables.SNAPSHOT_QUARANTINE,
    )
    return feeds.index_snapshots(snapshots)


def snapshot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every trip record in every snapshot as accepted, or rejected with a reason."""
    return realtime.classify_entities(
        AnalysisContext(spark, folder).snapshots()
    ).selectExpr(
        "file_path",
        "entity_pos",
        *_ENTITY_KEY,
        "coalesce(array_size(stop_updates), 0) AS updates",
        "verdict",
    )


def prediction_log(
    spark: SparkSession,
    folder: str,
    zone: str = DEFAULT_ZONE,
    reports: str | None = None,
) -> DataFrame:
    """Return all accepted arrival predictions. Invalid stop updates are quarantined."""
    ctx = AnalysisContext(spark, folder)
    snapshots = ctx.snapshots()
    quarantine(snapshots, ctx.reports(reports), tables.SNAPSHOT_QUARANTINE)
    return realtime.accepted_predictions(snapshots, zone).select(
        "file_path",
        "entity_pos",
        "stop_pos",
        *_ENTITY_KEY,
        "stop_sequence",
        "polled_at",
        "predicted_time",
    )


def snapshot_arrivals(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Derive the actual arrivals so far from the latest accepted prediction for each stop."""
    return realtime.actual_arrivals(AnalysisContext(spark, folder).snapshots(), zone)


def rejected_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """List each rejected file, trip record and stop update with its location and reason."""
    rejected = realtime.rejected_records(AnalysisContext(spark, folder).snapshots())
    return rejected.drop("archive_path", "content")


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report corrupt files and rejected trip records per agency and day."""
    return feeds.daily_quality(AnalysisContext(spark, folder).snapshots())


def reused_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find trip IDs that drop out of a feed and reappear on the same day."""
    return feeds.reused_trip_ids(AnalysisContext(spark, folder).snapshots())


def recover_missing_trip_ids(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Infer the most likely trip for each record with a missing trip ID."""
    ctx = AnalysisContext(spark, folder)
    return feeds.suggest_trip_ids(ctx.snapshots(), ctx.stop_times, zone)


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a feed's snapshots were missing, corrupt or stale."""
    return feeds.detect_outages(AnalysisContext(spark, folder).feed_snapshots)


def prediction_accuracy(
    spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Measure prediction error against the final arrival time, by agency and lead time."""
    return feeds.prediction_accuracy(AnalysisContext(spark, folder).snapshots(), zone)
