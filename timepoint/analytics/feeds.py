"""Realtime feed quality metrics. ``snapshots`` is always a materialized snapshot DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    first,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    sha2,
)

from timepoint.functions.clock import (
    DEFAULT_ZONE,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_to_local_time,
    seconds_between,
    seconds_since_midnight,
)
from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY, RUN_KEY, VISIT_KEY
from timepoint.operators import realtime
from timepoint.operators.editions import join_in_force, list_editions
from timepoint.operators.unions import union_all
from timepoint.sources.snapshots import read_snapshots


def index_snapshots(snapshots: DataFrame) -> DataFrame:
    """List all snapshot files, with ``snapshot_no`` and an ``entities`` count for readable ones."""
    with_counts = snapshots.withColumn("entities", array_size("entities"))
    files = union_all(
        [realtime.number_snapshots(with_counts), with_counts.filter("NOT readable")]
    )
    return files.select(
        "file_path",
        "agency",
        "feed",
        "archive_date",
        "readable",
        "snapshot_no",
        "entities",
    )


def daily_quality(snapshots: DataFrame) -> DataFrame:
    """Count total, unreadable and empty files, and entities by verdict, per agency and day."""
    file_counts = snapshots.groupBy(*AGENCY_DAY_KEY).agg(
        expr("count(*) AS files"),
        expr("count_if(NOT readable) AS unreadable_files"),
        expr("count_if(array_size(entities) = 0) AS empty_files"),
    )
    verdict_counts = (
        expr(f"count_if(verdict = '{name}') AS {name}") for name in realtime.VERDICTS
    )
    entity_counts = (
        realtime.classify_entities(snapshots)
        .groupBy(*AGENCY_DAY_KEY)
        .agg(count("*").alias("entities"), *verdict_counts)
    )
    return file_counts.join(entity_counts, AGENCY_DAY_KEY, "left").fillna(0)


def reused_trip_ids(snapshots: DataFrame) -> DataFrame:
    """Return the sessions (consecutive snapshots) of trips that left the feed and reappeared the same day."""
    sessions = (
        realtime.number_trip_sessions(realtime.trip_sessions_by_feed(snapshots))
        .groupBy(*RUN_KEY, "stretch_no")
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
            min_by("came_at", "first_snapshot").alias("came_at"),
            max_by("left_at", "last_snapshot").alias("left_at"),
        )
    )
    session_window = Window.partitionBy(*RUN_KEY).orderBy("stretch_no")
    return (
        sessions.select(
            *RUN_KEY,
            "stretch_no",
            "first_snapshot",
            "last_snapshot",
            seconds_between(lag("left_at").over(session_window), "came_at").alias(
                "absent_seconds"
            ),
            lead("first_snapshot").over(session_window).alias("returns_in"),
        )
        .filter("stretch_no > 1 OR returns_in IS NOT NULL")
        .drop("returns_in")
    )


def suggest_trip_ids(
    snapshots: DataFrame,
    stop_times: DataFrame,
    time_zone: str = DEFAULT_ZONE,
    tolerance: int = 15 * SECONDS_PER_MINUTE,
) -> DataFrame:
    """Match each entity without a trip ID to the trip scheduled closest to its first prediction.

    ``trip_id`` and ``offset_seconds`` are null if no trip is within ``tolerance`` seconds.
    """
    unidentified_entities = realtime.explode_entities(snapshots).filter(
        "fault = 'no_trip_id'"
    )
    entity_key = ["file_path", "entity_pos", *AGENCY_DAY_KEY]
    first_time = epoch_to_local_time(min_by("epoch", "stop_pos"), time_zone)
    first_updates = (
        realtime.valid_stop_updates(unidentified_entities)
        .groupBy(*entity_key)
        .agg(
            min_by("stop_sequence", "stop_pos").alias("stop_sequence"),
            seconds_since_midnight("archive_date", first_time).alias("seconds"),
        )
    )
    predictions = join_in_force(first_updates, list_editions(stop_times), how="left")
    join_key = [*EDITION_KEY, "stop_sequence", "seconds"]
    scheduled = (
        stop_times.dropna(subset=["trip_id", "stop_sequence", "arrival_time"])
        .withColumn("seconds", col("arrival_time").cast("long"))
        .groupBy(*join_key)
        .agg(F.min("trip_id").alias("trip_id"))
    )
    nearest_trips = _match_nearest_trips(
        predictions.select(*join_key).distinct(), scheduled, tolerance
    )
    return predictions.join(nearest_trips, join_key, "left").select(
        *entity_key, "stop_sequence", "trip_id", "offset_seconds"
    )


def _match_nearest_trips(
    predicted_times: DataFrame, scheduled: DataFrame, tolerance: int
) -> DataFrame:
    """As-of join distinct predicted times to the nearest earlier or later trip, bucketed by hour."""
    sequence_key = [*EDITION_KEY, "stop_sequence"]
    hour_bounds = f"floor((seconds - {tolerance}) / {SECONDS_PER_HOUR}), floor((seconds + {tolerance}) / {SECONDS_PER_HOUR})"
    timeline = union_all(
        [
            scheduled.selectExpr("*", f"explode(sequence({hour_bounds})) AS hour"),
            predicted_times.selectExpr(
                "*", f"floor(seconds / {SECONDS_PER_HOUR}) AS hour"
            ),
        ]
    )
    last_trip = last(
        expr("nvl2(trip_id, struct(seconds, trip_id), NULL)"), ignorenulls=True
    )
    hour_window = Window.partitionBy(*sequence_key, "hour")
    trips_first = asc_nulls_last("trip_id")
    with_candidates = timeline.withColumns(
        {
            "before": last_trip.over(hour_window.orderBy(asc("seconds"), trips_first)),
            "after": last_trip.over(hour_window.orderBy(desc("seconds"), trips_first)),
        }
    ).filter("trip_id IS NULL")
    # Break ties with the earlier trip, since vehicles are more often late than early.
    after_is_closer = (
        "before IS NULL OR after.seconds - seconds < seconds - before.seconds"
    )
    return (
        with_candidates.withColumn(
            "best", expr(f"IF({after_is_closer}, after, before)")
        )
        .selectExpr(
            *sequence_key,
            "seconds",
            "best.trip_id",
            "seconds - best.seconds AS offset_seconds",
        )
        .filter(f"abs(offset_seconds) <= {tolerance}")
    )


def detect_outages(
    files: DataFrame, threshold_seconds: int = 15 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Find periods in which a feed had no new data because files were missing, unreadable or unchanged.

    ``files`` holds the raw snapshot files. Their contents are compared by SHA-256 and never shuffled.
    """
    feed_key = ["agency", "feed", "archive_date"]
    poll_window = Window.partitionBy(*feed_key).orderBy("polled_at", "file_path")
    changed_snapshots = (
        read_snapshots(files.withColumn("digest", sha2("file_text", 256)))
        .filter("readable")
        .withColumns(
            {
                "poll_no": row_number().over(poll_window),
                "last_digest": lag("digest").over(poll_window),
            }
        )
        .filter("NOT digest <=> last_digest")
    )
    started_at = lag("polled_at").over(poll_window)
    stale_file_count = col("poll_no") - lag("poll_no").over(poll_window) - 1
    return changed_snapshots.select(
        *feed_key,
        started_at.alias("started_at"),
        col("polled_at").alias("ended_at"),
        seconds_between(started_at, "polled_at").alias("outage_seconds"),
        stale_file_count.cast("long").alias("frozen_files"),
    ).filter(f"outage_seconds > {threshold_seconds}")


def prediction_accuracy(
    snapshots: DataFrame, time_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Measure error against the final prediction, in five-minute horizon buckets capped at 60."""
    latest_first_window = Window.partitionBy(*VISIT_KEY).orderBy(desc("reading_order"))
    prediction_errors = realtime.accepted_predictions(snapshots, time_zone).select(
        "agency",
        row_number().over(latest_first_window).alias("age"),
        (col("epoch") - first("epoch").over(latest_first_window)).alias("error"),
        seconds_between("polled_at", "predicted_time").alias("horizon"),
    )
    return (
        prediction_errors.filter("age > 1 AND horizon >= 0")
        .groupBy(
            "agency", expr("INT(least(horizon DIV 300 * 5, 60)) AS horizon_minutes")
        )
        .agg(
            expr("count(*) AS predictions"),
            expr("avg(error) AS mean_error"),
            expr("avg(abs(error)) AS mean_abs_error"),
            expr(
                f"count_if(abs(error) <= {SECONDS_PER_MINUTE}) / count(*) AS within_minute"
            ),
        )
    )
