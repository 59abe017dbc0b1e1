"""Streaming aggregations: feed health, punctuality windows and disruptions.

Each micro-batch is aggregated separately and merged into the affected day partitions. The batch ID
is recorded in the same commit, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    lit,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from timepoint import tables
from timepoint.functions.clock import SECONDS_PER_MINUTE, seconds_between, add_seconds
from timepoint.keys import ROUTE_KEY, VISIT_KEY
from timepoint.operators.realtime import entity_rejection_reason
from timepoint.operators.unions import union_all
from timepoint.operators.visits import LATE_THRESHOLD_SECONDS, observed_visits
from timepoint.sources.scratch import ScratchDir
from timepoint.sources.snapshots import read_snapshots
from timepoint.sources.warehouse import StoredTable, Warehouse
from timepoint.streaming.batches import BatchLog, start_stream


def monitor_feeds(
    files: DataFrame,
    warehouse: Warehouse,
    late_threshold_seconds: int = 5 * SECONDS_PER_MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Count total files, unreadable files, late files and missing trip IDs per agency and hour."""
    entities_without_trip_id = F.filter(
        "entities", lambda entity: entity_rejection_reason(entity) == "no_trip_id"
    )
    metrics = {
        "files": lit(1),
        "unreadable_files": ~col("readable"),
        "late_files": seconds_between("polled_at", "received_at")
        > late_threshold_seconds,
        "entities": array_size("entities"),
        "no_trip_id": array_size(entities_without_trip_id),
    }
    file_metrics = read_snapshots(files).select(
        "agency",
        window("polled_at", "1 hour"),
        *(
            zeroifnull(metric.cast("long")).alias(name)
            for name, metric in metrics.items()
        ),
    )

    def merge_batch(target: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts = batch_df.groupBy("agency", "window").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        with ScratchDir(warehouse.spark) as scratch:
            totals = _accumulate_window_counts(
                target, scratch.hold(hourly_counts), list(metrics)
            )
            target.replace_partitions(totals, stamp=batch_id)

    return _start_idempotent_stream(
        file_metrics, warehouse, tables.FEED_HEALTH, merge_batch, every
    )


def monitor_punctuality(
    arrivals: DataFrame,
    planned_visits: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate punctuality per agency over one-hour windows that slide every 15 minutes."""
    table = tables.PUNCTUALITY_WINDOWS
    metric_cols = ["visits", "late", "total_delay"]

    def merge_batch(target: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        visits = observed_visits(batch_df, planned_visits, None).select(
            *VISIT_KEY, "actual_arrival_time", "delay"
        )
        window_counts = (
            _deduplicate_across_batches(visits, batch_df, batch_id, warehouse, table)
            .groupBy(
                "agency", window("actual_arrival_time", "15 minutes").alias("quarter")
            )
            .agg(
                count("*").alias("visits"),
                count_if(col("delay") > LATE_THRESHOLD_SECONDS).alias("late"),
                F.sum("delay").alias("total_delay"),
            )
            .select(
                "agency", window("quarter.start", "1 hour", "15 minutes"), *metric_cols
            )
        )
        totals = _accumulate_window_counts(
            target, window_counts, metric_cols
        ).selectExpr("*", "total_delay / visits AS mean_delay")
        target.replace_partitions(totals, stamp=batch_id)

    return _start_idempotent_stream(arrivals, warehouse, table, merge_batch, every)


def monitor_disruptions(
    arrivals: DataFrame,
    planned_visits: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = 30 * SECONDS_PER_MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each route's late visits into episodes that end after ``gap_seconds`` without a late visit.

    ``planned_visits`` must include ``route_id``. A late-arriving record can merge two existing episodes.
    """
    table = tables.DISRUPTIONS
    planned_with_route = planned_visits.filter("route_id IS NOT NULL")

    def merge_batch(target: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        late_visits = observed_visits(batch_df, planned_with_route, None).filter(
            f"delay > {LATE_THRESHOLD_SECONDS}"
        )
        late_visits = late_visits.select(
            *VISIT_KEY, "route_id", "actual_arrival_time", "delay"
        )
        new_visits = _deduplicate_across_batches(
            late_visits, batch_df, batch_id, warehouse, table
        )
        # Visits in the same gap-length tumbling window always belong to one episode, so pre-aggregating
        # limits the merge input to one row per route and window, regardless of route size.
        partial_episodes = new_visits.groupBy(
            *ROUTE_KEY, window("actual_arrival_time", f"{gap_seconds} seconds")
        ).agg(
            F.min("actual_arrival_time").alias("started_at"),
            F.max("actual_arrival_time").alias("ended_at"),
            count("*").alias("late_visits"),
            F.max("delay").alias("max_delay"),
        )
        with ScratchDir(warehouse.spark) as scratch:
            _upsert_episodes(
                target,
                scratch.hold(partial_episodes.drop("window")),
                gap_seconds,
                batch_id,
                scratch,
            )

    return _start_idempotent_stream(arrivals, warehouse, table, merge_batch, every)


def _start_idempotent_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    table: tables.Table,
    merge_batch: Callable[[StoredTable, DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = warehouse[table]
        if target.stamp() != batch_id:
            merge_batch(target, batch_df, batch_id)

    return start_stream(rows, warehouse, table, handle_batch, every)


def _deduplicate_across_batches(
    visits: DataFrame,
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    table: tables.Table,
) -> DataFrame:
    """Log and return the visits that did not appear in an earlier batch."""
    visit_log = BatchLog(warehouse, table, "visits", visits.schema)
    days = [day for (day,) in batch_df.select("archive_date").distinct().collect()]
    new_visits = visits.join(
        visit_log.read(days).filter(f"batch_id < {batch_id}"), VISIT_KEY, "left_anti"
    )
    visit_log.write(new_visits.hint("rebalance", "archive_date"), batch_id)
    return visit_log.read(days).filter(f"batch_id = {batch_id}")


def _accumulate_window_counts(
    target: StoredTable, window_counts: DataFrame, metric_cols: list[str]
) -> DataFrame:
    """Return the stored window totals for the affected days with ``window_counts`` added."""
    increments = window_counts.withColumn("window_start", col("window.start"))
    return (
        union_all([target.read(target.partitions_of(increments)), increments])
        .groupBy("agency", "window_start")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _upsert_episodes(
    target: StoredTable,
    partial_episodes: DataFrame,
    gap_seconds: int,
    batch_id: int,
    scratch: ScratchDir,
) -> None:
    """Merge partial episodes with stored episodes within ``gap_seconds``, rewriting only the affected partitions."""
    join_ranges = partial_episodes.select(
        *(col(key).alias(f"near_{key}") for key in ROUTE_KEY),
        add_seconds("started_at", lit(-gap_seconds)).alias("earliest"),
        add_seconds("ended_at", lit(gap_seconds)).alias("latest"),
    )
    (first_day,) = join_ranges.agg(F.min("earliest").cast("date")).first()
    if first_day is None:
        return
    join_conditions = [
        *(f"{key} = near_{key}" for key in ROUTE_KEY),
        "ended_at >= earliest",
        "started_at <= latest",
    ]
    candidates = target.read(
        [day for day in target.partitions() if day >= str(first_day)]
    )
    matched_episodes = scratch.hold(
        candidates.join(join_ranges, expr(" AND ".join(join_conditions)), "left_semi")
    )
    affected_episodes = union_all([matched_episodes, partial_episodes])
    days = target.partitions_of(affected_episodes)
    unchanged_episodes = target.read(days).join(
        matched_episodes, [*ROUTE_KEY, "started_at"], "left_anti"
    )
    target.replace_partitions(
        union_all(
            [unchanged_episodes, _merge_episodes(affected_episodes, gap_seconds)]
        ),
        days,
        stamp=batch_id,
    )


def _merge_episodes(episodes: DataFrame, gap_seconds: int) -> DataFrame:
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "opens", seconds_between(previous_end, "started_at") > gap_seconds
        )
        .withColumn("episode", count_if("opens").over(route_window))
        .groupBy(*ROUTE_KEY, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("late_visits").alias("late_visits"),
            F.max("max_delay").alias("max_delay"),
        )
    )
