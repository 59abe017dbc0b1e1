"""Summaries, data quality checks and change detection for timetable editions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)

from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY, TRIP_KEY
from timepoint.operators.editions import join_in_force, list_editions
from timepoint.operators.sections import counted_sections
from timepoint.operators.unions import union_all


def timetable_periods(
    stop_times: DataFrame, arrivals: DataFrame, as_of: date
) -> DataFrame:
    """Return each edition's validity period up to ``as_of``, with counts of arrivals and observed days."""
    periods = list_editions(stop_times.filter(col("start_date") < as_of)).select(
        *EDITION_KEY, coalesce("end_date", lit(as_of)).alias("end_date")
    )
    arrival_counts = (
        join_in_force(arrivals.groupBy(*AGENCY_DAY_KEY).count(), periods)
        .groupBy(*EDITION_KEY)
        .agg(F.sum("count").alias("arrival_rows"), count("*").alias("observed_days"))
    )
    return periods.join(arrival_counts, EDITION_KEY, "left").fillna(0)


def validate_timetables(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Count each edition's data quality issues that would cause null, duplicate or incorrect delays."""
    row_issue_counts = stop_times.groupBy(*EDITION_KEY).agg(
        expr("count(*) AS total_rows"),
        expr("count(*) - count(trip_id, stop_id, stop_sequence) AS missing_id"),
        expr("count(*) - count(arrival_time, departure_time) AS missing_time"),
        expr("count_if(departure_time < arrival_time) AS leaves_early"),
    )
    duplicate_keys = (
        stop_times.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
        .groupBy(*TRIP_KEY, "stop_sequence")
        .agg(count("*").alias("repeated_key"))
        .filter("repeated_key > 1")
    )
    edition_stop_key = [*EDITION_KEY, "stop_id"]
    unknown_stops = (
        stop_times.filter("stop_id IS NOT NULL")
        .groupBy(*edition_stop_key)
        .agg(count("*").alias("unknown_stop"))
        .join(stops.select(*edition_stop_key).distinct(), edition_stop_key, "left_anti")
    )
    negative_time_sections = (
        counted_sections(stop_times)
        .filter("section_time < 0")
        .withColumnRenamed("copies", "backward_sections")
    )
    count_cols = [
        "total_rows",
        "missing_id",
        "missing_time",
        "repeated_key",
        "leaves_early",
        "unknown_stop",
        "backward_sections",
    ]
    issues = union_all(
        [row_issue_counts, duplicate_keys, unknown_stops, negative_time_sections]
    )
    return (
        issues.groupBy(*EDITION_KEY)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0)
    )


def edition_changes(stop_times: DataFrame) -> DataFrame:
    """Return the trips ``added``, ``removed``, ``rerouted`` or ``retimed`` in each edition."""
    stop_cols = ["stop_sequence", "stop_id"]
    trips = (
        stop_times.filter("trip_id IS NOT NULL")
        .groupBy(*TRIP_KEY)
        .agg(
            sort_array(
                collect_set(struct(*stop_cols, "arrival_time", "departure_time"))
            ).alias("calls")
        )
        .join(list_editions(stop_times), EDITION_KEY)
    )
    trip_window = Window.partitionBy("agency", "trip_id").orderBy("start_date")
    trip_history = trips.withColumns(
        {
            "listed_before": lag("start_date").over(trip_window),
            "listed_next": lead("start_date").over(trip_window),
            "old_calls": lag("calls").over(trip_window),
        }
    )
    path_template = "array_distinct(transform({}, call -> struct(call.stop_sequence, call.stop_id)))"
    change_expr = f"""CASE WHEN NOT listed_before <=> previous_start_date THEN 'added'
        WHEN {path_template.format("calls")} != {path_template.format("old_calls")} THEN 'rerouted'
        WHEN calls != old_calls THEN 'retimed' END"""
    removal_expr = "CASE WHEN NOT listed_next <=> end_date THEN 'removed' END"
    changes = trip_history.selectExpr(
        "agency",
        f"""stack(2, start_date, trip_id, previous_start_date, {change_expr},
                     end_date, trip_id, start_date, {removal_expr})
            AS (start_date, trip_id, previous_start_date, change_kind)""",
    )
    return changes.filter("change_kind IS NOT NULL")


def sequence_shifts(stop_times: DataFrame) -> DataFrame:
    """Find stops whose ``stop_sequence`` within a trip changed between consecutive editions.

    Arrivals are joined on ``stop_sequence``, so a feed still using the old edition matches the wrong stops.
    """
    stop_sequences = (
        stop_times.dropna(subset=["trip_id", "stop_id", "stop_sequence"])
        .groupBy(*TRIP_KEY, "stop_id")
        .agg(F.min("stop_sequence").alias("new_sequence"))
    )
    trip_stop_window = Window.partitionBy("agency", "trip_id", "stop_id").orderBy(
        "start_date"
    )
    shifts = stop_sequences.select(
        *TRIP_KEY,
        "stop_id",
        lag("start_date").over(trip_stop_window).alias("previous_start_date"),
        lag("new_sequence").over(trip_stop_window).alias("old_sequence"),
        "new_sequence",
    ).filter("old_sequence != new_sequence")
    editions = list_editions(stop_times)
    return shifts.join(editions, [*EDITION_KEY, "previous_start_date"]).select(
        *shifts.columns
    )


def stop_patterns(stop_times: DataFrame) -> DataFrame:
    """Return each edition's distinct ordered stop lists, with the trip count and minimum trip ID of each."""
    ordered_stops = sort_array(collect_set(struct("stop_sequence", "stop_id")))
    return (
        stop_times.dropna(subset=["trip_id", "stop_id", "stop_sequence"])
        .groupBy(*TRIP_KEY)
        .agg(ordered_stops["stop_id"].alias("stop_ids"))
        .groupBy(*EDITION_KEY, "stop_ids")
        .agg(F.min("trip_id").alias("first_trip_id"), count("*").alias("trip_count"))
        .select(*EDITION_KEY, "first_trip_id", "stop_ids", "trip_count")
    )
