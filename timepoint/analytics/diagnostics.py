"""Detect and explain missing data in the delay tables, and recover it where possible."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)

from timepoint.functions.clock import SECONDS_PER_DAY, add_seconds
from timepoint.keys import (
    AGENCY_DAY_KEY,
    CALL_KEY,
    EDITION_KEY,
    RUN_KEY,
    TRIP_KEY,
    VISIT_KEY,
)
from timepoint.operators.cleaning import DELAY_LIMIT
from timepoint.operators.editions import (
    join_in_force,
    list_editions,
    filter_by_editions,
    materialize_editions_by_day,
    filter_date_range,
)
from timepoint.operators.visits import with_next_visit
from timepoint.sources.scratch import materialize


def null_delay_causes(
    arrivals: DataFrame, stop_times: DataFrame, as_of: date
) -> DataFrame:
    """Count arrivals with a null delay, and their distinct trips, per agency, day and cause."""
    observed = filter_date_range(arrivals, end=as_of)
    editions = materialize_editions_by_day(arrivals, stop_times, as_of)
    effective_stop_times = filter_by_editions(stop_times, editions)
    calls = effective_stop_times.groupBy(*EDITION_KEY, *CALL_KEY).agg(
        count("arrival_time").alias("times")
    )
    # This is the only large join; just the few arrivals that match no scheduled time are classified afterwards.
    unmatched = (
        observed.join(editions, AGENCY_DAY_KEY, "left")
        .join(calls, [*EDITION_KEY, *CALL_KEY], "left")
        .filter("times IS NULL OR times = 0")
        .groupBy(*RUN_KEY, "start_date", isnotnull("times").alias("sequence_listed"))
        .count()
    )
    trips = (
        effective_stop_times.select(*TRIP_KEY)
        .distinct()
        .withColumn("trip_listed", lit(True))
    )
    cause_expr = """CASE WHEN start_date IS NULL THEN 'no_edition'
                    WHEN trip_listed IS NULL THEN 'unknown_trip'
                    WHEN NOT sequence_listed THEN 'unknown_sequence'
                    ELSE 'blank_time' END AS cause"""
    return (
        unmatched.join(trips, TRIP_KEY, "left")
        .groupBy(*AGENCY_DAY_KEY, expr(cause_expr))
        .agg(
            F.sum("count").alias("arrival_rows"),
            count_distinct("trip_id").alias("trip_count"),
        )
    )


def stale_edition_days(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Flag agency-days whose arrivals match the previous timetable edition better than the current one.

    Each call's observed dates are collected into a set, which deduplicates them and lets the join reuse the shuffle.
    """
    days = join_in_force(
        arrivals.select(*AGENCY_DAY_KEY).distinct(), list_editions(stop_times)
    )
    days = materialize(days.filter("previous_start_date IS NOT NULL"))
    editions = days.select(
        *EDITION_KEY,
        explode(array("start_date", "previous_start_date")).alias("listed_in"),
    )
    scheduled_calls = (
        stop_times.withColumnRenamed("start_date", "listed_in")
        .join(editions.distinct(), ["agency", "listed_in"])
        .groupBy(*EDITION_KEY, *CALL_KEY)
        .agg(
            F.max("listed_in").alias("last_listed"),
            F.min("listed_in").alias("first_listed"),
        )
    )
    return (
        arrivals.select(*VISIT_KEY)
        .join(days, AGENCY_DAY_KEY)
        .groupBy(*EDITION_KEY, *CALL_KEY)
        .agg(
            F.max("previous_start_date").alias("previous_start_date"),
            collect_set("archive_date").alias("days"),
        )
        .join(scheduled_calls, [*EDITION_KEY, *CALL_KEY], "left")
        .withColumn("archive_date", explode("days"))
        .groupBy(*AGENCY_DAY_KEY, "start_date", "previous_start_date")
        .agg(
            count("*").alias("observed"),
            expr("count_if(NOT last_listed <=> start_date) AS unmatched_current"),
            expr(
                "count_if(NOT first_listed <=> previous_start_date) AS unmatched_previous"
            ),
        )
        .withColumn("stale", expr("unmatched_previous < unmatched_current"))
    )


def missing_agency_days(arrivals: DataFrame) -> DataFrame:
    """Return the days in the overall date range on which an agency has no arrivals.

    A day with data for other agencies is flagged ``half_loaded``: an append-only load would treat it as complete.
    """
    loaded_days = materialize(arrivals.select(*AGENCY_DAY_KEY).distinct())
    date_range = loaded_days.agg(F.min("archive_date"), F.max("archive_date")).first()
    calendar = sequence(*(lit(day).cast("date") for day in date_range))
    missing_days = (
        loaded_days.groupBy("agency")
        .agg(array_except(calendar, collect_list("archive_date")).alias("days"))
        .select("agency", explode("days").alias("archive_date"))
    )
    return missing_days.join(
        loaded_days.groupBy("archive_date").count(), "archive_date", "left"
    ).selectExpr(
        *AGENCY_DAY_KEY,
        "coalesce(count, 0) AS agencies_loaded",
        "count IS NOT NULL AS half_loaded",
    )


def unobserved_trips(
    arrivals: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    service_days: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return scheduled trips with no arrivals, limited to days on which their agency has arrivals."""
    arrivals = filter_date_range(arrivals, end=as_of)
    days = join_in_force(
        arrivals.select(*AGENCY_DAY_KEY).distinct(), list_editions(stop_times)
    )
    calendar = service_days.withColumnRenamed("service_date", "archive_date")
    scheduled_trips = (
        trips.filter("trip_id IS NOT NULL")
        .select(*TRIP_KEY, "service_id", "route_id")
        .distinct()
    )
    return (
        scheduled_trips.join(
            days.join(calendar, "archive_date"), [*EDITION_KEY, "service_id"]
        )
        .join(arrivals.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")
        .groupBy(*RUN_KEY)
        .agg(F.min("route_id").alias("route_id"))
    )


def repair_midnight_delays(delays: DataFrame, limit: int = DELAY_LIMIT) -> DataFrame:
    """Correct and return only the rows that appear a day late because the scheduled time wrapped at midnight."""
    wrapped = delays.filter(
        f"CAST(arrival_time AS DATE) = archive_date AND abs(delay - {SECONDS_PER_DAY}) <= {limit}"
    )
    return wrapped.withColumns(
        {
            "arrival_time": add_seconds("arrival_time", lit(SECONDS_PER_DAY)),
            "delay": col("delay") - SECONDS_PER_DAY,
            "raw_delay": col("delay"),
        }
    )


def fill_missing_arrivals(visits: DataFrame, planned: DataFrame) -> DataFrame:
    """Interpolate the delay at the planned stops that lie between two observed visits of a run."""
    gaps = (
        with_next_visit(visits, ["position", "stop_sequence", "delay"])
        .filter("next_position > position + 1")
        .selectExpr(
            *RUN_KEY,
            "start_date",
            "delay",
            "BIGINT(stop_sequence) AS last_sequence",
            "next_stop_sequence - BIGINT(stop_sequence) AS span",
            "next_delay - delay AS change",
            "explode(sequence(position + 1, next_position - 1)) AS position",
        )
    )
    numerator = "change * (stop_sequence - last_sequence)"
    floored_offset = f"({numerator} - pmod({numerator}, span)) DIV span"
    estimated_time = add_seconds(
        "archive_date", expr("planned_seconds + estimated_delay")
    )
    return (
        gaps.join(planned.filter("rival_seconds IS NULL"), [*TRIP_KEY, "position"])
        .withColumn("estimated_delay", expr(f"delay + {floored_offset}"))
        .select(
            *VISIT_KEY,
            "stop_id",
            "estimated_delay",
            estimated_time.alias("estimated_time"),
        )
    )
