"""Stop-level delays: actual minus scheduled arrival, in seconds, positive when late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timepoint import tables
from timepoint.functions.clock import seconds_since_midnight, add_seconds
from timepoint.keys import CALL_KEY, TRIP_KEY
from timepoint.operators.editions import (
    join_edition,
    materialize_editions_by_day,
    filter_date_range,
)


def select_schedule_columns(stop_times: DataFrame) -> DataFrame:
    """Select the timetable columns needed to compute delays."""
    return stop_times.selectExpr(
        *TRIP_KEY, "stop_sequence", "stop_id", "arrival_time AS planned_seconds"
    )


def stop_delays(
    arrivals: DataFrame, stop_times: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute one delay per arrival and matching row of the edition in force; duplicates fan out.

    Unmatched arrivals are kept with a null stop, scheduled time and delay. Days without an edition
    are excluded, as are days on or after ``as_of``, which may still be incomplete.
    ``arrivals`` is scanned twice, the first time only for its agencies and days.
    """
    editions = materialize_editions_by_day(arrivals, stop_times, as_of)
    return delays_for_editions(
        filter_date_range(arrivals, end=as_of), stop_times, editions
    )


def delays_for_editions(
    arrivals: DataFrame, stop_times: DataFrame, editions: DataFrame
) -> DataFrame:
    """Compute delays for each agency-day in ``editions`` against the edition given by its ``start_date``.

    ``editions`` should be materialized so that Spark knows its size and broadcasts it when small.
    Other editions are filtered out of the timetable before the join with the arrivals.
    """
    joined = join_edition(
        arrivals, select_schedule_columns(stop_times), editions, CALL_KEY, "left"
    )
    return _with_delay(joined).selectExpr(*tables.DELAYS.columns)


def known_delays(
    arrivals: DataFrame, schedule: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return the rows of :func:`delays_for_editions` with a non-null delay.

    ``schedule`` comes from :func:`select_schedule_columns`, and all its columns are kept.
    """
    return _with_delay(
        join_edition(
            arrivals, schedule.filter("planned_seconds IS NOT NULL"), editions, CALL_KEY
        )
    )


def count_null_delays(delays: DataFrame) -> int:
    """Count observations with a null delay, a useful data quality check before cleaning drops them."""
    return delays.filter("delay IS NULL").count()


def trips_serving_stop(
    stop_times: DataFrame, agency: str, stop_prefix: str
) -> DataFrame:
    """Return the agency's trips, from any edition, serving a stop whose ID starts with the literal prefix."""
    calls = stop_times.filter(
        (col("agency") == agency) & col("stop_id").startswith(stop_prefix)
    )
    return calls.select("agency", "trip_id").dropna().distinct()


def filter_delays_by_trips(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the delay rows for the given trips, across all stops and days."""
    return delays.join(trips, ["agency", "trip_id"], "left_semi").select(
        *delays.columns
    )


def _with_delay(df: DataFrame) -> DataFrame:
    actual_seconds = seconds_since_midnight("archive_date", "actual_arrival_time")
    return df.withColumns(
        {
            "arrival_time": add_seconds("archive_date", "planned_seconds"),
            "delay": actual_seconds - col("planned_seconds"),
        }
    )
