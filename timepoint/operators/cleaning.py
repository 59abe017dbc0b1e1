"""Filter out delay rows that would distort an analysis.

The rules, in order:

``null_delay``
    The delay is null.
``terminal_stop``
    The stop sequence is the trip's highest with a non-null delay, across all days.
``origin_stop``
    The stop sequence is exactly 0. Feeds with 1-based sequences keep their first stop.
``too_early``, ``too_late``
    The absolute delay exceeds the limit, indicating a data error rather than a service problem.

Cleaning is not idempotent: a second pass would identify and remove new terminal stops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from timepoint import tables
from timepoint.functions.clock import SECONDS_PER_HOUR
from timepoint.operators.delays import known_delays, select_schedule_columns
from timepoint.operators.editions import materialize_editions_by_day, filter_date_range

DELAY_LIMIT = SECONDS_PER_HOUR


def clean_delays(delays: DataFrame, max_delay: int = DELAY_LIMIT) -> DataFrame:
    """Return the rows that pass all cleaning rules."""
    return _apply_cleaning_rules(
        _with_terminal_sequence(delays, delays), max_delay
    ).selectExpr(*delays.columns)


def derive_clean_delays(
    arrivals: DataFrame,
    stop_times: DataFrame,
    as_of: date | None,
    max_delay: int = DELAY_LIMIT,
) -> DataFrame:
    """Compute cleaned delays directly from arrivals, for use when no delay table is stored.

    Terminal sequences are joined to the timetable to avoid an extra shuffle of the delays.
    """
    observations = filter_date_range(arrivals, end=as_of)
    schedule = select_schedule_columns(stop_times)
    editions = materialize_editions_by_day(arrivals, stop_times, as_of)
    schedule = _with_terminal_sequence(
        schedule, known_delays(observations, schedule, editions)
    )
    return tables.DELAYS.conform(
        _apply_cleaning_rules(known_delays(observations, schedule, editions), max_delay)
    )


def cleaning_funnel(delays: DataFrame, max_delay: int = DELAY_LIMIT) -> DataFrame:
    """Count rows per agency before and after cleaning, attributing removals to the first matching rule."""
    rules = _cleaning_rules(max_delay)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in rules.items()
    )
    flagged = _with_terminal_sequence(delays, delays).withColumn(
        "removed_by", expr(f"CASE {when_clauses} END")
    )
    return flagged.groupBy("agency").agg(
        count("*").alias("rows_before"),
        *(count_if(col("removed_by") == rule).alias(rule) for rule in rules),
        count_if(isnull("removed_by")).alias("rows_after"),
    )


def _cleaning_rules(max_delay: int) -> dict[str, str]:
    return {
        "null_delay": "delay IS NULL",
        "terminal_stop": "stop_sequence = terminal_sequence",
        "origin_stop": "stop_sequence = 0",
        "too_early": f"delay < {-max_delay}",
        "too_late": f"delay > {max_delay}",
    }


def _apply_cleaning_rules(rows: DataFrame, max_delay: int) -> DataFrame:
    return rows.filter(
        " AND ".join(
            f"NOT ({condition})" for condition in _cleaning_rules(max_delay).values()
        )
    )


def _with_terminal_sequence(rows: DataFrame, delays: DataFrame) -> DataFrame:
    """Add ``terminal_sequence`` via aggregate and join; a window would sort a trip's full history in one task."""
    join_keys = ["agency", "trip_id"]
    terminals = (
        delays.filter("delay IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.max("stop_sequence").alias("terminal_sequence"))
    )
    return rows.join(terminals, join_keys, "left")
