"""Derive visits: exactly one valid delay for each observed stop of each run.

Most analyses start here. Extra attributes, such as route or station, are joined to the *planned*
visits first. That DataFrame is no larger than the timetable, and the arrivals then get all the
attributes in a single join.

In addition to the columns of the visit table, a visits DataFrame has

``planned_seconds``, ``actual_seconds``
    the scheduled and actual arrival, in seconds from the start of ``archive_date``
``position``
    the 1-based dense rank of the stop sequence within the trip
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    expr,
    inline_outer,
    lag,
    lead,
    struct,
    when,
)

from timepoint.functions.clock import seconds_since_midnight, add_seconds
from timepoint.keys import AGENCY_DAY_KEY, CALL_KEY, EDITION_KEY, RUN_KEY, TRIP_KEY
from timepoint.operators.cleaning import DELAY_LIMIT
from timepoint.operators.editions import (
    filter_by_editions,
    materialize_editions_by_day,
    with_end_date,
    filter_date_range,
)
from timepoint.operators.ordering import first_per_group, nulls_last
from timepoint.operators.sizing import deal_by

# A vehicle is on time from one minute early to five minutes late, inclusive.
EARLY_THRESHOLD_SECONDS = -60
LATE_THRESHOLD_SECONDS = 300

ROUTE_COLUMNS = ["route_id", "direction_id", "block_id"]


def planned_visits(
    stop_times: DataFrame, editions: DataFrame | None = None
) -> DataFrame:
    """Return distinct timetable rows that have a trip, sequence, stop and time, with their validity period.

    A stop sequence may be listed with several times. ``rival_seconds`` then holds the time of the
    previous row in precedence order, and is null for the first row.

    If ``editions`` is given, all other editions are filtered out before sorting.
    """
    filtered_stop_times = (
        stop_times if editions is None else filter_by_editions(stop_times, editions)
    )
    distinct_stop_times = (
        filtered_stop_times.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
        .selectExpr(
            *TRIP_KEY,
            "stop_sequence",
            "stop_id",
            "CAST(nvl2(stop_id, arrival_time, NULL) AS BIGINT) AS planned_seconds",
        )
        .distinct()
    )
    trip_window = Window.partitionBy(*TRIP_KEY)
    precedence_window = trip_window.orderBy(
        "stop_sequence", "planned_seconds", "stop_id"
    )
    is_same_sequence = lag("stop_sequence").over(precedence_window) == col(
        "stop_sequence"
    )
    prev_planned_seconds = when(
        is_same_sequence, lag("planned_seconds").over(precedence_window)
    )
    planned = (
        distinct_stop_times.withColumn("rival_seconds", prev_planned_seconds)
        .withColumn("position", dense_rank().over(trip_window.orderBy("stop_sequence")))
        .filter("planned_seconds IS NOT NULL")
    )
    return with_end_date(planned, stop_times)


def with_routes(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Left join route, direction and vehicle block from the same edition's trip list.

    If a trip has duplicate rows, all three values come from the row that sorts first, nulls last.
    """
    unique_trips = first_per_group(
        trips.select(*TRIP_KEY, *ROUTE_COLUMNS), TRIP_KEY, nulls_last(*ROUTE_COLUMNS)
    )
    return rows.join(unique_trips, TRIP_KEY, "left")


def derive_visits(
    arrivals: DataFrame,
    stop_times: DataFrame,
    as_of: date | None,
    trips: DataFrame | None = None,
) -> DataFrame:
    """Return visits before ``as_of``, with routes if ``trips`` is given. Only editions in effect are processed."""
    editions = materialize_editions_by_day(arrivals, stop_times, as_of)
    planned = planned_visits(stop_times, editions)
    if trips is not None:
        planned = with_routes(planned, filter_by_editions(trips, editions))
    return visits_for_editions(
        filter_date_range(arrivals, end=as_of), planned, editions
    )


def observed_visits(
    arrivals: DataFrame,
    planned: DataFrame,
    as_of: date | None,
    limit: int = DELAY_LIMIT,
) -> DataFrame:
    """Run :func:`visits_for_editions` with the editions in effect on the days before ``as_of``.

    ``planned`` is fully scanned twice, so it should be materialized. Otherwise :func:`derive_visits` is much cheaper.
    """
    editions = materialize_editions_by_day(arrivals, planned, as_of)
    return visits_for_editions(
        filter_date_range(arrivals, end=as_of), planned, editions, limit
    )


def visits_for_editions(
    arrivals: DataFrame,
    planned: DataFrame,
    editions: DataFrame,
    limit: int = DELAY_LIMIT,
) -> DataFrame:
    """Match each distinct arrival to the earliest planned visit within ``limit`` seconds of it.

    Each agency-day is joined only to the edition assigned to it in the materialized ``editions``.

    A planned visit matches if and only if it is within the limit and the previous candidate
    (``rival_seconds``), if any, is too early. The join therefore yields at most one row per arrival
    and needs no ranking step.

    Arrivals are collected into a set per trip and stop, with at most one element per day. This
    deduplicates them before any shuffle, lets the join reuse the aggregation's shuffle, and makes it
    cheap to partition the result by trip, so later run- and trip-level operations need no shuffle.
    Arrivals are counted first to size the partitions so that each task can sort in memory.
    """
    grouped_arrivals = (
        arrivals.join(editions, AGENCY_DAY_KEY)
        .groupBy(*EDITION_KEY, *CALL_KEY)
        .agg(
            collect_set(struct("archive_date", "actual_arrival_time")).alias(
                "sightings"
            )
        )
    )
    matched = grouped_arrivals.join(
        filter_by_editions(planned, editions), [*EDITION_KEY, *CALL_KEY]
    )
    return (
        deal_by(matched, ["agency", "trip_id"], arrivals.count())
        .select("*", inline_outer("sightings"))
        .withColumn(
            "actual_seconds",
            seconds_since_midnight("archive_date", "actual_arrival_time"),
        )
        .withColumn("delay", expr("actual_seconds - planned_seconds"))
        .filter(f"abs(delay) <= {limit}")
        .filter(f"rival_seconds IS NULL OR actual_seconds - rival_seconds > {limit}")
        .withColumn("arrival_time", add_seconds("archive_date", "planned_seconds"))
        .drop("sightings", "rival_seconds", "end_date")
    )


def run_window() -> WindowSpec:
    """Return a window partitioned by run and ordered by stop sequence."""
    return Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")


def with_next_visit(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the run's next observed visit, or null for the last visit."""
    window = run_window()
    return visits.withColumns(
        {f"next_{name}": lead(name).over(window) for name in columns}
    )


def summarise_runs(visits: DataFrame) -> DataFrame:
    """Aggregate visits with route columns to one row per run, with its start, end and worst delay."""
    agg_exprs = [
        "count(*) AS visits",
        "min_by(planned_seconds, stop_sequence) AS first_time",
        "max_by(planned_seconds, stop_sequence) AS last_time",
        "min_by(delay, stop_sequence) AS first_delay",
        "max_by(delay, stop_sequence) AS last_delay",
        "max(delay) AS max_delay",
        "min_by(stop_id, struct(-delay, stop_sequence)) AS worst_stop_id",
        "avg(delay) AS mean_delay",
    ]
    runs = visits.groupBy(*RUN_KEY, "route_id", "block_id").agg(*map(expr, agg_exprs))
    timestamp_columns = {
        name: add_seconds("archive_date", name) for name in ("first_time", "last_time")
    }
    return runs.withColumns(timestamp_columns)
