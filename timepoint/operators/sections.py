"""Scheduled and observed travel times between consecutive stops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline_outer,
    isnotnull,
    lag,
    struct,
    when,
)

from timepoint.functions.clock import seconds_since_midnight
from timepoint.keys import (
    AGENCY_DAY_KEY,
    CALL_KEY,
    EDITION_KEY,
    RUN_KEY,
    TRIP_KEY,
    VISIT_KEY,
)
from timepoint.operators.copies import count_copies, pair_with_next, explode_copies
from timepoint.operators.editions import (
    filter_by_editions,
    materialize_editions_by_day,
    filter_date_range,
)
from timepoint.operators.sizing import deal_by
from timepoint.operators.visits import with_next_visit


def counted_sections(stop_times: DataFrame) -> DataFrame:
    """Like :func:`scheduled_sections`, but with duplicates counted in ``copies`` instead of exploded."""
    return _with_next_stop(stop_times).selectExpr(
        *TRIP_KEY, "stop_id AS o_id", "d_id", "section_time", "copies"
    )


def scheduled_sections(stop_times: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stop times, with the time from departure to the next arrival.

    The result is clustered by edition.
    """
    return explode_copies(counted_sections(stop_times), EDITION_KEY)


def section_delays(
    arrivals: DataFrame, stop_times: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute observed minus scheduled travel time for each pair of consecutive observed stops.

    Observed time is measured from arrival to arrival and scheduled time from departure to arrival, so
    scheduled dwell time at the origin counts as delay. Sections are matched on origin and destination:
    a pair that a loop route traverses twice matches both sections, and a pair that skips an unobserved
    stop matches none and gets a null delay. :func:`hops` has none of these caveats.

    The result is clustered by day.
    """
    return explode_copies(
        counted_section_delays(arrivals, stop_times, as_of), ["archive_date"]
    )


def counted_section_delays(
    arrivals: DataFrame, stop_times: DataFrame, as_of: date | None
) -> DataFrame:
    """Like :func:`section_delays`, but with duplicates counted in ``copies`` instead of exploded.

    Arrivals are counted and collected into one array per call, then repartitioned by trip. Each call includes the
    sections that start at its stop, so neither pairing nor matching needs another shuffle.
    """
    editions = materialize_editions_by_day(arrivals, stop_times, as_of)
    arrivals = filter_date_range(arrivals, end=as_of)
    call_keys = [*EDITION_KEY, *CALL_KEY]
    repartition = partial(deal_by, rows=arrivals.count())
    actual_seconds = seconds_since_midnight(
        "archive_date", "actual_arrival_time"
    ).alias("actual_seconds")
    arrivals_by_call = (
        count_copies(
            repartition(
                arrivals.select(*VISIT_KEY, actual_seconds).join(
                    editions, AGENCY_DAY_KEY
                ),
                call_keys,
            )
        )
        .groupBy(*call_keys)
        .agg(
            collect_list(struct("archive_date", "actual_seconds", "copies")).alias(
                "sightings"
            )
        )
    )
    calls = _calls_with_sections(
        filter_by_editions(stop_times, editions), stop_times.count()
    )
    # One array per field takes far less space than an array of structs.
    field_arrays = {
        name: col(f"sightings.{name}")
        for name in ("archive_date", "actual_seconds", "copies")
    }
    matched = (
        arrivals_by_call.join(repartition(calls, call_keys), call_keys)
        .withColumns(field_arrays)
        .drop("sightings")
    )
    visits = (
        repartition(matched, ["agency", "trip_id"])
        .select(*calls.columns, inline_outer(arrays_zip(*field_arrays)))
        .selectExpr(
            *VISIT_KEY,
            "stop_id",
            "sections",
            "actual_seconds",
            "copies * listed AS copies",
        )
    )
    pairs = pair_with_next(
        visits, RUN_KEY, ["stop_sequence", "stop_id"], ["stop_id", "actual_seconds"]
    )
    return pairs.selectExpr(
        "*", "inline_outer(filter(sections, section -> section.d_id = next.stop_id))"
    ).selectExpr(
        *RUN_KEY,
        "stop_id AS o_id",
        "next.stop_id AS d_id",
        "next.actual_seconds - actual_seconds - section_time AS delay",
        "copies * coalesce(listed, 1) AS copies",
    )


def _calls_with_sections(stop_times: DataFrame, rows: int) -> DataFrame:
    """Return each trip's distinct calls with their row count (``listed``) and the ``sections`` starting at their stop.

    The timetable is shuffled only once, by trip. ``rows`` is an upper bound on its row count.
    """
    has_both_stops = isnotnull("stop_id") & isnotnull("d_id")
    section = when(
        has_both_stops, struct("d_id", "section_time", col("copies").alias("listed"))
    )
    stop_window = Window.partitionBy(*TRIP_KEY, "stop_id").orderBy("stop_sequence")
    full_window = stop_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calls = _with_next_stop(
        deal_by(stop_times, TRIP_KEY, rows), keep_last=True
    ).withColumns(
        {
            "sections": collect_list(section).over(full_window),
            "listed": F.sum("copies").over(
                stop_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "again": lag("stop_sequence")
            .over(stop_window)
            .eqNullSafe(col("stop_sequence")),
        }
    )
    return calls.filter("NOT again").select(
        *TRIP_KEY, "stop_sequence", "stop_id", "listed", "sections"
    )


def _with_next_stop(stop_times: DataFrame, keep_last: bool = False) -> DataFrame:
    """Count duplicate stop times, then add the next stop as ``d_id`` and the travel time as ``section_time``."""
    order_cols = ["stop_sequence", "arrival_time", "departure_time", "stop_id"]
    rows = stop_times.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
    counted = count_copies(rows.select(*TRIP_KEY, *order_cols))
    return pair_with_next(
        counted, TRIP_KEY, order_cols, ["stop_id", "arrival_time"], keep_last
    ).selectExpr(
        "*",
        "next.stop_id AS d_id",
        "CAST(next.arrival_time AS BIGINT) - departure_time AS section_time",
    )


def hops(
    visits: DataFrame, place: str = "stop_id", kept: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive visits in a run that are also adjacent in the timetable.

    Observed and scheduled times are both measured from arrival to arrival, so an on-time vehicle has no
    delay. ``o_id`` and ``d_id`` are the two visits' ``place`` values; ``kept`` columns come from the first visit.
    """
    paired = with_next_visit(
        visits, ["position", place, "planned_seconds", "actual_seconds"]
    )
    return (
        paired.filter("next_position = position + 1")
        .selectExpr(
            *VISIT_KEY,
            *kept,
            f"{place} AS o_id",
            f"next_{place} AS d_id",
            "actual_arrival_time AS entered_at",
            "next_actual_seconds - actual_seconds AS observed_seconds",
            "next_planned_seconds - planned_seconds AS scheduled_seconds",
        )
        .withColumn("delay", expr("observed_seconds - scheduled_seconds"))
    )
