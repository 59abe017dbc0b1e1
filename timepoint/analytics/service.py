"""Impact of delays on stations, headways, connections and subsequent trips."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
)

from timepoint.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    seconds_since_midnight,
)
from timepoint.keys import AGENCY_DAY_KEY, EDITION_KEY, ROUTE_KEY, RUN_KEY
from timepoint.operators.ordering import latest_before
from timepoint.operators.visits import run_window
from timepoint.sources.scratch import materialize

# A valid connection has a scheduled transfer time of 2 to 30 minutes.
MIN_TRANSFER_SECONDS = 2 * SECONDS_PER_MINUTE
MAX_TRANSFER_WAIT_SECONDS = 30 * SECONDS_PER_MINUTE


def station_approaches(visits: DataFrame) -> DataFrame:
    """Compute the mean delay of runs before, at and after their first visit to each station."""
    window = run_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_totals = {
        "visits_before": count("*").over(preceding_window),
        "delay_before": coalesce(F.sum("delay").over(preceding_window), lit(0)),
        "visits_overall": count("*").over(full_window),
        "delay_overall": F.sum("delay").over(full_window),
    }
    first_visits = (
        visits.withColumns(window_totals)
        .groupBy(*RUN_KEY, "station_id")
        .agg(
            *(
                min_by(name, "stop_sequence").alias(name)
                for name in ["delay", *window_totals]
            )
        )
    )
    delay_after = "sum(delay_overall - delay_before - delay)"
    visits_after = "sum(visits_overall - visits_before - 1)"
    return first_visits.groupBy("agency", "station_id").agg(
        expr("count(*) AS runs"),
        expr("try_divide(sum(delay_before), sum(visits_before)) AS mean_before"),
        expr("avg(delay) AS mean_at"),
        expr(f"try_divide({delay_after}, {visits_after}) AS mean_after"),
    )


def headway_regularity(
    visits: DataFrame, bunching_threshold: int = 2 * SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute bunching counts and the expected wait of a randomly arriving passenger, per route and stop.

    The expected wait is the sum of squared headways divided by twice the sum of headways.
    """
    stop_window = Window.partitionBy(
        *ROUTE_KEY, "direction_id", "stop_id", "archive_date"
    )
    headway_cols = {
        name: col(time_col) - lag(time_col).over(stop_window.orderBy(time_col))
        for name, time_col in [
            ("actual", "actual_seconds"),
            ("scheduled", "planned_seconds"),
        ]
    }
    wait_exprs = (
        f"try_divide(sum(DOUBLE({name}) * {name}), 2 * sum({name})) AS {name}_wait"
        for name in headway_cols
    )
    return (
        visits.filter("route_id IS NOT NULL")
        .withColumns(headway_cols)
        .groupBy(*ROUTE_KEY, "stop_id")
        .agg(
            expr("count(actual) AS gaps"),
            expr(f"count_if(actual <= {bunching_threshold}) AS bunched"),
            *map(expr, wait_exprs),
        )
        .filter("gaps > 0")
    )


def with_interchanges(planned_visits: DataFrame) -> DataFrame:
    """Add an ``interchange`` flag to planned visits at stations served by multiple routes."""
    station_key = [*EDITION_KEY, "station_id"]
    station_routes = planned_visits.select(*station_key, "route_id").distinct()
    station_flags = station_routes.groupBy(*station_key).agg(
        expr("count(route_id) > 1 AS interchange")
    )
    return planned_visits.join(station_flags.filter("interchange"), station_key, "left")


def planned_connections(
    visits: DataFrame, day_key: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Match each ``feeder`` arrival to the first valid ``onward`` departure on a different route.

    ``visits`` must have the ``day_key`` columns, ``trip_id``, ``stop_sequence``, ``route_id``,
    ``station_id``, ``interchange`` and ``planned_seconds``. Both output structs contain the route,
    the planned time and ``extra_cols``.

    To avoid a self-join, each station-hour partition is scanned in reverse time order. The scan
    tracks the next departure and the next one on a different route, which is the fallback when
    the first is on the feeder's own route.
    """
    trip_window = Window.partitionBy(*day_key, "trip_id").orderBy("stop_sequence")
    flagged = visits.filter("route_id IS NOT NULL").withColumns(
        {
            "arrives": lag("stop_sequence").over(trip_window).isNotNull(),
            "goes_on": lead("stop_sequence").over(trip_window).isNotNull(),
            "call": struct("route_id", "planned_seconds", *extra_cols),
            "hour": expr(f"floor(planned_seconds / {SECONDS_PER_HOUR})"),
            "first_fed": expr(
                f"floor((planned_seconds - {MAX_TRANSFER_WAIT_SECONDS}) / {SECONDS_PER_HOUR})"
            ),
            "last_fed": expr(
                f"floor((planned_seconds - {MIN_TRANSFER_SECONDS}) / {SECONDS_PER_HOUR})"
            ),
        }
    )
    events_expr = f"""stack(3,
        arrives, true, hour, planned_seconds + {MIN_TRANSFER_SECONDS},
        goes_on, false, last_fed, planned_seconds,
        goes_on AND first_fed < last_fed, false, first_fed, planned_seconds
    ) AS (takes_part, feeds, hour, at)"""
    station_key = [*day_key, "station_id"]
    events = flagged.filter("interchange").selectExpr(
        *station_key, "trip_id", "stop_sequence", "call", events_expr
    )

    lookahead_window = (
        Window.partitionBy(*station_key, "hour")
        .orderBy(desc("at"), "feeds", desc("trip_id"), desc("stop_sequence"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    departure = expr("IF(feeds, NULL, call)")
    route_change = expr("IF(NOT feeds AND next.route_id != call.route_id, next, NULL)")
    return (
        events.filter("takes_part")
        .withColumn("next", last(departure, ignorenulls=True).over(lookahead_window))
        .withColumn(
            "next_other", last(route_change, ignorenulls=True).over(lookahead_window)
        )
        .filter("feeds")
        .selectExpr(
            *station_key,
            "call AS feeder",
            "IF(next.route_id = call.route_id, next_other, next) AS onward",
        )
        .filter(
            f"onward.planned_seconds - feeder.planned_seconds <= {MAX_TRANSFER_WAIT_SECONDS}"
        )
    )


def missed_transfers(visits: DataFrame) -> DataFrame:
    """Count planned connections and those missed due to delays, per station and route pair."""
    is_missed = (
        f"onward.actual_seconds < feeder.actual_seconds + {MIN_TRANSFER_SECONDS}"
    )
    return (
        planned_connections(visits, AGENCY_DAY_KEY, ["actual_seconds"])
        .groupBy(
            "agency",
            "station_id",
            col("feeder.route_id").alias("from_route"),
            col("onward.route_id").alias("to_route"),
        )
        .agg(count("*").alias("connections"), expr(f"count_if({is_missed}) AS missed"))
    )


def propagated_delays(
    runs: DataFrame, late_start_threshold: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Flag knock-on delays for each run after a vehicle's first of the day.

    A late start is a knock-on delay if the previous run's final delay exceeded the layover.
    ``origin_trip_id`` then identifies the run that started the chain. Days are bucketed by minute
    to avoid skew, because any number of runs may share a placeholder block ID.
    """
    minute = floor(
        seconds_since_midnight("archive_date", "first_time") / SECONDS_PER_MINUTE
    ).alias("minute")
    endpoint_cols = ["first_time", "last_time", "first_delay", "last_delay"]
    block_runs = materialize(
        runs.filter("block_id IS NOT NULL").select(
            *RUN_KEY, "block_id", minute, *endpoint_cols
        )
    )
    block_key = [*AGENCY_DAY_KEY, "block_id"]
    with_previous_value = partial(
        latest_before, group=block_key, block="minute", order=["first_time", "trip_id"]
    )

    run_end = struct("trip_id", "last_time", "last_delay")
    is_knock_on = f"previous.last_delay > greatest(layover, 0) AND first_delay > {late_start_threshold}"
    flagged_runs = (
        with_previous_value(block_runs, value=run_end, name="previous")
        .withColumn("layover", seconds_between("previous.last_time", "first_time"))
        .withColumn("knock_on", expr(is_knock_on))
    )
    with_origin = with_previous_value(
        flagged_runs, value=expr("IF(knock_on, NULL, trip_id)"), name="origin"
    )
    return with_origin.filter("previous IS NOT NULL").selectExpr(
        *RUN_KEY,
        "block_id",
        "previous.trip_id AS previous_trip_id",
        "layover",
        "previous.last_delay AS incoming_delay",
        "first_delay",
        "knock_on",
        "IF(knock_on, origin, NULL) AS origin_trip_id",
    )
