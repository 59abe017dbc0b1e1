"""Punctuality metrics by day, hour, route, trip, stop and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lag,
    unix_date,
    weekday,
)

from timepoint.functions.clock import SECONDS_PER_HOUR, seconds_since_midnight
from timepoint.keys import AGENCY_DAY_KEY, ROUTE_KEY, RUN_KEY, STOP_KEY, VISIT_KEY
from timepoint.operators.percentiles import exact_percentiles
from timepoint.operators.stops import stop_directory, stop_positions
from timepoint.operators.visits import EARLY_THRESHOLD_SECONDS, LATE_THRESHOLD_SECONDS


def punctuality_aggregates() -> list[Column]:
    """Return the additive ``delay`` aggregates from which means and shares are derived."""
    return [
        expr("count(*) AS visits"),
        expr(f"count_if(delay < {EARLY_THRESHOLD_SECONDS}) AS early"),
        expr(f"count_if(delay > {LATE_THRESHOLD_SECONDS}) AS late"),
        expr("sum(delay) AS total_delay"),
    ]


def daily_punctuality(delays: DataFrame) -> DataFrame:
    """Compute the on-time share and seven-day rolling mean delay per agency and day."""
    daily_totals = delays.groupBy(*AGENCY_DAY_KEY).agg(
        *punctuality_aggregates(), F.max("delay").alias("max_delay")
    )
    # Window partitions stay small: each agency has one row per day.
    week_window = (
        Window.partitionBy("agency")
        .orderBy(unix_date("archive_date"))
        .rangeBetween(-6, 0)
    )
    rolling_mean = F.sum("total_delay").over(week_window) / F.sum("visits").over(
        week_window
    )
    return daily_totals.withColumn("mean_delay_7d", rolling_mean).selectExpr(
        *AGENCY_DAY_KEY,
        "visits",
        "early",
        "late",
        "(visits - early - late) / visits AS on_time_share",
        "total_delay / visits AS mean_delay",
        "max_delay",
        "mean_delay_7d",
    )


def delay_by_weekday_hour(delays: DataFrame) -> DataFrame:
    """Aggregate delay by weekday (Monday is 1) and scheduled hour. Hours past midnight continue from 24."""
    hour = floor(
        seconds_since_midnight("archive_date", "arrival_time") / SECONDS_PER_HOUR
    ).cast("int")
    bucketed = delays.withColumns(
        {"weekday_no": weekday("archive_date") + 1, "service_hour": hour}
    )
    bucket_key = ["agency", "weekday_no", "service_hour"]
    return _with_means_and_shares(
        bucketed.groupBy(*bucket_key).agg(*punctuality_aggregates()), bucket_key
    )


def route_rollup(visits: DataFrame) -> DataFrame:
    """Roll up punctuality by direction, route, agency and grand total. ``grain`` identifies the level."""
    rollup_cols = [*ROUTE_KEY, "direction_id"]
    # A run has one route and direction, so pre-aggregating by run avoids a distinct count per level.
    runs = visits.groupBy(*RUN_KEY, "route_id", "direction_id").agg(
        *punctuality_aggregates()
    )
    grain = """CASE grouping_id() WHEN 0 THEN 'direction' WHEN 1 THEN 'route'
               WHEN 3 THEN 'agency' ELSE 'total' END AS grain"""
    totals = runs.rollup(*rollup_cols).agg(
        expr(grain),
        expr("sum(visits) AS visits"),
        expr("count(*) AS runs"),
        expr("sum(total_delay) / sum(visits) AS mean_delay"),
        expr("sum(visits - early - late) / sum(visits) AS on_time_share"),
    )
    return totals.select(
        "grain", *rollup_cols, "visits", "runs", "mean_delay", "on_time_share"
    )


def timetable_change_impact(visits: DataFrame) -> DataFrame:
    """Compare each route's punctuality in a timetable edition with the previous edition it ran in."""
    route_edition_key = [*ROUTE_KEY, "start_date"]
    totals = (
        visits.filter("route_id IS NOT NULL")
        .groupBy(*route_edition_key)
        .agg(*punctuality_aggregates())
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("start_date")
    lag_cols = {
        f"previous_{name}": lag(name).over(route_window)
        for name in ("start_date", "visits", "mean_delay", "late_share")
    }
    with_previous = _with_means_and_shares(totals, route_edition_key).withColumns(
        lag_cols
    )
    return with_previous.filter("previous_start_date IS NOT NULL")


def detect_anomalous_days(delays: DataFrame, mad_threshold: int = 4) -> DataFrame:
    """Find days whose median delay is an outlier for the agency.

    Outliers are more than ``mad_threshold`` median absolute deviations from the median of the daily medians.
    """
    # Window partitions stay small: each agency has one row per day.
    median_template = "BIGINT(percentile_disc(0.5) WITHIN GROUP (ORDER BY {}) OVER (PARTITION BY agency))"
    deviation = "abs(day_median - usual_median)"
    return (
        exact_percentiles(delays, AGENCY_DAY_KEY, "delay", [50])
        .selectExpr(
            *AGENCY_DAY_KEY,
            "p50 AS day_median",
            f"{median_template.format('p50')} AS usual_median",
        )
        .selectExpr("*", f"greatest({median_template.format(deviation)}, 1) AS spread")
        .filter(f"{deviation} > {mad_threshold} * spread")
    )


def late_streaks(visits: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs of a trip that were each late on average."""
    agency_trip_key = ["agency", "trip_id"]
    is_late = expr(f"total_delay > {LATE_THRESHOLD_SECONDS} * visits")
    trip_window = Window.partitionBy(*agency_trip_key).orderBy("archive_date")
    return (
        visits.groupBy(*RUN_KEY)
        .agg(*punctuality_aggregates())
        .withColumn("good_runs_so_far", count_if(~is_late).over(trip_window))
        .filter(is_late)
        .groupBy(*agency_trip_key, "good_runs_so_far")
        .agg(
            F.min("archive_date").alias("first_date"),
            F.max("archive_date").alias("last_date"),
            count("*").alias("runs"),
            expr("sum(total_delay) / sum(visits) AS mean_delay"),
        )
        .filter(f"runs >= {min_runs}")
        .drop("good_runs_so_far")
    )


def stop_percentiles(delays: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per stop and join the stop's current name."""
    stop_delays = delays.filter("stop_id IS NOT NULL")
    return (
        exact_percentiles(stop_delays, STOP_KEY, "delay", [50, 85, 95])
        .join(stop_directory(stops), STOP_KEY, "left")
        .selectExpr(
            *STOP_KEY,
            "stop_name",
            "size AS visits",
            "mean AS mean_delay",
            "p50",
            "p85",
            "p95",
        )
    )


def stop_outliers(
    visits: DataFrame, min_visits: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find visits whose delay is over ``iqr_multiplier`` interquartile ranges outside their stop's quartiles."""
    tukey_fences = (
        exact_percentiles(visits, STOP_KEY, "delay", [25, 75])
        .filter(f"size >= {min_visits}")
        .selectExpr(
            *STOP_KEY,
            f"p25 - {iqr_multiplier} * (p75 - p25) AS low_fence",
            f"p75 + {iqr_multiplier} * (p75 - p25) AS high_fence",
        )
    )
    outliers = visits.join(tukey_fences, STOP_KEY).filter(
        "delay < low_fence OR delay > high_fence"
    )
    return outliers.select(*VISIT_KEY, "stop_id", "delay", "low_fence", "high_fence")


def delay_grid(
    delays: DataFrame, stops: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate delay by latitude/longitude grid cell across all agencies."""
    cell_key = ["lat_cell", "lon_cell"]
    cell_totals = (
        delays.groupBy(*STOP_KEY)
        .agg(*punctuality_aggregates())
        .join(stop_positions(stops), STOP_KEY)
        .withColumn("lat_cell", expr(f"INT(floor(stop_lat * {cells_per_degree}))"))
        .withColumn("lon_cell", expr(f"INT(floor(stop_lon * {cells_per_degree}))"))
        .groupBy(*cell_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("visits", "late", "total_delay")),
            count("*").alias("stop_count"),
            count_distinct("agency").alias("agency_count"),
        )
    )
    return _with_means_and_shares(cell_totals, cell_key, "stop_count", "agency_count")


def _with_means_and_shares(
    totals: DataFrame, keys: list[str], *count_cols: str
) -> DataFrame:
    return totals.selectExpr(
        *keys,
        "visits",
        *count_cols,
        "total_delay / visits AS mean_delay",
        "late / visits AS late_share",
    )
