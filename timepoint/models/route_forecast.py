"""Forecast each route's daily mean delay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, max_by, median

from timepoint.keys import ROUTE_KEY
from timepoint.models.estimation import Evaluation, evaluate, is_weekend
from timepoint.operators.editions import filter_date_range
from timepoint.sources.scratch import materialize

# Weight of the all-routes prior, in equivalent days of a route's own data.
_COMMON_PATTERN_DAYS = 4


def forecast_route_delay(visits: DataFrame, holdout_start: date) -> Evaluation:
    """Forecast the mean delay on held-out days for every route with training data.

    The forecast is a weighted average of the route's median for the day type (weekday or weekend)
    and a prior: its overall median scaled by the all-routes ratio for that day type. Medians are
    robust to outliers such as storms and incidents. The baseline repeats the route's last training day.
    """
    daily_delays = materialize(
        visits.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY, "archive_date")
        .agg(expr("sum(delay) / count(*) AS mean_delay"))
        .withColumn("weekend", is_weekend())
    )
    training = filter_date_range(daily_delays, end=holdout_start)
    route_stats = training.groupBy(*ROUTE_KEY).agg(
        median("mean_delay").alias("level"),
        max_by("mean_delay", "archive_date").alias("latest"),
    )
    day_type_stats = training.groupBy(*ROUTE_KEY, "weekend").agg(
        median("mean_delay").alias("own"), count("*").alias("own_days")
    )
    ratios = (
        day_type_stats.join(route_stats, ROUTE_KEY)
        .groupBy("weekend")
        .agg(expr("try_divide(sum(round(abs(own))), sum(round(abs(level)))) AS ratio"))
    )
    weighted_prior_sql = f"{_COMMON_PATTERN_DAYS} * level * coalesce(ratio, 1)"
    forecasts = (
        filter_date_range(daily_delays, start=holdout_start)
        .join(route_stats, ROUTE_KEY)
        .join(day_type_stats, [*ROUTE_KEY, "weekend"], "left")
        .join(
            broadcast(ratios), "weekend", "left"
        )  # Safe to broadcast: at most two rows
        .fillna(0, ["own", "own_days"])
        .selectExpr(
            *ROUTE_KEY,
            "archive_date",
            "mean_delay",
            f"(own_days * own + {weighted_prior_sql}) / (own_days + {_COMMON_PATTERN_DAYS}) AS forecast_delay",
            "latest AS baseline",
        )
    )
    return evaluate(
        forecasts,
        "mean absolute error of the daily mean delay",
        model=expr("abs(forecast_delay - mean_delay)"),
        baseline=expr("abs(baseline - mean_delay)"),
    )
