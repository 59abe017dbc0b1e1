"""Punctuality reports by day, hour, route, trip, stop and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analytics import punctuality
from timepoint.plans.study import AS_OF, AnalysisContext


def daily_punctuality(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each agency's daily on-time rate and seven-day mean delay."""
    return punctuality.daily_punctuality(
        AnalysisContext(spark, folder, as_of).clean_delays()
    )


def delay_by_weekday_hour(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate each agency's delays by weekday and hour."""
    return punctuality.delay_by_weekday_hour(
        AnalysisContext(spark, folder, as_of).clean_delays()
    )


def unusual_delay_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect days on which an entire agency ran much later or earlier than usual."""
    return punctuality.detect_anomalous_days(
        AnalysisContext(spark, folder, as_of).clean_delays()
    )


def route_punctuality_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up punctuality by route and direction, with subtotals and a grand total."""
    return punctuality.route_rollup(
        AnalysisContext(spark, folder, as_of).visits(routes=True)
    )


def timetable_change_impact(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each route's punctuality before and after every timetable change."""
    return punctuality.timetable_change_impact(
        AnalysisContext(spark, folder, as_of).visits(routes=True)
    )


def trip_run_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each run's first and last delay and the stop with its maximum delay."""
    return AnalysisContext(spark, folder, as_of).runs()


def chronic_late_trips(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find trips that were late on several consecutive runs."""
    return punctuality.late_streaks(AnalysisContext(spark, folder, as_of).visits())


def stop_delay_percentiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute exact delay percentiles for each stop."""
    ctx = AnalysisContext(spark, folder, as_of)
    return punctuality.stop_percentiles(ctx.clean_delays(), ctx.stops)


def stop_delay_outliers(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find delays that are within the global limit but are outliers for their stop."""
    return punctuality.stop_outliers(AnalysisContext(spark, folder, as_of).visits())


def delay_grid_map(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the mean delay per geographic grid cell across all agencies."""
    ctx = AnalysisContext(spark, folder, as_of)
    return punctuality.delay_grid(ctx.clean_delays(), ctx.stops)
