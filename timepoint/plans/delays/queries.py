"""Queries that build the delay tables and diagnose missing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.analytics import diagnostics
from timepoint.jobs import delays as jobs
from timepoint.operators import cleaning
from timepoint.operators.visits import ROUTE_COLUMNS
from timepoint.plans.study import AS_OF, STATION_AGENCY, STATION_PREFIX, AnalysisContext


def stop_delays(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each vehicle's delay at each observed stop, using the timetable in effect that day."""
    ctx = AnalysisContext(spark, folder, as_of)
    return jobs.write_delays(ctx.arrivals, ctx.stop_times, ctx.warehouse(), as_of)


def clean_delays(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    limit: int = cleaning.DELAY_LIMIT,
) -> DataFrame:
    """Return the stored delays, excluding invalid rows, first and last stops, and outliers."""
    ctx = AnalysisContext(spark, folder, as_of)
    warehouse = ctx.warehouse()
    jobs.write_delays(ctx.arrivals, ctx.stop_times, warehouse, as_of)
    return jobs.write_clean_delays(warehouse, limit)


def station_delays(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    station_agency: str = STATION_AGENCY,
    station_prefix: str = STATION_PREFIX,
) -> DataFrame:
    """Return all uncleaned delays for the trips that serve the given station."""
    ctx = AnalysisContext(spark, folder, as_of)
    return jobs.write_station_delays(
        ctx.delays(), ctx.stop_times, ctx.warehouse(), station_agency, station_prefix
    )


def visit_facts(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Build the visit table: one valid delay per observed stop, including first and last stops."""
    ctx = AnalysisContext(spark, folder, as_of)
    return jobs.write_visits(ctx.arrivals, ctx.stop_times, ctx.warehouse(), as_of)


def route_delays(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return every visit with its route, direction and vehicle block."""
    visits = AnalysisContext(spark, folder, as_of).visits(routes=True)
    return visits.select(*tables.VISITS.columns, *ROUTE_COLUMNS)


def null_delay_causes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the causes of null delays per agency and day."""
    ctx = AnalysisContext(spark, folder, as_of)
    return diagnostics.null_delay_causes(ctx.arrivals, ctx.stop_times, as_of)


def cleaning_funnel(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the delay rows removed by each cleaning rule, per agency."""
    return cleaning.cleaning_funnel(AnalysisContext(spark, folder, as_of).delays())


def stale_edition_days(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the feed still used the previous timetable edition, per agency and day."""
    ctx = AnalysisContext(spark, folder)
    return diagnostics.stale_edition_days(ctx.arrivals, ctx.stop_times)


def repair_stale_edition_delays(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Repair the days on which a feed used the previous edition and return the stored delays."""
    ctx = AnalysisContext(spark, folder, as_of)
    warehouse = ctx.warehouse()
    jobs.write_delays(ctx.arrivals, ctx.stop_times, warehouse, as_of)
    return jobs.repair_stale_days(ctx.arrivals, ctx.stop_times, warehouse, as_of)


def missing_agency_days(spark: SparkSession, folder: str) -> DataFrame:
    """List the days missing from each agency's history, flagging partially loaded days."""
    return diagnostics.missing_agency_days(AnalysisContext(spark, folder).arrivals)


def unobserved_trips(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find scheduled trips that have no observations and are therefore missing from the delays."""
    ctx = AnalysisContext(spark, folder, as_of)
    return diagnostics.unobserved_trips(
        ctx.arrivals, ctx.stop_times, ctx.trips, ctx.service_days, as_of
    )


def repair_midnight_delays(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return corrected delays for late-night stops that incorrectly appear a day late."""
    return diagnostics.repair_midnight_delays(
        AnalysisContext(spark, folder, as_of).known_delays()
    )


def fill_missing_arrivals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate arrival times at stops that a run passed without being observed."""
    ctx = AnalysisContext(spark, folder, as_of)
    return diagnostics.fill_missing_arrivals(ctx.visits(), ctx.planned_visits())
