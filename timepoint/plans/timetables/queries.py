"""Queries on the timetable editions and their stops."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analytics import places, timetables
from timepoint.jobs.timetables import write_stop_history
from timepoint.operators import sections, stops
from timepoint.plans.study import AS_OF, AnalysisContext


def scheduled_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scheduled running time between consecutive stops for each trip and edition."""
    return sections.scheduled_sections(AnalysisContext(spark, folder).stop_times)


def timetable_periods(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each edition's validity period and the number of observations it covers."""
    ctx = AnalysisContext(spark, folder, as_of)
    return timetables.timetable_periods(ctx.stop_times, ctx.arrivals, as_of)


def timetable_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check each edition for data quality issues that would cause null, duplicate or incorrect delays."""
    ctx = AnalysisContext(spark, folder)
    return timetables.validate_timetables(ctx.stop_times, ctx.stops)


def timetable_edition_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the trips that each edition adds, removes, reroutes or retimes."""
    return timetables.edition_changes(AnalysisContext(spark, folder).stop_times)


def sequence_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stops whose sequence number within a trip changed between editions."""
    return timetables.sequence_shifts(AnalysisContext(spark, folder).stop_times)


def stop_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Group each edition's trips by their ordered list of stops."""
    return timetables.stop_patterns(AnalysisContext(spark, folder).stop_times)


def audit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows for stops with an inconsistent name, location, type or parent."""
    return stops.audit_stops(AnalysisContext(spark, folder).stops)


def stop_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current record for each stop, with its station and valid coordinates."""
    return stops.stop_directory(AnalysisContext(spark, folder).stops)


def stop_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stop history table: each stop's attributes with their validity periods."""
    ctx = AnalysisContext(spark, folder)
    return write_stop_history(ctx.stops, ctx.warehouse())


def match_stops_across_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each stop to a physical location, matching on name and coordinates rather than ID."""
    return places.match_stops(AnalysisContext(spark, folder).stops)
