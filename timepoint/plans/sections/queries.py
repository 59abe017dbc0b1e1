"""Queries on vehicle running times between stops."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analytics import running_times
from timepoint.jobs.delays import write_section_delays
from timepoint.keys import STOP_KEY
from timepoint.operators import sections
from timepoint.plans.study import AS_OF, AnalysisContext


def section_delays(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Build the section-delay table: time lost or gained between consecutive observed stops."""
    ctx = AnalysisContext(spark, folder, as_of)
    return write_section_delays(ctx.arrivals, ctx.stop_times, ctx.warehouse(), as_of)


def section_delays_by_sequence(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the delay added on each hop, matching by position so loops and waits don't distort it."""
    return AnalysisContext(spark, folder, as_of).hops()


def worst_sections(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each agency's top ten sections by time lost."""
    ctx = AnalysisContext(spark, folder, as_of)
    section_delay_counts = sections.counted_section_delays(
        ctx.arrivals, ctx.stop_times, as_of
    )
    return running_times.worst_sections(section_delay_counts)


def section_running_times(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare typical and slow running times with the scheduled time, per section and hour."""
    return running_times.hourly_running_times(
        AnalysisContext(spark, folder, as_of).hops()
    )


def section_speeds(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the average speed on each section."""
    ctx = AnalysisContext(spark, folder, as_of)
    return running_times.section_speeds(ctx.hops(), ctx.stops)


def journey_time_reliability(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute actual journey times between pairs of stops and the buffer time passengers need."""
    ctx = AnalysisContext(spark, folder, as_of)
    stop_index = running_times.index_stops(ctx.stop_times)
    visits = ctx.observe(ctx.planned_visits().join(stop_index, STOP_KEY))
    return running_times.journey_reliability(visits, stop_index)
