"""Approximate queries that accept a known error margin in exchange for bounded size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.analytics import sketches
from timepoint.plans.study import AS_OF, AnalysisContext


def approx_delay_quantiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each agency's approximate median and tail delays over its full history."""
    return sketches.delay_quantiles(
        AnalysisContext(spark, folder, as_of).clean_delays()
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trip and visit counts per feed and week from stored daily sketches."""
    ctx = AnalysisContext(spark, folder)
    coverage_table = ctx.warehouse()[tables.DAILY_COVERAGE]
    coverage_table.replace(sketches.daily_coverage(ctx.arrivals))
    return sketches.weekly_coverage(coverage_table.read())


def frequent_slow_sections(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find sections that account for a large share of their agency's delay events."""
    return sketches.frequent_delay_sections(
        AnalysisContext(spark, folder, as_of).hops()
    )


def sample_trip_runs(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Take a reproducible 10% sample of each agency's runs, keeping all rows of each sampled run."""
    return sketches.sample_runs(AnalysisContext(spark, folder).arrivals, seed=seed)
