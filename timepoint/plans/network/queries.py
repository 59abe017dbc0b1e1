"""Queries on each agency's network graph, built from observed runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analytics import network
from timepoint.plans.study import AS_OF, AnalysisContext


def station_links(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the directed links between stations, with their traffic and typical running time."""
    return network.station_links(_load_station_hops(spark, folder, as_of))


def fastest_times_from_hub(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the shortest typical in-vehicle time from the busiest station to every other station."""
    return network.fastest_times_from_hub(_load_station_hops(spark, folder, as_of))


def earliest_arrivals_from_hub(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each day's earliest arrival at each station for a passenger leaving the hub at 07:00."""
    return network.earliest_arrivals_from_hub(_load_station_hops(spark, folder, as_of))


def station_importance(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each station's centrality in its agency's vehicle flow graph."""
    return network.station_importance(_load_station_hops(spark, folder, as_of))


def slow_corridors(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Find corridors of adjacent sections that consistently add delay, as candidates for bus priority."""
    return network.slow_corridors(AnalysisContext(spark, folder, as_of).hops())


def _load_station_hops(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return network.station_hops(
        AnalysisContext(spark, folder, as_of).visits(stations=True)
    )
