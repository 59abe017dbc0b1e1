"""Queries on how delays affect stations, headways, connections and subsequent trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analytics import service
from timepoint.plans.study import AS_OF, AnalysisContext
from timepoint.sources.scratch import materialize


def station_approach_delays(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the delay of runs before, at and after each station."""
    return service.station_approaches(
        AnalysisContext(spark, folder, as_of).visits(stations=True)
    )


def headway_regularity(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure bunching and passenger waiting time per route and stop."""
    return service.headway_regularity(
        AnalysisContext(spark, folder, as_of).visits(routes=True)
    )


def missed_transfers(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how often a planned connection between two routes at a station was missed due to delays."""
    ctx = AnalysisContext(spark, folder, as_of)
    planned = materialize(ctx.planned_visits(routes=True, stations=True))
    return service.missed_transfers(ctx.observe(service.with_interchanges(planned)))


def knock_on_delays(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Trace late starts back through the vehicle's earlier trips to where the delay originated."""
    return service.propagated_delays(AnalysisContext(spark, folder, as_of).runs())
