"""Queries that train models on the visits. Predictive models log their error on the holdout period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from timepoint.models import (
    day_profiles,
    delay_shapes,
    downstream_delay,
    retiming,
    route_forecast,
    runs,
)
from timepoint.operators.editions import filter_date_range
from timepoint.plans.study import AS_OF, HOLDOUT_PERIOD, AnalysisContext
from timepoint.sources.scratch import materialize


def predict_downstream_delay(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Predict the final delay of each holdout run from each of its stops."""
    ctx = AnalysisContext(spark, folder, as_of)
    arrivals = filter_date_range(ctx.arrivals, end=as_of)
    planned = ctx.planned_visits()
    return downstream_delay.predict_final_delay(
        arrivals, planned, as_of - holdout
    ).predictions


def predict_late_runs(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Predict the pre-departure probability that each holdout run ends over five minutes late."""
    return runs.predict_late_runs(
        AnalysisContext(spark, folder, as_of).runs(), as_of - holdout
    ).predictions


def forecast_route_delay(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Return each route's forecast and actual mean delay on the holdout days."""
    visits = AnalysisContext(spark, folder, as_of).visits(routes=True)
    return route_forecast.forecast_route_delay(visits, as_of - holdout).predictions


def delay_carryover_fit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate how much of a run's initial delay carries over to its end, per route."""
    return runs.fit_carryover(AnalysisContext(spark, folder, as_of).runs())


def cluster_delay_shapes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Group trips into five clusters by how delay accumulates along the run."""
    profiles = delay_shapes.quarter_profiles(
        AnalysisContext(spark, folder, as_of).visits()
    )
    return delay_shapes.cluster_profiles(profiles)


def cluster_route_day_profiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Group routes into four clusters by hourly delay profile, allowing for time-shifted peaks."""
    curves = day_profiles.hourly_delay_curves(
        AnalysisContext(spark, folder, as_of).visits(routes=True)
    )
    return day_profiles.cluster_curves(curves)


def propose_retimed_timetable(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    holdout: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Propose a more punctual edition, effective ``as_of``, that keeps layovers and connections feasible."""
    ctx = AnalysisContext(spark, folder, as_of)
    visits = materialize(ctx.visits())
    training_visits = filter_date_range(visits, end=as_of - holdout)
    proposal = materialize(
        retiming.propose_timetable(
            training_visits, ctx.stop_times, ctx.trips, ctx.stops, as_of
        )
    )
    retiming.on_time_shares(filter_date_range(visits, start=as_of - holdout), proposal)
    return proposal
