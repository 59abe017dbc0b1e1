"""Run-level models fitted on run summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from timepoint.functions.clock import seconds_between
from timepoint.keys import ROUTE_KEY, RUN_KEY
from timepoint.models.estimation import Evaluation, ShrunkenMeans, evaluate, is_weekend
from timepoint.operators.editions import filter_date_range
from timepoint.operators.visits import LATE_THRESHOLD_SECONDS
from timepoint.sources.scratch import materialize

_RISK_LEVELS = [
    ["agency", "weekend"],
    [*ROUTE_KEY, "weekend"],
    ["agency", "trip_id"],
    ["agency", "trip_id", "weekend", "allowed_seconds"],
]


def predict_late_runs(runs: DataFrame, holdout_start: date) -> Evaluation:
    """Predict the probability that each held-out run ends late, using features known before departure.

    The estimate is the trip's historical late rate on similar days, shrunk towards the route and
    agency rates. The baseline predicts the overall late rate for every run.
    """
    examples = materialize(
        runs.select(
            *RUN_KEY,
            "route_id",
            is_weekend().alias("weekend"),
            seconds_between("first_time", "last_time").alias("allowed_seconds"),
            (col("last_delay") > LATE_THRESHOLD_SECONDS).cast("int").alias("late"),
        )
    )
    risk_model = ShrunkenMeans(
        filter_date_range(examples, end=holdout_start),
        "late",
        _RISK_LEVELS,
        strength=10,
    )
    predictions = risk_model.estimate(
        filter_date_range(examples, start=holdout_start), "late_probability"
    )
    label = col("ended_late").cast("int")
    return evaluate(
        predictions.selectExpr(*RUN_KEY, "late = 1 AS ended_late", "late_probability"),
        "Brier score of ending late",
        model=(col("late_probability") - label) ** 2,
        baseline=(risk_model.overall - label) ** 2,
    )


def fit_carryover(runs: DataFrame) -> DataFrame:
    """Fit a per-route linear regression of a run's last delay on its first delay.

    Sums use exact decimals, so a zero-variance delay yields null rather than floating-point noise.
    """
    delay_pairs = runs.filter("route_id IS NOT NULL AND visits >= 2").selectExpr(
        *ROUTE_KEY,
        "CAST(first_delay AS DECIMAL(9)) AS x",
        "CAST(last_delay AS DECIMAL(9)) AS y",
    )
    moment_exprs = [
        f"DOUBLE(count(*) * sum({a} * {b}) - sum({a}) * sum({b})) AS {a}{b}"
        for a, b in ("xx", "xy", "yy")
    ]
    agg_exprs = [
        "count(*) AS runs",
        "DOUBLE(sum(x)) AS x",
        "DOUBLE(sum(y)) AS y",
        *moment_exprs,
    ]
    return (
        delay_pairs.groupBy(*ROUTE_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *ROUTE_KEY,
            "runs",
            "try_divide(xy, xx) AS slope",
            "(y - try_divide(xy, xx) * x) / runs AS intercept",
            "try_divide(xy * xy, xx * yy) AS r_squared",
        )
    )
