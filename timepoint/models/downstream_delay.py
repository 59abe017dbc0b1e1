"""Predict a run's final delay from its progress so far."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, first, last

from timepoint.functions.clock import SECONDS_PER_MINUTE
from timepoint.keys import VISIT_KEY
from timepoint.models.estimation import Evaluation, evaluate, fit_linear, is_weekend
from timepoint.models.section_losses import SectionLossModel
from timepoint.operators.editions import filter_date_range
from timepoint.operators.visits import run_window, observed_visits
from timepoint.sources.scratch import materialize

_RESIDUAL_CAP = 3 * SECONDS_PER_MINUTE

_FEATURES = {
    "loss_ahead": "loss_ahead",
    "hops_ahead": "hops_ahead",
    "weekend_loss_ahead": "IF(weekend, loss_ahead, 0)",
    "weekend_hops_ahead": "IF(weekend, hops_ahead, 0)",
    # A run that has been slower than expected on earlier sections tends to remain slower.
    "excess_ahead": "excess_so_far * hops_ahead DIV (hops_so_far + 5)",
}


def predict_final_delay(
    arrivals: DataFrame, schedule: DataFrame, holdout_start: date
) -> Evaluation:
    """Predict the run's final delay at each held-out visit except the run's last.

    The prediction is the current delay plus a linear function of the expected time loss on the
    remaining sections and the run's pace so far. The baseline assumes the delay stays constant.
    """
    schedule = materialize(schedule)
    loss_model = SectionLossModel(observed_visits(arrivals, schedule, holdout_start))
    examples = materialize(
        _build_examples(
            observed_visits(arrivals, loss_model.along_trips(schedule), None)
        )
    )

    # Incidents are unpredictable, so clip the residuals to fit the typical run.
    label_sql = f"loss_ahead + {_clip_expr('final_delay - current_delay - loss_ahead')}"
    training = filter_date_range(examples, end=holdout_start).withColumn(
        "change", expr(label_sql)
    )
    predicted_change = fit_linear(training, list(_FEATURES), "change")
    predictions = filter_date_range(examples, start=holdout_start).select(
        *VISIT_KEY,
        "current_delay",
        "final_delay",
        (col("current_delay") + predicted_change).alias("predicted_delay"),
    )
    return evaluate(
        predictions,
        "mean absolute error of the final delay",
        model=expr("abs(predicted_delay - final_delay)"),
        baseline=expr("abs(current_delay - final_delay)"),
    )


def _build_examples(visits: DataFrame) -> DataFrame:
    full_window = run_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    endpoint_cols = {
        f"{prefix}_{name}": agg_func(name).over(full_window)
        for prefix, agg_func in [("first", first), ("final", last)]
        for name in ("position", "delay", "expected_loss")
    }
    excess_sql = "(delay - first_delay) - (expected_loss - first_expected_loss)"
    return (
        visits.withColumns({**endpoint_cols, "weekend": is_weekend()})
        .filter("position < final_position")
        .selectExpr(
            "*",
            "final_expected_loss - expected_loss AS loss_ahead",
            "final_position - position AS hops_ahead",
            "position - first_position AS hops_so_far",
            f"{_clip_expr(excess_sql)} AS excess_so_far",
        )
        .selectExpr(
            *VISIT_KEY,
            "delay AS current_delay",
            "final_delay",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )


def _clip_expr(expression: str) -> str:
    return f"greatest(-{_RESIDUAL_CAP}, least({_RESIDUAL_CAP}, {expression}))"
