"""Shared estimators (shrunken means and linear regression) and holdout evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, weekday

from timepoint.sources.scratch import materialize

logger = logging.getLogger(__name__)


def is_weekend(date_col: str = "archive_date") -> Column:
    return weekday(date_col) >= 5


class ShrunkenMeans:
    """Hierarchical group means of an integer target, each shrunk towards its parent level's estimate.

    ``levels`` lists the grouping keys from coarse to fine. The parent estimate acts as a prior worth
    ``strength`` examples, so sparse groups are smoothed and unseen groups fall back to it.
    """

    def __init__(
        self,
        examples: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        strength: int,
    ):
        keys = list(dict.fromkeys(key for level in levels for key in level))
        self._levels = levels
        self._strength = strength
        self._cells = materialize(
            examples.groupBy(*keys).agg(
                F.sum(target_col).alias("total"), count("*").alias("seen")
            )
        )
        self.overall = (
            self._cells.selectExpr("sum(total) / sum(seen)").first()[0] or 0.0
        )

    def estimate(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate for each row as ``output_col``."""
        rows = rows.withColumn(output_col, lit(self.overall))
        shrunken_mean = expr(
            f"(total + {self._strength} * {output_col}) / (seen + {self._strength})"
        )
        for level in self._levels:
            level_totals = self._cells.groupBy(*level).agg(
                F.sum("total").alias("total"), F.sum("seen").alias("seen")
            )
            joined = rows.join(level_totals, list(level), "left").fillna(
                0, ["total", "seen"]
            )
            rows = joined.withColumn(output_col, shrunken_mean).drop("total", "seen")
        return rows


def fit_linear(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit least squares in one pass using the normal equations and return the prediction column."""
    product_exprs = [
        f"sum(DOUBLE({a}) * {b})"
        for a in feature_cols
        for b in [*feature_cols, label_col]
    ]
    sums = np.array(
        [total or 0.0 for total in examples.selectExpr(*product_exprs).first()]
    )
    normal_equations = sums.reshape(len(feature_cols), -1)
    weights, *_ = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )
    return sum(
        (col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        lit(0.0),
    )


@dataclass(frozen=True)
class Evaluation:
    """Holdout predictions with the mean errors of the model and a naive baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def evaluate(
    predictions: DataFrame, metric_name: str, model: Column, baseline: Column
) -> Evaluation:
    """Materialize the predictions, then average and log the per-row ``model`` and ``baseline`` errors.

    Any column named ``baseline`` is used only for the comparison and is dropped from the result.
    """
    predictions = materialize(predictions)
    errors = predictions.agg(avg(model), avg(baseline)).first()
    logger.info("%s on the held-out days: model %s, baseline %s", metric_name, *errors)
    return Evaluation(predictions.drop("baseline"), *errors)
