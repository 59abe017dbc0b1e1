"""Vectorized dynamic time warping (DTW) for batches of short curves."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from timepoint.functions import ColumnOrName
from timepoint.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def dtw_distances(curve: ColumnOrName, references: Sequence[Sequence[float]]) -> Column:
    """Return an array of DTW distances from ``curve`` to a few reference curves. All curves must be non-empty.

    The distance is the minimum sum of absolute differences over a warping path that starts at both
    first points, ends at both last points, and advances one or both curves by one point per step.
    """

    def compute_distances(curves: pd.Series) -> pd.Series:
        lengths = curves.map(len).to_numpy()
        padded = np.zeros((len(curves), lengths.max()))
        padded[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
            curves.to_list()
        )
        return pd.Series(
            list(
                np.column_stack(
                    [_batch_dtw(padded, lengths, reference) for reference in references]
                )
            )
        )

    return pandas_udf(compute_distances, "array<double>")(curve)


def _batch_dtw(
    padded: np.ndarray, lengths: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Compute the DTW distance from each padded curve to ``reference``.

    ``cost[j]`` is the cost of aligning each curve's first j points with the reference points processed so far.
    """
    cost = np.full((padded.shape[1] + 1, len(padded)), np.inf)
    cost[0] = 0
    for point in reference:
        min_prev_cost = np.minimum(cost[:-1], cost[1:])
        cost[0] = np.inf
        for j, difference in enumerate(np.abs(padded.T - point)):
            cost[j + 1] = difference + np.minimum(min_prev_cost[j], cost[j])
    return cost[lengths, np.arange(len(padded))]
