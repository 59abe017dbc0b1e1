"""Exact percentiles of integer values, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute each group's ``size``, the ``mean`` of ``value_col`` and a ``p<N>`` column per percentile.

    The Nth percentile is the smallest value with at least N percent of the rows at or below it.
    ``extra_aggs`` maps additional columns to ``sum``, ``min`` or ``max``, computed in the same pass.

    Rows are pre-aggregated into a histogram before any shuffle. Only the histogram is sorted, and
    for durations in seconds its size is bounded by the time range rather than the row count.
    """
    extra_exprs = [
        f"{function}({name}) AS {name}" for name, function in (extra_aggs or {}).items()
    ]
    histogram = df.groupBy(*group, value_col).agg(
        *map(expr, ["count(*) AS frequency", *extra_exprs])
    )
    window = Window.partitionBy(*group).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("frequency").over(running_window),
            "size": F.sum("frequency").over(full_window),
        }
    )
    agg_exprs = [
        "sum(frequency) AS size",
        f"sum({value_col} * frequency) / sum(frequency) AS mean",
        *extra_exprs,
        *(
            f"min(IF(at_or_below * 100 >= size * {p}, {value_col}, NULL)) AS p{p}"
            for p in percentiles
        ),
    ]
    return cumulative.groupBy(*group).agg(*map(expr, agg_exprs))
