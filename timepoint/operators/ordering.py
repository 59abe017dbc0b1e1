"""Scalable top-N, row numbering and previous-value lookups within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    last,
    max_by,
    row_number,
    struct,
    when,
)

from timepoint.functions import ColumnOrName


def top_n_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit within each task before the shuffle, so skewed groups stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("rank_no", rank).filter(f"rank_no <= {n}")


def first_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(frame, group, order, 1).drop("rank_no")


def nulls_last(*columns: str) -> list[ColumnOrName]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def with_row_number(
    frame: DataFrame, group: Sequence[str], block: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 0-based row number per group as ``name``, without sorting a whole group in one task.

    The ``block`` column must range-partition the sort order: every row of a lower block precedes
    every row of a higher one. Rows are numbered within each block, then offset by the row count
    of the preceding blocks. ``frame`` is scanned twice.
    """
    keys = [*group, block]
    rows_before = F.sum("count").over(Window.partitionBy(*group).orderBy(block)) - col(
        "count"
    )
    offsets = (
        frame.groupBy(*keys).count().select(*keys, rows_before.alias("rows_before"))
    )
    return (
        frame.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .join(offsets, keys)
        .withColumn(name, expr(f"rows_before + {name} - 1"))
        .drop("rows_before")
    )


def latest_before(
    frame: DataFrame,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among the group's preceding rows.

    ``block`` range-partitions the sort order as in :func:`with_row_number`. A row with no preceding
    value in its own block falls back to the last value from earlier blocks. ``frame`` is scanned twice.
    """

    def last_preceding(column: ColumnOrName, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    keys = [*group, block]
    last_per_block = frame.groupBy(*keys).agg(
        max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
    )
    fallback = last_preceding(name, Window.partitionBy(*group).orderBy(block)).alias(
        "carried"
    )
    return (
        frame.withColumn(
            name, last_preceding(value, Window.partitionBy(*keys).orderBy(*order))
        )
        .join(last_per_block.select(*keys, fallback), keys)
        .withColumn(name, coalesce(name, "carried"))
        .drop("carried")
    )
