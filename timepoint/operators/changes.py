"""Diff two snapshots of a table to produce a delta to store and corrections to publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    bool_or,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    max_by,
    min_by,
)

from timepoint.keys import VISIT_KEY

_CHANGE_KIND_EXPR = "CASE WHEN old_time IS NULL THEN 'inserted' WHEN new_time IS NULL THEN 'withdrawn' ELSE 'updated' END"


def differences(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of each changed key with their ``before`` and ``after`` counts.

    ``withdrawn`` flags deleted keys. A single shuffle by key covers both the aggregation and the comparison.
    """
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    row_counts = (
        combined.repartition(*key_cols)
        .groupBy(*old_df.columns)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
    )
    key_flags = {
        "differs": bool_or(expr("before != after")),
        "withdrawn": bool_and(expr("after = 0")),
    }
    flagged = row_counts.withColumns(
        {
            name: flag.over(Window.partitionBy(*key_cols))
            for name, flag in key_flags.items()
        }
    )
    return flagged.filter("differs").drop("differs")


def as_delta(diff: DataFrame) -> DataFrame:
    """Return the rows to merge into the old table by key to produce the new table."""
    copies = explode_outer(array_repeat(lit(True), col("after").cast("int")))
    return (
        diff.filter("after > 0 OR withdrawn")
        .withColumn("copy", copies)
        .drop("before", "after", "copy")
    )


def arrival_corrections(diff: DataFrame) -> DataFrame:
    """Derive each visit's ``old_time``, ``new_time`` and ``change_kind`` from the :func:`differences` of arrivals."""
    agg_exprs = (
        expr(f"max(IF({count_col} > 0, actual_arrival_time, NULL)) AS {alias}")
        for count_col, alias in (("before", "old_time"), ("after", "new_time"))
    )
    return _with_change_kind(diff.groupBy(*VISIT_KEY).agg(*agg_exprs))


def net_corrections(corrections: DataFrame, after_batch_id: int = -1) -> DataFrame:
    """Return the net correction per visit for batches after ``after_batch_id``, dropping any that cancel out."""
    later_batches = corrections.filter(col("batch_id") > after_batch_id)
    agg_exprs = min_by("old_time", "batch_id").alias("old_time"), max_by(
        "new_time", "batch_id"
    ).alias("new_time")
    return _with_change_kind(later_batches.groupBy(*VISIT_KEY).agg(*agg_exprs))


def _with_change_kind(visit_times: DataFrame) -> DataFrame:
    return visit_times.filter("NOT old_time <=> new_time").withColumn(
        "change_kind", expr(_CHANGE_KIND_EXPR)
    )
