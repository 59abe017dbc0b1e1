"""Operators on deduplicated rows with counts, for results that must preserve duplicates.

Repeated loads can leave any number of duplicates of a row. Sorting them all in one window partition
would bottleneck on a single task, so they are collapsed into a count and expanded again at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, lead, struct

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in a ``copies`` column."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def pair_with_next(
    counted_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lead_cols: Sequence[str],
    keep_last: bool = False,
) -> DataFrame:
    """Pair each row with the next row in its group, as if duplicates were expanded.

    The next row's ``lead_cols`` are returned in the ``next`` struct. Every copy of a row except the
    last is paired with the row itself, and ``copies`` becomes the occurrence count of each pair.
    With ``keep_last``, the final copy in each group is also retained, with a null ``next``.
    """
    current_struct = struct(*lead_cols)
    next_struct = lead(current_struct).over(Window.partitionBy(*group).orderBy(*order))
    passthrough_cols = [name for name in counted_df.columns if name != "copies"]
    return (
        counted_df.withColumns({"following": next_struct, "itself": current_struct})
        .selectExpr(
            *passthrough_cols,
            "stack(2, following, 1L, itself, copies - 1) AS (next, copies)",
        )
        .filter("copies > 0" if keep_last else "next IS NOT NULL AND copies > 0")
    )


def explode_copies(
    counted_df: DataFrame,
    cluster_by: Sequence[str],
    chunk_copies: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``copies`` times, clustering the output by the ``cluster_by`` columns.

    Rows with very large counts are split into chunks so that separate tasks can expand them.
    """
    chunk_index_expr = f"explode(sequence(0, (copies - 1) DIV {chunk_copies})) AS chunk"
    chunk_size_expr = (
        f"CAST(least(copies - chunk * {chunk_copies}, {chunk_copies}) AS INT)"
    )
    return (
        counted_df.selectExpr("*", chunk_index_expr)
        .hint("rebalance", *cluster_by, "chunk")
        .selectExpr("*", f"explode(array_repeat(true, {chunk_size_expr})) AS copy")
        .drop("copies", "chunk", "copy")
    )
