"""Partition sizing based on row counts.

Adaptive query execution sizes tasks by compressed input bytes. Transit data compresses well and is often shuffled
as arrays, so a task sized that way would hold millions of rows once they are exploded and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """Return the number of tasks needed for each to sort its share of ``rows`` in memory."""
    return ceil(rows / ROWS_PER_TASK)


def deal_by(frame: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition ``frame`` by ``keys``, sizing partitions for the number of ``rows`` it represents.

    If one task per core is enough, Spark chooses the partition count.
    """
    num_partitions = tasks_for(rows)
    if num_partitions <= frame.sparkSession.sparkContext.defaultParallelism:
        return frame.repartition(*keys)
    return frame.repartition(num_partitions, *keys)
