"""Estimate a vehicle's expected time loss along a trip from per-section averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag

from timepoint.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE
from timepoint.keys import SECTION_KEY, TRIP_KEY
from timepoint.models.estimation import ShrunkenMeans
from timepoint.operators.sections import hops

# Clip outliers: a larger loss or gain on one hop indicates an incident or bad data.
_LOSS_CAP = 5 * SECONDS_PER_MINUTE
_SHRINKAGE_LEVELS = [
    ["agency"],
    SECTION_KEY,
    [*SECTION_KEY, "scheduled_seconds"],
    [*SECTION_KEY, "scheduled_seconds", "hour"],
]


class SectionLossModel:
    """Model of the expected time loss on a section, given its scheduled running time and the hour."""

    def __init__(self, visits: DataFrame):
        examples = hops(visits, kept=["planned_seconds"]).selectExpr(
            *SECTION_KEY,
            "scheduled_seconds",
            f"planned_seconds DIV {SECONDS_PER_HOUR} AS hour",
            f"greatest(-{_LOSS_CAP}, least({_LOSS_CAP}, delay)) AS loss",
        )
        self._means = ShrunkenMeans(examples, "loss", _SHRINKAGE_LEVELS, strength=5)

    def along_trips(self, calls: DataFrame) -> DataFrame:
        """Add the cumulative ``expected_loss`` since the trip's first call, in whole seconds.

        ``calls`` are timetable rows with ``planned_seconds``. Rows that share a stop sequence
        within a trip get the same value.
        """
        trip_window = Window.partitionBy(*TRIP_KEY).orderBy(
            "stop_sequence", "planned_seconds", "stop_id"
        )
        prev_seconds = lag("planned_seconds").over(trip_window)
        sections = calls.withColumns(
            {
                "moved_on": lag("stop_sequence").over(trip_window)
                < col("stop_sequence"),
                "o_id": lag("stop_id").over(trip_window),
                "d_id": col("stop_id"),
                "scheduled_seconds": col("planned_seconds") - prev_seconds,
                "hour": floor(prev_seconds / SECONDS_PER_HOUR),
            }
        )
        section_loss = expr("IF(moved_on, BIGINT(round(loss)), 0)")
        estimates = self._means.estimate(sections, "loss")
        return estimates.select(
            *calls.columns, F.sum(section_loss).over(trip_window).alias("expected_loss")
        )
