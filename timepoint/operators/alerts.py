"""Alerts for runs that a feed predicts to be late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, struct, try_element_at

from timepoint.functions.clock import (
    DEFAULT_ZONE,
    epoch_to_local_time,
    seconds_since_midnight,
)
from timepoint.keys import TRIP_KEY
from timepoint.operators.cleaning import DELAY_LIMIT
from timepoint.operators.editions import join_in_force, with_end_date
from timepoint.operators.realtime import valid_stop_updates
from timepoint.operators.visits import LATE_THRESHOLD_SECONDS


def earliest_scheduled_times(stop_times: DataFrame) -> DataFrame:
    """Return each trip's edition validity period and ``times``, a map of stop sequence to earliest arrival."""
    trip_times = (
        stop_times.filter("stop_sequence IS NOT NULL")
        .groupBy(*TRIP_KEY, "stop_sequence")
        .agg(F.min("arrival_time").alias("planned_seconds"))
        .groupBy(*TRIP_KEY)
        .agg(
            map_from_entries(
                collect_list(struct("stop_sequence", "planned_seconds"))
            ).alias("times")
        )
    )
    return with_end_date(trip_times, stop_times)


def late_predictions(
    entities: DataFrame,
    schedule: DataFrame,
    late_threshold: int = LATE_THRESHOLD_SECONDS,
    max_delay: int = DELAY_LIMIT,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return the entities' late predictions, excluding delays above ``max_delay`` as feed errors.

    Entities are joined to the schedule before their stop updates are exploded, to avoid shuffling those rows.
    """
    predictions = valid_stop_updates(
        join_in_force(entities, schedule, ["agency", "trip_id"])
    )
    delay = seconds_since_midnight(
        "archive_date", epoch_to_local_time("epoch", zone)
    ) - try_element_at("times", "stop_sequence")
    return predictions.withColumn("predicted_delay", delay).filter(
        f"predicted_delay > {late_threshold} AND predicted_delay <= {max_delay}"
    )
