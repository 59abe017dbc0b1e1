"""Running times, speeds and journey reliability between stops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from timepoint.functions.geo import haversine_distance
from timepoint.functions.shipping import register_module_by_value
from timepoint.keys import SECTION_KEY, STOP_KEY
from timepoint.operators.cleaning import DELAY_LIMIT
from timepoint.operators.ordering import top_n_per_group
from timepoint.operators.percentiles import exact_percentiles
from timepoint.operators.sizing import deal_by
from timepoint.operators.stops import stop_positions
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Number of rides a task generates per batch.
MAX_RIDES_PER_BATCH = 1 << 19

# A ride is only three numbers, so several fit in the memory of one visit row.
_RIDES_PER_ROW = 4


def worst_sections(
    delay_counts: DataFrame, top_n: int = 10, max_abs_delay: int = DELAY_LIMIT
) -> DataFrame:
    """Return each agency's ``top_n`` sections by total delay, given section delays counted in ``copies``."""
    totals = (
        delay_counts.filter(f"abs(delay) <= {max_abs_delay}")
        .groupBy(*SECTION_KEY)
        .agg(expr("sum(copies) AS hops"), expr("sum(copies * delay) AS total_delay"))
    )
    return top_n_per_group(
        totals, ["agency"], [desc("total_delay"), "o_id", "d_id"], top_n
    ).selectExpr(
        "agency",
        "rank_no",
        "o_id",
        "d_id",
        "hops",
        "total_delay",
        "total_delay / hops AS mean_delay",
    )


def hourly_running_times(hops: DataFrame) -> DataFrame:
    """Compare observed p50 and p85 running times with the scheduled median, per section and hour."""
    section_hour_key = [*SECTION_KEY, "clock_hour"]
    running_times = hops.filter("observed_seconds >= 0").selectExpr(
        *SECTION_KEY,
        "hour(entered_at) AS clock_hour",
        "stack(2, true, observed_seconds, false, scheduled_seconds) AS (observed, seconds)",
    )
    return (
        exact_percentiles(
            running_times, [*section_hour_key, "observed"], "seconds", [50, 85]
        )
        .groupBy(*section_hour_key)
        .agg(
            expr("max(size) AS hops"),
            expr("max_by(p50, observed) AS p50_seconds"),
            expr("max_by(p85, observed) AS p85_seconds"),
            expr("min_by(p50, observed) AS scheduled_p50"),
        )
        .withColumn("shortfall", expr("p50_seconds - scheduled_p50"))
    )


def section_speeds(hops: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each section's speed as its haversine distance divided by its mean running time."""
    sections = (
        hops.filter("observed_seconds > 0")
        .groupBy(*SECTION_KEY)
        .agg(count("*").alias("hops"), avg("observed_seconds").alias("mean_seconds"))
    )
    positions = stop_positions(stops)
    for prefix in ("o", "d"):
        endpoint_positions = positions.toDF(
            "agency", f"{prefix}_id", f"{prefix}_lat", f"{prefix}_lon"
        )
        sections = sections.join(endpoint_positions, ["agency", f"{prefix}_id"])
    with_distance = sections.withColumn(
        "metres", haversine_distance("o_lat", "o_lon", "d_lat", "d_lon")
    )
    return with_distance.selectExpr(
        *SECTION_KEY,
        "hops",
        "metres",
        "mean_seconds",
        "3.6 * metres / mean_seconds AS speed_kmh",
    )


def index_stops(stop_times: DataFrame) -> DataFrame:
    """Assign each timetable stop a unique ``stop_no`` surrogate key and materialize the result."""
    stops = stop_times.select(*STOP_KEY).distinct()
    return materialize(stops.withColumn("stop_no", monotonically_increasing_id()))


def journey_reliability(visits: DataFrame, stop_index: DataFrame) -> DataFrame:
    """Compute the median ride time and buffer time (p95 - p50) per origin-destination pair.

    A ride goes from any stop of a run to any later stop, so trip length bounds the rides per run.
    Rides are generated within the run's partition and shuffled once, as an array of durations per stop pair.
    Given their volume, they are keyed by the ``stop_no`` in ``visits``; stop IDs are joined back at the end.
    """
    visit_struct = struct(
        "stop_sequence", "stop_no", "planned_seconds", "actual_seconds"
    )
    # This key order stores a trip's runs, which share the same stop pairs, next to each other.
    runs = visits.groupBy("agency", "trip_id", "archive_date").agg(
        sort_array(collect_list(visit_struct)).alias("calls")
    )
    runs = materialize(
        runs.select("calls.stop_no", "calls.planned_seconds", "calls.actual_seconds")
    )
    (pair_count,) = runs.selectExpr(
        "coalesce(sum(size(stop_no) * (size(stop_no) - 1L)) DIV 2, 0)"
    ).first()
    pair_durations = runs.mapInArrow(
        _collect_ride_durations,
        "o_no long, d_no long, durations array<long>, scheduled long",
    )
    rides = (
        deal_by(pair_durations, ["o_no", "d_no"], pair_count // _RIDES_PER_ROW)
        .selectExpr(
            "o_no", "d_no", "scheduled", "posexplode(durations) AS (place, seconds)"
        )
        .withColumn("scheduled", expr("IF(place = 0, scheduled, 0)"))
    )
    return (
        exact_percentiles(
            rides, ["o_no", "d_no"], "seconds", [50, 95], {"scheduled": "sum"}
        )
        .join(
            stop_index.selectExpr("agency", "stop_id AS o_id", "stop_no AS o_no"),
            "o_no",
        )
        .join(stop_index.selectExpr("stop_id AS d_id", "stop_no AS d_no"), "d_no")
        .selectExpr(
            *SECTION_KEY,
            "size AS journeys",
            "scheduled / size AS mean_scheduled",
            "p50 AS p50_seconds",
            "p95 AS p95_seconds",
            "p95 - p50 AS buffer_seconds",
        )
    )


def _collect_ride_durations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process runs in chunks, yielding ride ``durations`` and total ``scheduled`` time per stop pair."""
    for batch in batches:
        stops, planned, actual = (
            column.flatten().to_numpy().astype(np.int64) for column in batch.columns
        )
        run_lengths = batch["stop_no"].value_lengths().to_numpy()
        visit_idx, (unique_stops, stops) = np.arange(len(stops)), np.unique(
            stops, return_inverse=True
        )
        remaining_stops = np.repeat(np.cumsum(run_lengths), run_lengths) - visit_idx - 1
        for chunk in np.split(
            visit_idx,
            np.flatnonzero(np.diff(np.cumsum(remaining_stops) // MAX_RIDES_PER_BATCH))
            + 1,
        ):
            counts = remaining_stops[chunk]
            origin_idx = np.repeat(chunk, counts)
            dest_idx = (
                origin_idx
                + 1
                + np.arange(len(origin_idx))
                - np.repeat(np.cumsum(counts) - counts, counts)
            )
            is_valid_ride = (stops[origin_idx] != stops[dest_idx]) & (
                actual[origin_idx] <= actual[dest_idx]
            )
            origin_idx = origin_idx[is_valid_ride]
            dest_idx = dest_idx[is_valid_ride]
            pair_keys = stops[origin_idx] * len(unique_stops) + stops[dest_idx]
            durations = actual[dest_idx] - actual[origin_idx]
            sort_order = np.argsort(pair_keys)
            group_starts = np.flatnonzero(np.diff(pair_keys[sort_order], prepend=-1))
            origins, destinations = np.divmod(
                pair_keys[sort_order[group_starts]], len(unique_stops)
            )
            offsets = pa.array(np.append(group_starts, len(sort_order)), pa.int32())
            yield pa.record_batch(
                {
                    "o_no": unique_stops[origins],
                    "d_no": unique_stops[destinations],
                    "durations": pa.ListArray.from_arrays(
                        offsets, durations[sort_order]
                    ),
                    "scheduled": np.add.reduceat(
                        (planned[dest_idx] - planned[origin_idx])[sort_order],
                        group_starts,
                    ),
                }
            )
