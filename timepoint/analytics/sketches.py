"""Bounded-size approximate summaries and deterministic sampling of historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_sub,
    expr,
    from_json,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    weekday,
    xxhash64,
)

from timepoint.functions.clock import SECONDS_PER_MINUTE
from timepoint.keys import AGENCY_DAY_KEY, RUN_KEY

# A theta sketch of 2**14 hashes is exact up to that cardinality, with a typical error of 0.8% above it.
# Unlike HyperLogLog, its estimate doesn't depend on input order.
SKETCH_BITS = 14
_BUCKET_BITS = 14


def delay_quantiles(delays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 delay per agency, with a rank error of at most ``rank_error``."""
    quantiles = percentile_approx("delay", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        delays.groupBy("agency")
        .agg(count("*").alias("visits"), quantiles.alias("found"))
        .selectExpr(
            "agency", "visits", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def daily_coverage(arrivals: DataFrame) -> DataFrame:
    """Build mergeable theta sketches of the distinct ``trips`` and ``visits`` observed per agency and day."""
    return arrivals.groupBy(*AGENCY_DAY_KEY).agg(
        theta_sketch_agg(xxhash64("trip_id"), SKETCH_BITS).alias("trips"),
        theta_sketch_agg(xxhash64("trip_id", "stop_sequence"), SKETCH_BITS).alias(
            "visits"
        ),
    )


def weekly_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and visits per agency and week by merging the daily sketches."""
    week_start = date_sub("archive_date", weekday("archive_date")).alias("week_start")
    return daily_sketches.groupBy("agency", week_start).agg(
        count("*").alias("observed_days"),
        theta_sketch_estimate(theta_union_agg("trips", SKETCH_BITS)).alias(
            "trip_estimate"
        ),
        theta_sketch_estimate(theta_union_agg("visits", SKETCH_BITS)).alias(
            "visit_estimate"
        ),
    )


def frequent_delay_sections(
    hops: DataFrame, min_share: float = 0.02, delay_threshold: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Find heavy hitters: sections with at least ``min_share`` of their agency's delayed hops.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is sized
    to keep the error below a quarter of ``min_share``, and the cutoff is three quarters of
    ``min_share``, so sections below half of ``min_share`` are never returned.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    delayed_hops = hops.filter(f"delay > {delay_threshold}").selectExpr(
        "agency", "to_json(array(o_id, d_id)) AS section"
    )
    top_sections = delayed_hops.groupBy("agency").agg(
        count("*").alias("agency_holdups"),
        expr(f"approx_top_k(section, {top_k}, {num_counters}) AS sections"),
    )
    return (
        top_sections.selectExpr("*", "inline(sections) AS (section, holdup_estimate)")
        .filter(col("holdup_estimate") >= 0.75 * min_share * col("agency_holdups"))
        .withColumn("ends", from_json("section", "array<string>"))
        .selectExpr(
            "agency",
            "ends[0] AS o_id",
            "ends[1] AS d_id",
            "holdup_estimate",
            "agency_holdups",
        )
    )


def sample_runs(
    arrivals: DataFrame, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Sample exactly ``ceil(runs / downsample_factor)`` runs per agency and return their distinct arrivals.

    Each run key is hashed with the seed and the lowest hashes are selected, so the sample doesn't
    depend on row order, duplicates or partitioning. Filtering arrivals requires only the cutoff,
    which is found by counting runs per hash-prefix bucket and sorting only the bucket in which
    the sample size is reached.
    """
    sort_key = struct(
        xxhash64(lit(seed), *RUN_KEY).alias("draw"), "archive_date", "trip_id"
    )
    bucket = shiftright("ticket.draw", 64 - _BUCKET_BITS)
    runs = (
        arrivals.select(*RUN_KEY)
        .distinct()
        .withColumn("ticket", sort_key)
        .withColumn("lot", bucket)
    )
    agency_window = Window.partitionBy("agency")
    sample_size = ceil(F.sum("count").over(agency_window) / downsample_factor)
    preceding_count = F.sum("count").over(agency_window.orderBy("lot")) - col("count")
    selected_buckets = (
        runs.groupBy("agency", "lot")
        .count()
        .withColumn("places_left", sample_size - preceding_count)
        .filter("places_left > 0")
    )
    cutoffs = (
        runs.join(selected_buckets.filter("places_left < count"), ["agency", "lot"])
        .withColumn("place", row_number().over(agency_window.orderBy("ticket")))
        .filter("place = places_left")
        .selectExpr("agency", "lot", "ticket AS last_winner")
    )
    sampled_arrivals = (
        arrivals.withColumn("ticket", sort_key)
        .withColumn("lot", bucket)
        .join(
            selected_buckets.join(cutoffs, ["agency", "lot"], "left"), ["agency", "lot"]
        )
        .filter("last_winner IS NULL OR ticket <= last_winner")
    )
    return sampled_arrivals.select(*arrivals.columns).distinct()
