"""Cluster routes by daily delay profile, using dynamic time warping (DTW) to allow for shifted peaks.

Time-warped curves have no mean, so each cluster is represented by one of its routes, the medoid. Medoids
are found by local search with distance-weighted sampling (Lattanzi and Sohler, 2019): any route may be
sampled as a candidate, with poorly represented routes the most likely, and every combination of current
medoids and candidates is scored exactly over all routes.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from timepoint.functions.warping import dtw_distances
from timepoint.keys import ROUTE_KEY
from timepoint.sources.scratch import materialize

_NUM_CANDIDATES = 6
# The search stops once an iteration reduces the total distance by less than this fraction.
_MIN_RELATIVE_IMPROVEMENT = 0.03


def hourly_delay_curves(visits: DataFrame) -> DataFrame:
    """Return each route's ``curve``: its mean delay for each hour of the day that has visits."""
    return (
        visits.filter("route_id IS NOT NULL")
        .groupBy(*ROUTE_KEY, expr("planned_seconds DIV 3600 % 24 AS hour"))
        .agg(avg("delay").alias("delay"))
        .groupBy(*ROUTE_KEY)
        .agg(sort_array(collect_list(struct("hour", "delay")))["delay"].alias("curve"))
    )


def cluster_curves(
    curves: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each route to its nearest medoid and add the ``distance`` to it."""
    curves = materialize(curves)
    medoids = _select_medoids(curves, num_clusters, seed)
    medoid_keys = array(
        *(array(lit(medoid.agency), lit(medoid.route_id)) for medoid in medoids)
    )
    # Different curves can be at distance 0, so match on the route key first to assign each medoid to itself.
    nearest_sql = """centres[coalesce(nullif(array_position(centres, array(agency, route_id)), 0),
                                  array_position(distances, array_min(distances))) - 1]"""
    with_distances = curves.withColumns(
        {
            "centres": medoid_keys.cast("array<array<string>>"),
            "distances": dtw_distances("curve", [medoid.curve for medoid in medoids]),
        }
    )
    return with_distances.withColumn("centre", expr(nearest_sql)).selectExpr(
        *ROUTE_KEY,
        "curve",
        "centre[0] AS centre_agency",
        "centre[1] AS centre_route_id",
        "array_min(distances) AS distance",
    )


def _select_medoids(curves: DataFrame, num_clusters: int, seed: int) -> list[Row]:
    medoids, cost = [], math.inf
    weighted = curves.withColumn("distance", lit(1.0))
    for iteration_seed in itertools.count(seed):
        candidates = _sample_candidates(weighted, iteration_seed)
        if not candidates:
            break
        pool = [*medoids, *candidates]
        distances = dtw_distances("curve", [route.curve for route in pool])
        with_distances = materialize(curves.withColumn("distances", distances))
        subset, new_cost = _best_medoid_subset(with_distances, len(pool), num_clusters)
        medoids = [pool[index] for index in subset]
        if new_cost >= cost * (1 - _MIN_RELATIVE_IMPROVEMENT):
            break
        cost = new_cost
        medoid_distances = array(*(col("distances")[index] for index in subset))
        weighted = with_distances.withColumn("distance", array_min(medoid_distances))
    return medoids


def _sample_candidates(weighted: DataFrame, seed: int) -> list[Row]:
    """Sample a few routes with distinct curves, with probability proportional to their distance."""
    uniform = f"(pmod(xxhash64({seed}, agency, route_id), {2**52}) + 1) / {2**52}"
    return (
        weighted.filter("distance > 0")
        .groupBy("curve")
        .agg(
            expr(
                f"min(struct(-ln({uniform}) / distance AS ticket, agency, route_id)) AS drawn"
            )
        )
        .select("drawn.*", "curve")
        .orderBy("ticket", *ROUTE_KEY)
        .take(_NUM_CANDIDATES)
    )


def _best_medoid_subset(
    with_distances: DataFrame, pool_size: int, num_clusters: int
) -> tuple[list[int], float]:
    """Return the pool indices of the medoids that minimize the total distance over all routes, and that total."""
    subsets = list(
        itertools.combinations(range(pool_size), min(num_clusters, pool_size))
    )
    subsets_sql = ", ".join(
        f"array({', '.join(map(str, subset))})" for subset in subsets
    )
    distances_sql = ", ".join(
        f"distances[choice[{position}]]" for position in range(len(subsets[0]))
    )
    best_index, cost = (
        with_distances.selectExpr(
            "distances", f"posexplode(array({subsets_sql})) AS (number, choice)"
        )
        .groupBy("number")
        .agg(expr(f"sum(array_min(array({distances_sql}))) AS total"))
        .orderBy("total", "number")
        .first()
    )
    return list(subsets[best_index]), cost
