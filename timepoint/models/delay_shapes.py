"""K-means clustering of trips by their delay profile over a run."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import count, expr, row_number

from timepoint.operators.visits import run_window
from timepoint.sources.scratch import materialize

QUARTERS = ["q1", "q2", "q3", "q4"]

# Stop once the fraction of reassigned trips and the relative drop in inertia are both at most this.
_CONVERGENCE_THRESHOLD = 0.02


def quarter_profiles(visits: DataFrame) -> DataFrame:
    """Return each trip's mean delay per quarter of a run, using runs with at least four visits."""
    window = run_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_visits = visits.withColumns(
        {"place": row_number().over(window) - 1, "length": count("*").over(full_window)}
    )
    quarter_means = (
        expr(f"avg(IF(4 * place DIV length = {index}, delay, NULL)) AS {quarter}")
        for index, quarter in enumerate(QUARTERS)
    )
    return (
        indexed_visits.filter("length >= 4")
        .groupBy("agency", "trip_id")
        .agg(*quarter_means)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, most_steps: int = 1000
) -> DataFrame:
    """Assign a ``cluster_id`` to each profile using k-means.

    Starts with one cluster and repeatedly splits the one with the highest inertia (sum of squared
    distances), which avoids random initialization and also replaces empty clusters. Returns fewer
    than ``num_clusters`` clusters only if there are too few distinct profiles. Raises
    ``RuntimeError`` if it does not converge within ``most_steps`` iterations.
    """
    profiles = materialize(profiles)
    prev_centroids = centroids = [[0.0] * len(QUARTERS)]
    prev_inertia = math.inf
    for _ in range(most_steps):
        stats = _compute_cluster_stats(profiles, centroids, prev_centroids)
        if not stats:
            break
        inertia = sum(sum(cluster.scatter) for cluster in stats)
        reassigned_ratio = sum(cluster.moved for cluster in stats) / sum(
            cluster.size for cluster in stats
        )
        converged = (
            reassigned_ratio <= _CONVERGENCE_THRESHOLD
            and inertia >= (1 - _CONVERGENCE_THRESHOLD) * prev_inertia
        )
        if converged and len(stats) == len(prev_centroids):
            break
        prev_centroids = centroids
        centroids = [cluster.mean for cluster in stats]
        prev_inertia = inertia
        if len(stats) < num_clusters and inertia > 0:
            centroids = _split_highest_variance_cluster(stats)
            prev_inertia = math.inf
    else:
        raise RuntimeError(f"k-means has not settled after {most_steps} steps")
    return profiles.withColumn("cluster_id", _nearest_centroid(prev_centroids))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    sq_dist_sql = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(QUARTERS)
    )
    distances_sql = f"transform(array({centroids_sql}), (centre, number) -> struct({sq_dist_sql} AS gap, number AS id))"
    return expr(f"array_min({distances_sql}).id")


def _compute_cluster_stats(
    profiles: DataFrame, centroids: list[list[float]], prev_centroids: list[list[float]]
) -> list[Row]:
    """Collect statistics per non-empty cluster, including reassignments since ``prev_centroids``."""
    assigned = profiles.withColumns(
        {
            "id": _nearest_centroid(centroids),
            "previous_id": _nearest_centroid(prev_centroids),
        }
    )
    stats = assigned.groupBy("id").agg(
        expr("count(*) AS size"),
        expr("count_if(id != previous_id) AS moved"),
        expr(f"array({', '.join(f'avg({name})' for name in QUARTERS)}) AS mean"),
        expr(
            f"array({', '.join(f'var_pop({name}) * count(*)' for name in QUARTERS)}) AS scatter"
        ),
    )
    return sorted(stats.collect())


def _split_highest_variance_cluster(stats: list[Row]) -> list[list[float]]:
    """Return the centroids, splitting the highest-inertia one by a small offset on its highest-variance axis."""
    *others, to_split = sorted(stats, key=lambda cluster: sum(cluster.scatter))
    offset = np.zeros(len(QUARTERS))
    offset[np.argmax(to_split.scatter)] = (
        math.sqrt(max(to_split.scatter) / to_split.size) / 100
    )
    split_centroids = [(to_split.mean + sign * offset).tolist() for sign in (-1, 1)]
    return [*(cluster.mean for cluster in others), *split_centroids]
