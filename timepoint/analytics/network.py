"""Graph analytics on the observed network: links, reachability, centrality and slow corridors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit

from timepoint.functions.clock import SECONDS_PER_HOUR, add_seconds
from timepoint.keys import AGENCY_DAY_KEY, SECTION_KEY
from timepoint.operators.graph.components import connected_components
from timepoint.operators.graph.pagerank import pagerank
from timepoint.operators.graph.reach import earliest_reach
from timepoint.operators.ordering import first_per_group
from timepoint.operators.percentiles import exact_percentiles
from timepoint.operators.sections import hops
from timepoint.sources.scratch import materialize

_LINK_KEY = ["agency", "source", "target"]


def station_hops(visits: DataFrame) -> DataFrame:
    """Return hops between different stations with non-negative durations. ``visits`` needs ``station_id``."""
    all_hops = hops(visits, place="station_id", kept=["actual_seconds"])
    return all_hops.filter("observed_seconds >= 0 AND o_id != d_id").selectExpr(
        *AGENCY_DAY_KEY,
        "o_id AS source",
        "d_id AS target",
        "actual_seconds AS departs",
        "observed_seconds AS seconds",
        "xxhash64(trip_id) AS strand",
    )


def station_links(hop_edges: DataFrame) -> DataFrame:
    """Aggregate :func:`station_hops` into directed links with hop counts and median running times."""
    return _build_links(hop_edges).selectExpr(
        "agency",
        "source AS from_station",
        "target AS to_station",
        "weight AS hops",
        "seconds AS median_seconds",
    )


def fastest_times_from_hub(hop_edges: DataFrame) -> DataFrame:
    """Compute shortest-path times from each agency's busiest station, using median link running times."""
    links = materialize(_build_links(hop_edges))
    hubs = _find_hubs(links)
    start_nodes = hubs.selectExpr("agency", "hub_id AS node", "0 AS time")
    time_independent_links = links.withColumn("departs", lit(None).cast("long"))
    reached = earliest_reach(time_independent_links, start_nodes, ["agency"]).join(
        hubs, "agency"
    )
    return reached.selectExpr(
        "agency", "node AS station_id", "hub_id", "time AS ride_seconds"
    )


def earliest_arrivals_from_hub(
    hop_edges: DataFrame, departure_seconds: int = 7 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute each day's earliest arrival at every station reachable from the hub."""
    hop_edges = materialize(hop_edges)
    days = hop_edges.select(*AGENCY_DAY_KEY).distinct()
    hubs = materialize(
        days.join(_find_hubs(hop_edges.withColumn("weight", lit(1))), "agency")
    )
    start_nodes = hubs.selectExpr(
        *AGENCY_DAY_KEY, "hub_id AS node", f"{departure_seconds} AS time"
    )
    reached = earliest_reach(
        hop_edges.filter(f"departs >= {departure_seconds}"), start_nodes, AGENCY_DAY_KEY
    )
    return reached.join(hubs, AGENCY_DAY_KEY).select(
        *AGENCY_DAY_KEY,
        col("node").alias("station_id"),
        "hub_id",
        add_seconds("archive_date", "time").alias("earliest_time"),
    )


def station_importance(hop_edges: DataFrame) -> DataFrame:
    """Compute each station's PageRank within its agency, weighting links by hop count."""
    ranks = pagerank(materialize(_build_links(hop_edges).drop("seconds")), ["agency"])
    return ranks.selectExpr("agency", "node AS station_id", "rank AS importance")


def slow_corridors(
    stop_hops: DataFrame, min_hops: int = 10, delay_threshold: int = 20
) -> DataFrame:
    """Group sections with a mean delay above ``delay_threshold`` into corridors connected by shared stops."""
    slow_sections = materialize(
        stop_hops.groupBy(*SECTION_KEY)
        .agg(count("*").alias("hops"), F.sum("delay").alias("total_delay"))
        .filter(f"hops >= {min_hops} AND total_delay > {delay_threshold} * hops")
    )
    components = connected_components(
        slow_sections.select(*SECTION_KEY).toDF(*_LINK_KEY), ["agency"]
    )
    with_components = materialize(
        slow_sections.join(
            components.withColumnRenamed("node", "o_id"), ["agency", "o_id"]
        )
    )
    corridors = with_components.groupBy("agency", "component").agg(
        F.min(least("o_id", "d_id")).alias("corridor_id"),
        count("*").alias("corridor_sections"),
        F.sum("total_delay").alias("corridor_delay"),
    )
    return with_components.join(corridors, ["agency", "component"]).select(
        *SECTION_KEY, "corridor_id", "corridor_sections", "corridor_delay"
    )


def _build_links(hop_edges: DataFrame) -> DataFrame:
    """Aggregate hops into links. ``strand`` is the minimum trip hash, which keeps a route's links together."""
    link_stats = exact_percentiles(
        hop_edges, _LINK_KEY, "seconds", [50], {"strand": "min"}
    )
    return link_stats.selectExpr(
        *_LINK_KEY, "size AS weight", "p50 AS seconds", "strand"
    )


def _find_hubs(edges: DataFrame) -> DataFrame:
    """Return the station with the most departures for each agency."""
    departures = edges.groupBy("agency", "source").agg(
        F.sum("weight").alias("departures")
    )
    busiest = first_per_group(departures, ["agency"], [desc("departures"), "source"])
    return busiest.selectExpr("agency", "source AS hub_id")
