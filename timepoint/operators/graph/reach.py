"""Shortest paths in static and timetable-based networks."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, min_by, struct, xxhash64

from timepoint.functions.shipping import register_module_by_value
from timepoint.operators.graph.blocks import BLOCK_EDGES, EdgeBlocks, LocalGraph
from timepoint.operators.sizing import deal_by
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import RollingCheckpoint, ScratchDir

register_module_by_value(__name__)

_TIME_SENTINEL = 2**62
_TIME_COLUMNS = ("departs", "seconds")


def earliest_reach(
    edges: DataFrame,
    origins: DataFrame,
    network_keys: Sequence[str],
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Compute the earliest arrival ``time`` at each reachable ``node``.

    ``origins`` has a ``node`` and ``time`` for each starting point. An edge's duration is
    ``seconds``. If ``departs`` is null, the edge can be traversed as soon as its source is reached;
    otherwise it departs only at that time. Negative durations are allowed, but negative cycles are not.
    """
    initial_aggs = map(
        expr, ["BIGINT(min(time)) AS time", "true AS new", "BIGINT(NULL) AS finder"]
    )
    known = RollingCheckpoint(origins.groupBy(*network_keys, "node").agg(*initial_aggs))
    with ScratchDir(edges.sparkSession) as scratch:
        blocks = EdgeBlocks(
            scratch.hold(_group_edges_by_link(edges, network_keys)),
            network_keys,
            block_edges,
            "size(seconds)",
        )
        source_blocks = scratch.hold(
            blocks.edges.selectExpr(*network_keys, "source AS node", "block").distinct()
        )
        while True:
            pending = (
                known.rows.filter("new")
                .join(source_blocks, [*network_keys, "node"])
                .filter("NOT block <=> finder")
            )
            active = scratch.hold(pending.select(*network_keys, "block").distinct())
            if active.isEmpty():
                return known.rows.drop("new", "finder")
            known.advance(partial(_expand_frontier, blocks, active))


def _group_edges_by_link(edges: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Collect distinct parallel edges into one row per link, so node ids aren't shuffled for every edge.

    ``departs`` and ``seconds`` become arrays, and each link takes the minimum ``strand`` of its edges.
    """
    link_keys = [*network_keys, "source", "target"]
    strand = F.min("strand") if "strand" in edges.columns else xxhash64(*link_keys)
    return (
        deal_by(edges, link_keys, edges.count())
        .groupBy(*link_keys)
        .agg(
            collect_set(struct("departs", "seconds")).alias("edges"),
            strand.alias("strand"),
        )
        .select(
            *link_keys,
            "strand",
            *(
                col(f"edges.{name}").cast("array<long>").alias(name)
                for name in _TIME_COLUMNS
            ),
        )
    )


def _expand_frontier(
    blocks: EdgeBlocks, active: DataFrame, known: DataFrame
) -> DataFrame:
    """Search the ``active`` blocks and merge the results into the ``known`` arrival times.

    Improved times are flagged as ``new``. ``finder`` is the block that found the time, which doesn't
    need to process it again.
    """
    seeds = known.selectExpr(
        *blocks.network, "node AS source", "time AS reached", "new"
    )
    seeded = blocks.edges.join(active, active.columns, "left_semi").join(
        seeds, [*blocks.network, "source"], "left"
    )
    is_improved = expr(f"min(time) < min(nvl2(block, {_TIME_SENTINEL}, time)) AS new")
    return (
        union_all([known, blocks.solve(seeded, _dijkstra, "time long")])
        .groupBy(*blocks.network, "node")
        .agg(
            F.min("time").alias("time"),
            is_improved,
            min_by("block", "time").alias("finder"),
        )
        .filter(f"time < {_TIME_SENTINEL}")
    )


def _dijkstra(graph: LocalGraph) -> list[pa.Array]:
    """Run Dijkstra's algorithm, requeuing a node whenever its arrival time improves."""
    departs, seconds = (
        pc.list_flatten(graph.edges[name]).fill_null(_TIME_SENTINEL).to_numpy()
        for name in _TIME_COLUMNS
    )
    source_times = (
        graph.edges["reached"].cast(pa.int64()).fill_null(_TIME_SENTINEL).to_numpy()
    )
    edge_counts = pc.list_value_length(graph.edges["seconds"]).to_numpy()
    sources = np.repeat(graph.sources, edge_counts)
    targets = np.repeat(graph.targets, edge_counts)
    order = np.argsort(sources)
    edge_offsets = np.searchsorted(
        sources[order], np.arange(len(graph.nodes) + 1)
    ).tolist()
    edges = list(
        zip(*(values[order].tolist() for values in (targets, departs, seconds)))
    )
    best_times = np.full(len(graph.nodes), _TIME_SENTINEL)
    best_times[graph.sources] = source_times
    best_times = best_times.tolist()

    frontier = np.unique(graph.sources[graph.edges["new"].fill_null(False).to_numpy()])
    queue = sorted((best_times[node], node) for node in frontier.tolist())
    while queue:
        time, node = heapq.heappop(queue)
        if time > best_times[node]:
            continue
        for target, departure, duration in edges[
            edge_offsets[node] : edge_offsets[node + 1]
        ]:
            start_time = time if departure == _TIME_SENTINEL else departure
            if start_time >= time and start_time + duration < best_times[target]:
                best_times[target] = start_time + duration
                heapq.heappush(queue, (best_times[target], target))
    return [pa.array(best_times, pa.int64())]
