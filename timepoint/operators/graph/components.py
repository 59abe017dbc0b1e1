"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest seeded hash among those connected to
it within any block. At most three quarters of the nodes remain in expectation, so even a single long
chain takes only a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, min_by, xxhash64

from timepoint.functions.shipping import register_module_by_value
from timepoint.operators.graph.blocks import BLOCK_EDGES, EdgeBlocks, LocalGraph
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)


def connected_components(
    edges: DataFrame,
    network_keys: Sequence[str],
    block_edges: int = BLOCK_EDGES,
    seed: int = 0,
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member. Edge direction is ignored."""
    blocks = EdgeBlocks(
        edges.select(*network_keys, "source", "target"), network_keys, block_edges
    )
    hash_cols = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    root_field = f"root {dict(edges.dtypes)['source']}"
    node_roots = materialize(
        blocks.solve(blocks.edges.withColumns(hash_cols), _find_roots, root_field)
        .groupBy(*network_keys, "node")
        .agg(
            min_by("root", xxhash64(lit(seed), "root")).alias("leader"),
            collect_set("root").alias("roots"),
        )
    )
    leaders = node_roots.drop("roots")
    if node_roots.filter("size(roots) > 1").isEmpty():
        return leaders.withColumnRenamed("leader", "component")

    root_edges = node_roots.selectExpr(
        *network_keys, "leader AS source", "explode(roots) AS node"
    ).distinct()
    contracted = root_edges.join(leaders, [*network_keys, "node"]).selectExpr(
        *network_keys, "source", "leader AS target"
    )
    components = connected_components(
        materialize(contracted.filter("source != target")),
        network_keys,
        block_edges,
        seed + 1,
    )
    resolved = leaders.join(
        components.withColumnRenamed("node", "leader"),
        [*network_keys, "leader"],
        "left",
    )
    return materialize(
        resolved.selectExpr(
            *network_keys, "node", "coalesce(component, leader) AS component"
        )
    )


def _find_roots(graph: LocalGraph) -> list[pa.Array]:
    """Return the lowest-hash node in each node's component, using tree hooking and pointer jumping."""
    hashes = np.empty(len(graph.nodes), np.int64)
    hashes[graph.sources], hashes[graph.targets] = (
        graph.edges["source_lot"],
        graph.edges["target_lot"],
    )
    order = np.argsort(hashes)
    rank = np.argsort(order)
    parent = np.arange(len(order))
    endpoints = rank[np.stack([graph.sources, graph.targets])]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    return [graph.nodes["node"].take(order[parent[rank]])]
