"""Weighted PageRank, formulated as a linear system (Del Corso, Gullì and Romani, 2005).

Each node starts with one unit of mass and propagates the damped fraction of all mass it receives
along its outgoing edges. Its rank is its share of the total accumulated mass. Dangling nodes need no
special handling: the final normalisation accounts for uniform teleportation from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from timepoint.functions.shipping import register_module_by_value
from timepoint.operators.graph.blocks import BLOCK_EDGES, EdgeBlocks, LocalGraph
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)


def pagerank(
    edges: DataFrame,
    network_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-3,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from edges with a ``weight``. Ranks sum to 1 per network.

    ``tolerance`` bounds the relative error of each rank: once no node's residual mass exceeds it,
    further propagation can increase any node's mass by at most that fraction.
    """
    out_weights = edges.groupBy(*network_keys, "source").agg(
        F.sum("weight").alias("outgoing")
    )
    share = col("weight") / col("outgoing") * damping
    blocks = EdgeBlocks(edges, network_keys, block_edges)
    transitions = blocks.edges.join(out_weights, [*network_keys, "source"]).withColumn(
        "share", share
    )
    gains = union_all(list(_iter_rank_gains(blocks, transitions, tolerance)))
    node_mass = gains.groupBy(*network_keys, "node").agg(expr("1 + sum(gain) AS mass"))
    totals = node_mass.groupBy(*network_keys).agg(F.sum("mass").alias("total"))
    return node_mass.join(totals, blocks.network).selectExpr(
        *network_keys, "node", "mass / total AS rank"
    )


def _iter_rank_gains(
    blocks: EdgeBlocks, transitions: DataFrame, tolerance: float
) -> Iterator[DataFrame]:
    """Yield the mass gained in each iteration until convergence.

    Each block propagates its own residual plus the mass its nodes received in other blocks.
    """
    node_keys = [*blocks.network, "source"]
    solver = partial(_propagate_mass, tolerance=tolerance)
    solver_input = transitions.withColumn("inflow", lit(1.0))
    while True:
        gains = materialize(
            blocks.solve(solver_input, solver, "gain double", "rest double")
        )
        yield gains
        block_gains = gains.withColumnRenamed("node", "source")
        totals = block_gains.groupBy(*node_keys).agg(
            F.sum("gain").alias("overall"),
            expr("sum(gain) + max(rest - gain) AS waiting"),
        )
        if totals.filter(col("waiting") > tolerance).isEmpty():
            return
        inflows = block_gains.join(totals, node_keys).selectExpr(
            *node_keys, "block", "overall - gain + rest AS inflow"
        )
        solver_input = transitions.join(inflows, [*node_keys, "block"])


def _propagate_mass(graph: LocalGraph, tolerance: float) -> list[pa.Array]:
    """Propagate the inflow along the edges and return each node's gained and residual mass."""
    shares = graph.edges["share"].to_numpy()
    residual, gained = np.zeros((2, len(graph.nodes)))
    residual[graph.sources] = graph.edges["inflow"].to_numpy()
    while residual.max() > tolerance:
        residual = np.bincount(
            graph.targets, residual[graph.sources] * shares, len(residual)
        )
        gained += residual
    return [pa.array(gained), pa.array(residual)]
