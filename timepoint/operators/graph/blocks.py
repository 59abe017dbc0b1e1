"""Partition graphs into task-sized blocks of edges and run a local solver on each block."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from timepoint.functions.shipping import register_module_by_value
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

BLOCK_EDGES = 100_000

# Small blocks are batched to about this many edges and solved as one disconnected graph.
_EDGES_PER_BUNDLE = 10_000


class LocalGraph:
    """In-memory graph passed to a solver, with nodes indexed from 0."""

    def __init__(self, edges: pa.Table, keys: list[str]):
        endpoints = pa.concat_tables(
            pa.table(edges.select([*keys, endpoint]).columns, [*keys, "node"])
            for endpoint in ("source", "target")
        )
        node_ids = np.zeros(len(endpoints), dtype=np.int64)
        for column in endpoints.columns:
            encoded = column.combine_chunks().dictionary_encode()
            combined = node_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
            _, first_indices, node_ids = np.unique(
                combined, return_index=True, return_inverse=True
            )
        self.edges = edges
        self.nodes = endpoints.take(first_indices)
        self.sources, self.targets = np.split(node_ids, 2)


class EdgeBlocks:
    """Hash-partitioned ``edges``, with each network's block count proportional to its size.

    Edges with the same ``strand`` value are assigned to the same ``block``. The longer the paths
    they form (e.g. the hops of one trip), the fewer iterations an algorithm needs. Without that
    column, each edge is hashed independently. ``size`` is a SQL expression for the number of edges
    a row represents.
    """

    def __init__(
        self,
        edges: DataFrame,
        network_keys: Sequence[str],
        block_edges: int,
        size: str = "1",
    ):
        self.network = list(network_keys)
        edge_count = expr(f"coalesce(sum({size}), 0) AS count")
        (total_edges,) = edges.agg(edge_count).first()
        self._bundles = total_edges // _EDGES_PER_BUNDLE + 1
        if network_keys:
            with_counts = edges.join(
                materialize(edges.groupBy(*network_keys).agg(edge_count)), self.network
            )
        else:
            with_counts = edges.withColumn("count", lit(total_edges))
        hash_cols = ["strand"] if "strand" in edges.columns else edges.columns
        block = pmod(xxhash64(*hash_cols), expr(f"count div {block_edges} + 1"))
        self.edges = with_counts.select(*edges.columns, block.alias("block")).drop(
            "strand"
        )

    def solve(
        self,
        edges: DataFrame,
        solver: Callable[[LocalGraph], list[pa.Array]],
        *result_fields: str,
    ) -> DataFrame:
        """Run ``solver`` on the blocks and return one row per block and ``node``.

        ``result_fields`` declares the solver's output columns as DDL strings.
        """
        keys = [*self.network, "block"]
        output_cols = [*keys, "node", *(field.split()[0] for field in result_fields)]

        def solve_batch(batch):
            graph = LocalGraph(batch, keys)
            return pa.table([*graph.nodes.columns, *solver(graph)], output_cols)

        dtypes = dict(edges.dtypes)
        schema_fields = [
            *(f"{key} {dtypes[key]}" for key in keys),
            f"node {dtypes['source']}",
            *result_fields,
        ]
        batched = edges.withColumn("bundle", pmod(xxhash64(*keys), self._bundles))
        return batched.groupBy("bundle").applyInArrow(
            solve_batch, ", ".join(schema_fields)
        )
