"""Graph algorithms over many independent networks with highly skewed sizes.

An edge DataFrame has ``source`` and ``target`` columns, plus any key columns identifying the
network. It is read more than once, so it should be materialized.

Each algorithm uses the same iterative approach regardless of graph size. Edges are partitioned into
blocks of about ``block_edges``. Each iteration processes the blocks independently and then
reconciles their shared nodes, until the blocks converge.
"""
