"""A Merkle manifest of a dataset: one root digest and an inclusion proof for each row.

Each row is a leaf. A source's leaves, ordered by id, form a tree whose root is the source's *subroot*.
The subroots, ordered by source, form the tree that yields the dataset *root*. A node is the SHA-256
of its children's digests, concatenated as lower-case hex.

No tree has to fit in a task: each is partitioned into *superblocks*, complete subtrees of a fixed height. The
bottom-up pass reduces each superblock to one node of a much smaller tree. The top-down pass cogroups each
superblock with its own proof, then rebuilds it, extends that proof to its leaves and folds them in one step.

A proof has one entry per level: the node's sibling group, with :data:`PROOF_PLACEHOLDER` in place of the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    when,
)

from timepoint.functions import ColumnOrName
from timepoint.functions.shipping import register_module_by_value
from timepoint.sources.scratch import ScratchDir, materialize

register_module_by_value(__name__)

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"

# ``position`` is a node's index among the ``width`` nodes of its ``tree`` level. ``name`` identifies its row or source.
_TREE_TOP_SCHEMA = "tree string, position long, width long, digest string"
_PROOF_SCHEMA = (
    "tree string, position long, name string, digest string,"
    "subroot string, root string, proof array<string>, folded_root string"
)


class TreeShape(NamedTuple):
    """The number of children per node and the number of levels per superblock."""

    arity: int
    height: int

    @property
    def leaves(self) -> int:
        return self.arity**self.height


def build_manifest(
    docs: DataFrame,
    audited_values: Mapping[str, ColumnOrName] | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    arity: int = 3,
    superblock_height: int = 7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``audited_values`` maps some fields to their values in a copy under audit. ``folded_root`` is the root
    recomputed from those values and the proof, and ``verified`` is whether it matches ``root``.
    ``superblock_height`` limits the data held per task and does not affect the result.

    Every row is a leaf, including duplicates. Null ids and the null source sort first, and rows with the same id
    are ordered by leaf digest. Null hashes differently from every string, including the empty one, and strings
    are never truncated. Other columns are ignored. An empty input has no root and returns no rows.
    """
    if arity < 2 or superblock_height < 1:
        raise ValueError(
            "a tree needs an arity of at least 2 and superblocks of at least one level"
        )
    shape = TreeShape(arity, superblock_height)
    audited_fields = [(audited_values or {}).get(name, name) for name in fields]
    mismatches = (
        ~equal_null(name, value) for name, value in (audited_values or {}).items()
    )
    leaves = docs.select(
        coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias("tree"),
        col("doc_id").cast("long").alias("name"),
        leaf_digest(*fields).alias("digest"),
        when(reduce(or_, mismatches, lit(False)), leaf_digest(*audited_fields)).alias(
            "claim"
        ),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        indexed_leaves = _assign_positions(scratch.hold(leaves))
    return _with_proofs(
        indexed_leaves, shape, partial(_with_subroot_proofs, shape=shape)
    ).selectExpr(
        "BIGINT(name) AS doc_id",
        "substring(nullif(tree, ''), 2) AS source",
        "digest AS leaf",
        *("subroot", "root", "proof", "folded_root"),
        "folded_root = root AS verified",
    )


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Compute a row's digest, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
    texts = (coalesce(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in encoded)), 256)


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof, so rows can be verified without the full dataset."""
    return aggregate(
        proof,
        leaf,
        lambda node, siblings: sha2(
            replace(siblings, lit(PROOF_PLACEHOLDER), node), 256
        ),
    )


def _assign_positions(nodes: DataFrame) -> DataFrame:
    """Add ``position`` and ``width`` to materialized nodes, using a range sort and per-partition offsets."""
    row_id = monotonically_increasing_id().alias("serial")
    sorted_nodes = materialize(
        nodes.orderBy(*nodes.columns).select(
            "*", spark_partition_id().alias("range"), row_id
        )
    )
    tree_window = Window.partitionBy("tree")
    partitions = sorted_nodes.groupBy("tree", "range").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(tree_window.orderBy("range")) - 1 - col("last")
    partitions = materialize(
        partitions.select(
            "tree",
            "range",
            offset.alias("shift"),
            F.sum("size").over(tree_window).alias("width"),
        )
    )
    return sorted_nodes.join(partitions, ["tree", "range"]).selectExpr(
        "tree",
        "serial + shift AS position",
        "width",
        "STRING(name) AS name",
        "digest",
        "claim",
    )


def _with_proofs(
    nodes: DataFrame,
    shape: TreeShape,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add inclusion proofs to nodes. ``add_root_proofs`` supplies the path from each tree's root to the dataset root."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        first_row = block.iloc[0]
        (digest,) = _levels(block.sort_values("position"), shape)[-1]
        return pd.DataFrame(
            [
                (
                    first_row["tree"],
                    first_row["superblock"],
                    -(-first_row["width"] // shape.leaves),
                    digest,
                )
            ]
        )

    def build_leaf_proofs(
        block: pd.DataFrame, block_proof: pd.DataFrame
    ) -> pd.DataFrame:
        block, (proof_row,) = block.sort_values("position"), block_proof.itertuples()
        proofs = _build_proofs(
            _levels(block, shape), list(proof_row.proof), shape.arity
        )
        folded_roots = list(
            map(
                _fold_proof_locally,
                block["claim"].where(block["claim"].notna(), block["digest"]),
                proofs,
            )
        )
        leaves = block[["tree", "position", "name", "digest"]]
        return leaves.assign(
            subroot=proof_row.subroot,
            root=proof_row.root,
            proof=proofs,
            folded_root=folded_roots,
        )

    group_keys = ["tree", "superblock"]
    blocks = nodes.withColumn("superblock", expr(f"position DIV {shape.leaves}"))
    block_roots = materialize(
        blocks.drop("name", "claim")
        .groupBy(*group_keys)
        .applyInPandas(compute_block_root, _TREE_TOP_SCHEMA)
    )
    if block_roots.where("width > 1").isEmpty():
        block_proofs = add_root_proofs(block_roots)
    else:
        block_proofs = _with_proofs(
            block_roots.selectExpr(
                "*", "STRING(NULL) AS name", "STRING(NULL) AS claim"
            ),
            shape,
            add_root_proofs,
        )
    block_proofs = materialize(
        block_proofs.selectExpr(
            "tree", "position AS superblock", "subroot", "root", "proof"
        )
    )
    return (
        blocks.groupBy(*group_keys)
        .cogroup(block_proofs.groupBy(*group_keys))
        .applyInPandas(build_leaf_proofs, _PROOF_SCHEMA)
    )


def _with_subroot_proofs(tops: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the top-level tree over the per-source subroots and return the proof of each subroot."""

    def add_empty_proof(root_df: DataFrame) -> DataFrame:
        return root_df.selectExpr(
            "*",
            "digest AS subroot",
            "digest AS root",
            "CAST(array() AS array<string>) AS proof",
        )

    subroots = _assign_positions(
        tops.selectExpr("'' AS tree", "tree AS name", "digest", "STRING(NULL) AS claim")
    )
    subroot_proofs = _with_proofs(subroots, shape, add_empty_proof)
    return subroot_proofs.selectExpr(
        "name AS tree", "0L AS position", "digest AS subroot", "root", "proof"
    )


def _levels(block: pd.DataFrame, shape: TreeShape) -> list[list[str]]:
    """Build a superblock's levels bottom-up. A single node is rehashed while its tree has others at that level."""
    levels = [block["digest"].tolist()]
    width = int(block["width"].iloc[0])
    while width > 1 and len(levels) <= shape.height:
        children = levels[-1]
        levels.append(
            [
                _sha256_hex("".join(children[i : i + shape.arity]))
                for i in range(0, len(children), shape.arity)
            ]
        )
        width = -(-width // shape.arity)
    return levels


def _build_proofs(
    levels: list[list[str]], block_proof: list[str], arity: int
) -> list[list[str]]:
    """Build leaf proofs top-down. A node's proof is its sibling group followed by its parent's proof."""
    proofs = [block_proof]
    for level in reversed(levels[:-1]):
        sibling_groups = (level[i : i + arity] for i in range(0, len(level), arity))
        proofs = [
            [
                "".join(
                    [*siblings[:position], PROOF_PLACEHOLDER, *siblings[position + 1 :]]
                ),
                *parent_proof,
            ]
            for siblings, parent_proof in zip(sibling_groups, proofs)
            for position in range(len(siblings))
        ]
    return proofs


def _fold_proof_locally(node: str, proof: list[str]) -> str:
    for siblings in proof:
        node = _sha256_hex(siblings.replace(PROOF_PLACEHOLDER, node))
    return node


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
