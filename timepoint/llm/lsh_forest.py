"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the MinHash signatures starting from a different offset, so that similar sets share
a long prefix and end up adjacent. A set is paired with the few neighbours that share its longest
prefixes, so the required depth adapts to local density: a matching root is enough in sparse regions,
while dense ones, such as documents with the same boilerplate, need a longer match. This alone would
isolate tight clusters, so sibling subtrees are also paired at every depth, which connects all sets
under the same root. Range partitioning spreads a region of any size over as many tasks as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import GOLDEN_RATIO_64, to_binary_array, flatten_bytes, mix64
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

_LABEL_COLUMNS = ["root", "path", "doc_id"]
_PATH_LEVELS = 8

# Drop pairs whose signature agreement is more than this many standard deviations below the threshold.
_SAFETY_MARGIN = 4.5


class ForestConfig(NamedTuple):
    """The number of trees, the minimum matching prefix length, and the neighbours per set in each tree.

    With the defaults, two sets of similarity 0.75 share no root in any tree with a probability of about 5e-6.
    """

    trees: int = 32
    root_depth: int = 4
    partners: int = 3

    @property
    def signature_size(self) -> int:
        return self.trees * self.root_depth


def minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray, forest: ForestConfig
) -> pa.BinaryArray:
    """Compute a MinHash signature for each set of 64-bit elements, keeping 16 bits per permutation."""
    non_empty = np.flatnonzero(np.diff(offsets))
    elements, starts = elements.astype(np.uint32), offsets[non_empty]
    multipliers = (
        mix64(np.arange(1, forest.signature_size + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(offsets) - 1, forest.signature_size), np.uint16)
    signatures[non_empty] = np.transpose(
        [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
    )
    return to_binary_array(
        signatures.ravel(), np.arange(len(offsets)) * forest.signature_size
    )


def find_candidate_pairs(
    signatures_df: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    """Return ``source``/``target`` pairs whose signature ``agreement`` suggests they may meet ``threshold``.

    ``signatures_df`` has a ``doc_id`` and a ``signature`` for each distinct set, and is scanned several times.
    """
    min_agreement = threshold - _SAFETY_MARGIN * math.sqrt(
        threshold * (1 - threshold) / forest.signature_size
    )

    def filter_by_agreement(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                _signature_matrix(batch[f"{side}_signature"], forest)
                for side in ("source", "target")
            )
            agreement = (left == right).mean(axis=1)
            yield batch.select(["source", "target"]).append_column(
                "agreement", agreement
            ).filter(agreement >= min_agreement)

    pairs = _find_prefix_neighbours(signatures_df, forest)
    for side in ("source", "target"):
        pairs = pairs.join(
            signatures_df.selectExpr(
                f"doc_id AS {side}", f"signature AS {side}_signature"
            ),
            side,
        )
    return pairs.mapInArrow(
        filter_by_agreement, "source long, target long, agreement double"
    )


def _find_prefix_neighbours(
    signatures_df: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return the distinct pairs from all trees. A second pass pairs rows across partition boundaries."""

    def compute_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = _signature_matrix(batch["signature"], forest)
            for tree in range(forest.trees):
                yield pa.record_batch(
                    [*_compute_tree_labels(signatures, tree, forest), batch["doc_id"]],
                    _LABEL_COLUMNS,
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = tail = np.empty((0, len(_LABEL_COLUMNS)), np.int64)
        for batch in batches:
            batch_rows = np.column_stack(batch.columns)
            rows = np.vstack([tail, batch_rows])
            head = _select_boundary_rows(np.vstack([head, batch_rows]), forest.partners)
            tail = _select_boundary_rows(rows[::-1], forest.partners)[::-1]
            pairs = np.hstack(
                [
                    _pair_by_longest_prefix(rows, forest.partners),
                    _pair_siblings(rows, forest.partners),
                ]
            )
            yield _null_padded_batch(dict(zip(("source", "target"), pairs)))
        yield _null_padded_batch(
            dict(zip(_LABEL_COLUMNS, np.unique(np.vstack([head, tail]), axis=0).T))
        )

    label_schema = "root long, path long, doc_id long"
    scan_schema = f"{label_schema}, source long, target long"
    labels = signatures_df.select("doc_id", "signature").mapInArrow(
        compute_labels, label_schema
    )
    first_pass = materialize(
        labels.repartitionByRange(*_LABEL_COLUMNS)
        .sortWithinPartitions(*_LABEL_COLUMNS)
        .mapInArrow(scan_partition, scan_schema)
    )
    boundary_rows = first_pass.select(*_LABEL_COLUMNS).dropna()
    second_pass = (
        boundary_rows.repartition(1)
        .sortWithinPartitions(*_LABEL_COLUMNS)
        .mapInArrow(scan_partition, scan_schema)
    )
    return (
        first_pass.unionByName(second_pass)
        .select("source", "target")
        .dropna()
        .distinct()
    )


def _compute_tree_labels(
    signatures: np.ndarray, tree: int, forest: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's root (a hash of the tree's first values) and path (one byte per following value)."""
    indices = tree * forest.root_depth + np.arange(forest.root_depth + _PATH_LEVELS)
    values = signatures[:, indices % forest.signature_size]
    root = np.full(len(values), tree, np.uint64)
    for column in values.T[: forest.root_depth]:
        root = mix64(root * GOLDEN_RATIO_64 + column)
    path = np.ascontiguousarray(values[:, forest.root_depth :], np.uint8).view(">i8")
    return root.view(np.int64), path.ravel().astype(np.int64)


def _pair_by_longest_prefix(rows: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Pair each sorted row with the neighbours sharing its longest prefix, as (min id, max id)."""
    ids = rows[:, 2]
    offsets = np.array(
        [sign * step for step in range(1, num_neighbours + 1) for sign in (1, -1)]
    )
    depths = np.zeros((len(rows), len(offsets)), np.int8)
    for step in range(1, num_neighbours + 1):
        depths[:-step, 2 * step - 2] = depths[step:, 2 * step - 1] = (
            _common_prefix_depths(rows[:-step], rows[step:])
        )
    matched_indices = np.flatnonzero(depths.any(axis=1))[:, None]
    nearest = np.argsort(-depths[matched_indices[:, 0]], kind="stable")[
        :, :num_neighbours
    ]
    source, target = np.broadcast_arrays(
        matched_indices, matched_indices + offsets[nearest]
    )
    pair_keys = np.unique(
        (np.minimum(source, target) * len(rows) + np.maximum(source, target))[
            depths[source, nearest] > 0
        ]
    )
    return np.sort(ids[np.stack(np.divmod(pair_keys, len(rows)))], axis=0)


def _pair_siblings(rows: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Pair each subtree's last row with the first rows of its next siblings, as (min id, max id)."""
    depths = _common_prefix_depths(rows[:-1], rows[1:])
    splits = np.flatnonzero(depths)
    splits = splits[np.argsort(depths[splits], kind="stable")]
    last = np.concatenate(
        [splits[: len(splits[step:])] for step in range(num_neighbours)]
    )
    first = np.concatenate([splits[step:] + 1 for step in range(num_neighbours)])
    same_parent = _common_prefix_depths(rows[last], rows[first]) == depths[last]
    return np.sort(
        rows[np.stack([last, first])[:, same_parent & (last < first)], 2], axis=0
    )


def _select_boundary_rows(rows: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Select the rows a preceding row could pair with: the first few, and those that start the leading subtrees."""
    first_root_rows = rows[rows[:, 0] == rows[:1, 0]]
    depths = _common_prefix_depths(first_root_rows[:-1], first_root_rows[1:])
    subtree_starts = [
        np.flatnonzero(depths == depth)[:num_neighbours] + 1
        for depth in np.unique(depths)
    ]
    return rows[
        np.unique(
            np.concatenate([np.arange(min(num_neighbours, len(rows))), *subtree_starts])
        )
    ]


def _common_prefix_depths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix depth of each pair of rows, counting the root as the first level."""
    level_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    depths = np.zeros(len(left), np.int8)
    same_root = np.flatnonzero(left[:, 0] == right[:, 0])
    unequal_levels = np.searchsorted(
        level_limits,
        (left[same_root, 1] ^ right[same_root, 1]).view(np.uint64),
        "right",
    )
    depths[same_root] = 1 + _PATH_LEVELS - unequal_levels
    return depths


def _null_padded_batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    return pa.record_batch(
        {
            name: columns.get(name, nulls)
            for name in (*_LABEL_COLUMNS, "source", "target")
        }
    )


def _signature_matrix(signatures: pa.Array, forest: ForestConfig) -> np.ndarray:
    return (
        flatten_bytes(signatures)[0].view(np.uint16).reshape(-1, forest.signature_size)
    )
