"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-rotated with random sign flips and Hadamard transforms, then hashed to the nearest
signed axis. Every vector is indexed in one cell (bucket) per hash table. A query probes its closest cells,
and the candidates in them are reranked by exact cosine similarity. Queries in sparse regions that find
too few candidates are retried with more probes until they have enough.

- Rows with a null ``vec_id``, and vectors that are null, zero or contain a null or non-finite component,
  are dropped. Rows are deduplicated by ``vec_id``, keeping the greatest vector in sort order.
- Shorter vectors are zero-padded. Ties are broken by the smaller ``vec_id``.
- Other columns are ignored, and an empty table yields no neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, size, xxhash64

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import (
    flatten_lists,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from timepoint.llm.shuffles import salted_join, tiles
from timepoint.operators.ordering import first_per_group, top_n_per_group
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Maximum number of rows on each side (queries and vectors) of a single matrix multiplication.
BLOCK_ROWS = 2048

_ROTATION_ROUNDS = 3
_PROBE_GROWTH = 8
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VALID_VECTOR_CONDITION = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


class CrossPolytopeLSH:
    """LSH tables of ``2 ** bits`` cells each. Cross-polytope hashes are concatenated to reach that many bits."""

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int):
        self.width = 1 << (dimensions - 1).bit_length()
        bits_per_polytope = self.width.bit_length()
        self.bits = max(bits, bits_per_polytope)
        self._axes = [
            1 << (min(bits_per_polytope, remaining) - 1)
            for remaining in range(self.bits, 0, -bits_per_polytope)
        ]
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def cells(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` closest cells per vector and table in order, starting with the vector's own."""
        columns = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
        cells_per_table = []
        for table, rotations in enumerate(self._signs):
            cells = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1))
            for signs, num_axes in zip(rotations, self._axes):
                rotated = pseudo_rotate(columns, signs)[:num_axes].T
                vertices, products = _top_k_per_row(
                    np.hstack([rotated, -rotated]), num_probes
                )
                combined_scores = (scores[:, :, None] + products[:, None, :]).reshape(
                    len(vectors), -1
                )
                cells = (
                    cells[:, :, None] * 2 * num_axes + vertices[:, None, :]
                ).reshape(len(vectors), -1)
                top_indices, scores = _top_k_per_row(combined_scores, num_probes)
                cells = np.take_along_axis(cells, top_indices, axis=1)
            cells_per_table.append(cells)
        return np.stack(cells_per_table, axis=1)


def pseudo_rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying a sign flip and a fast Hadamard transform per row of ``signs``."""
    width = len(columns)
    for flip in signs:
        columns = np.ascontiguousarray(columns * (flip / math.sqrt(width)))
        for level in range(width.bit_length() - 1):
            pairs = columns.reshape(1 << level, 2, -1)
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
    return columns


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 8,
    cell_rows: int = 512,
    target_recall: float = 0.97,
    trial_queries: int = 256,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; a query never matches the vector with its own id.
    The number of cells scales with the data, targeting about ``cell_rows`` vectors per cell. A sample of up
    to ``trial_queries`` queries is first searched by brute force to find the minimum number of ``probes``
    per table that reaches ``target_recall``; ``trial_recall`` reports the recall on that sample.
    Every query returns ``k`` rows, or all other vectors if there are fewer.
    """
    # Among identical vectors, only the k + 1 smallest ids can appear in a result. Identical queries are searched once.
    candidates = materialize(
        top_n_per_group(_clean_vectors(vectors), ["content"], ["vec_id"], k + 1).select(
            "vec_id", "embedding"
        )
    )
    valid_queries = materialize(_clean_vectors(queries))
    distinct_queries = materialize(
        first_per_group(valid_queries, ["content"], ["vec_id"])
    )
    shapes = [
        df.agg(count("*"), F.max(size("embedding"))).first()
        for df in (candidates, distinct_queries)
    ]
    num_indexed = shapes[0][0]
    bits = max(0, num_indexed // cell_rows - 1).bit_length()
    lsh = CrossPolytopeLSH(
        max(dimensions or 1 for _, dimensions in shapes), tables, bits, seed
    )

    sample = (
        distinct_queries.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(trial_queries)
        .toArrow()
    )
    num_probes, recall = _calibrate_probes(
        lsh, sample, _brute_force_knn(sample, candidates, lsh.width, k), target_recall
    )

    def rerank(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        return _top_k_matches(
            tile.filter(is_probe), tile.filter(~is_probe), lsh.width, k + 1
        ).drop("embedding")

    def search(index: DataFrame, pending: DataFrame, num_probes: int) -> DataFrame:
        lookups = _assign_cells(pending, lsh, num_probes)
        matches = tiles(
            lookups, index, "cell", "vec_id", lit(1 / block_rows)
        ).applyInArrow(rerank, _MATCH_SCHEMA)
        top_matches = materialize(
            top_n_per_group(
                matches.distinct(), ["query_id"], [desc("score"), "vec_id"], k + 1
            )
        )
        top_matches = top_matches.withColumn("probes", lit(num_probes))
        completed_ids = top_matches.filter(
            col("rank_no") == min(k + 1, num_indexed)
        ).select("query_id")
        incomplete = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if not num_indexed or num_probes >= 1 << lsh.bits or incomplete.isEmpty():
            return top_matches
        retry_matches = search(
            index,
            materialize(incomplete),
            min(num_probes * _PROBE_GROWTH, 1 << lsh.bits),
        )
        return top_matches.join(completed_ids, "query_id", "left_semi").unionByName(
            retry_matches
        )

    top_matches = search(
        _assign_cells(candidates, lsh, 1), distinct_queries.drop("content"), num_probes
    )
    top_matches = top_matches.join(
        distinct_queries.selectExpr("vec_id AS query_id", "content"), "query_id"
    ).drop("query_id")
    results = salted_join(
        valid_queries.selectExpr("vec_id AS query_id", "content"),
        top_matches,
        ["content"],
        "query_id",
    )
    return top_n_per_group(
        results.filter("vec_id != query_id"), ["query_id"], [desc("score"), "vec_id"], k
    ).select(
        "query_id",
        col("rank_no").alias("rank"),
        "vec_id",
        "score",
        "probes",
        lit(recall).alias("trial_recall"),
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id, and add a 128-bit hash of the embedding as ``content``."""
    valid = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding").filter(
        _VALID_VECTOR_CONDITION
    )
    content_hash = array(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    return first_per_group(valid, ["vec_id"], [desc("embedding")]).withColumn(
        "content", content_hash
    )


def _assign_cells(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Explode each vector into one row for each of its ``num_probes`` closest cells in every table."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, max(1, BLOCK_ROWS // num_probes)):
            cells = lsh.cells(_to_scaled_matrix(batch, lsh.width), num_probes).reshape(
                len(batch), -1
            )
            yield batch.append_column(
                "cells",
                to_list_array(
                    cells.ravel(), np.arange(len(batch) + 1) * cells.shape[1]
                ),
            )

    schema = vectors.withColumn("cells", lit(None).cast("array<long>")).schema
    hashed = materialize(vectors.mapInArrow(hash_batches, schema))
    return hashed.select("vec_id", "embedding", explode("cells").alias("cell"))


def _brute_force_knn(
    queries: pa.Table, candidates: DataFrame, width: int, k: int
) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query, with their embeddings."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, BLOCK_ROWS):
            yield from _top_k_matches(queries, batch, width, k + 1).to_batches()

    matches = candidates.mapInArrow(
        score_batches,
        f"{_MATCH_SCHEMA}, embedding {dict(candidates.dtypes)['embedding']}",
    )
    return top_n_per_group(
        matches.filter("vec_id != query_id"), ["query_id"], [desc("score"), "vec_id"], k
    ).toArrow()


def _calibrate_probes(
    lsh: CrossPolytopeLSH,
    queries: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum number of probes that reaches ``target_recall``, and the recall it achieves."""
    if not len(ground_truth):
        return 1, 1.0
    true_cells = lsh.cells(_to_scaled_matrix(ground_truth, lsh.width), 1)
    query_ids = ground_truth["query_id"].to_numpy()
    probes_needed = np.full(len(ground_truth), np.inf)
    max_probes = 16
    while np.isfinite(probes_needed).mean() < min(target_recall, 1):
        max_probes *= 4
        probed_cells = lsh.cells(_to_scaled_matrix(queries, lsh.width), max_probes)
        for query_id, cells in zip(queries["vec_id"].to_numpy(), probed_cells):
            query_mask = query_ids == query_id
            is_hit = (true_cells[query_mask] == cells).any(axis=1)
            probes_needed[query_mask] = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
            )
    num_probes = int(
        np.quantile(probes_needed, min(target_recall, 1), method="inverted_cdf")
    )
    return num_probes, float((probes_needed <= num_probes).mean())


def _top_k_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, width: int, k: int
) -> pa.Table:
    """Return the ``k`` nearest candidates for each query.

    A single matrix multiplication produces a shortlist. Its cosine similarities are then recomputed
    pairwise, so that a pair gets exactly the same score regardless of which block it appears in.
    """
    left = _to_scaled_matrix(queries, width)
    right = _to_scaled_matrix(candidates, width)
    left_norms = np.sqrt((left * left).sum(axis=1))
    right_norms = np.sqrt((right * right).sum(axis=1))
    approx_scores = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    cutoff = np.partition(approx_scores, -k, axis=1)[:, [-k]] if len(right) > k else -1
    query_idx, match_idx = np.nonzero(approx_scores >= cutoff - _ROUNDING_TOLERANCE)
    scores = (left[query_idx] * right[match_idx]).sum(axis=1) / (
        left_norms[query_idx] * right_norms[match_idx]
    )
    order = np.lexsort((candidates["vec_id"].to_numpy()[match_idx], -scores, query_idx))
    order = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx[order]),
            "vec_id": candidates["vec_id"].take(match_idx[order]),
            "score": scores[order],
            "embedding": candidates["embedding"].take(match_idx[order]),
        }
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    values, offsets = flatten_lists(rows["embedding"])
    matrix = np.zeros((len(rows), width))
    matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    indices = (
        values.argmax(axis=1, keepdims=True)
        if k == 1
        else (-values).argsort(kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(values, indices, axis=1)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )
