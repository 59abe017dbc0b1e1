"""Test cross-polytope LSH nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import stored
from tests.support.builders import create_df
from tests.support.by_hand import group_by_prefix
from tests.support.compare import collect_rows
from timepoint.llm.neighbours import CrossPolytopeLSH, nearest_neighbours, pseudo_rotate
from timepoint.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string, cell string"


def cosine_similarity(left, right):
    return sum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def check_and_compute_recall(result_df, vectors, query_ids):
    """Validate the ranks, ordering and scores, then return recall@5."""
    neighbours_by_query = group_by_prefix(
        sorted(row[:4] for row in collect_rows(result_df)), 1
    )
    hits = 0
    assert [query_id for (query_id,) in neighbours_by_query] == sorted(query_ids)
    for (query_id,), neighbours in neighbours_by_query.items():
        scores = {
            vec_id: cosine_similarity(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert [score for *_, score in neighbours] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in neighbours], abs=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5])
        )
    return hits / (5 * len(neighbours_by_query))


def test_pseudo_rotation_preserves_angles():
    rotated = pseudo_rotate(
        np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16, 1))
    )
    assert (
        rotated.T @ rotated == pytest.approx(np.eye(16)) and np.abs(rotated).max() < 1
    )


def test_multiprobe_starts_at_own_cell_and_covers_all_cells_of_concatenated_hashes():
    lsh = CrossPolytopeLSH(4, tables=2, bits=5, seed=0)
    vectors = np.random.default_rng(1).normal(size=(9, 4))
    probed_cells = lsh.cells(vectors, 32)
    assert (probed_cells[:, :, :1] == lsh.cells(vectors, 1)).all()
    assert (np.sort(probed_cells.reshape(9, -1)) == np.arange(64)).all()


def test_recall_on_sample_data(spark, folders):
    vectors = dict(stored(folders["medium"], "embeddings", "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        check_and_compute_recall(
            embedding_neighbours(spark, folders["medium"]), vectors, query_ids
        )
        >= 0.9
    )


def test_recall_holds_beyond_tuning_sample_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(2).normal(size=(900, 12)).tolist()
    vectors = {
        vec_id: points[0 if vec_id % 3 == 0 else vec_id] for vec_id in range(900)
    }
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, tables=3, cell_rows=8, trial_queries=40, block_rows=8
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 900, 5)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0, 0]),
        (0, [1.0, 0, 0]),
        (9, [2e200, 2e200]),
        (8, [2e200, 2e200, 0]),
        (7, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0, 0],
        [1.0, None],
        [math.nan, 1],
        [-math.inf, 1],
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 1)],
    )
    actual = sorted(
        collect_rows(nearest_neighbours(vectors_df, vectors_df.filter("vec_id < 7")))
    )
    assert [row[:3] for row in actual] == [(0, 1, 8), (0, 2, 9), (0, 3, 7)]
    assert [row[3] for row in actual] == pytest.approx([0.5**0.5, 0.5**0.5, -1])


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(
        create_df(spark, VECTORS_SCHEMA, []), create_df(spark, VECTORS_SCHEMA, [])
    ).isEmpty()


def test_outlier_query_still_returns_k_neighbours(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=32)
    points = [*(centre + 0.01 * rng.normal(size=(300, 32))), -centre]
    vectors_df = create_df(
        spark,
        "vec_id long, embedding array<double>",
        list(enumerate(map(np.ndarray.tolist, points))),
    )
    neighbour_counts_df = (
        nearest_neighbours(vectors_df, vectors_df).groupBy("query_id").count()
    )
    assert sorted(collect_rows(neighbour_counts_df)) == [
        (query_id, 5) for query_id in range(len(points))
    ]
