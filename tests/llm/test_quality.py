"""Quality classifier tests: brute-force comparisons and held-out accuracy. The low-quality text is synthetic."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_doc_id,
    documents,
    generate_words,
    stored,
    text,
)
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.llm import quality
from timepoint.llm.latent_space import fit_latent_space, fit_vocabulary
from timepoint.llm.quality import fit_quality, knn_vote, score_quality
from timepoint.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int, text string"


def generate_low_quality_text(seed):
    return " ".join(f"{word.upper()}##" for word in generate_words(seed, 60))


def reference_knn_vote(query, train_vectors, train_labels, neighbours):
    similarities = [
        round(float(query @ train_vector), 11) for train_vector in train_vectors
    ]
    cutoff = sorted(similarities)[-neighbours:][0]
    nearest = [
        (sim, label)
        for sim, label in zip(similarities, train_labels)
        if sim >= cutoff and sim > 0
    ]
    return (
        sum(sim * label for sim, label in nearest) / sum(sim for sim, _ in nearest)
        if nearest
        else train_labels.mean()
    )


@pytest.mark.parametrize("block", [7, 2048])
@pytest.mark.parametrize("neighbours", [1, 5, 500])
def test_blockwise_knn_matches_brute_force_including_ties(
    monkeypatch, block, neighbours
):
    monkeypatch.setattr(quality, "BLOCK_VOTERS", block)
    rng = np.random.default_rng(1)
    unit_vectors = rng.choice([-0.5, 0.5], (140, 4))
    train_vectors = unit_vectors[:100]
    queries = np.vstack([unit_vectors[100:], np.zeros(4)])
    train_labels = rng.random(100)
    expected = [
        reference_knn_vote(query, train_vectors, train_labels, neighbours)
        for query in queries
    ]
    assert knn_vote(queries, train_vectors, train_labels, neighbours)[
        0
    ] == pytest.approx(expected)


def test_latent_space_captures_same_energy_as_exact_svd(spark):
    texts = [
        generate_low_quality_text(n) if n % 3 else text(n, 10 + n) for n in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    space = fit_latent_space(docs, fit_vocabulary(docs, 500), 8)
    term_indices, matrix = space.vocabulary.weigh(pa.array(texts))
    svd_energy = (np.linalg.svd(matrix, compute_uv=False)[:8] ** 2).sum()
    assert space.axes.shape == (500, 8) and (
        (matrix @ space.axes[term_indices]) ** 2
    ).sum() == pytest.approx(svd_energy, rel=0.002)


def test_held_out_accuracy_on_both_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(stored(folder, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(quality_scores(spark, folder))
    assert sorted(row[:1] for row in scored_rows) == sorted(
        stored(folder, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted, _ in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in scored_rows
            if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) > 0.95


def test_handles_edge_cases_and_keeps_minority_class_when_downsampling(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 50 == 0 else text(n, 60))
        for n in range(1000)
    ]
    labels = [
        *((n, int(n % 50 > 0)) for n in range(1000)),
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 0),
    ]
    model = fit_quality(
        documents(spark, [*EDGE_CASE_ROWS, *rows]),
        create_df(spark, LABELS_SCHEMA, labels),
        examples_per_label=100,
    )
    assert sorted(model.votes) == [0] * 20 + [1] * 100

    unseen = [
        *EDGE_CASE_ROWS,
        (1, generate_low_quality_text("new")),
        (2, text("new", 50)),
        (3, text("new", 50)),
    ]
    results = {
        doc_id: values
        for doc_id, *values in collect_rows(
            score_quality(documents(spark, unseen), model)
        )
    }
    assert results.keys() == texts_by_doc_id(unseen).keys() and [
        results[doc_id][1] for doc_id in (1, 2, 3, 2**62)
    ] == [0, 1, 1, 1]
    for doc_id, doc_text in texts_by_doc_id(unseen).items():
        (vector,) = model.space.embed(pa.array([doc_text]))
        assert results[doc_id][0] == pytest.approx(
            reference_knn_vote(vector, model.voters, model.votes, 5)
        )


def test_duplicate_texts_merge_into_one_example_with_mean_label(spark):
    docs = documents(spark, [(n, "the same words") for n in range(8)])
    model = fit_quality(
        docs, create_df(spark, LABELS_SCHEMA, [(n, int(n < 6)) for n in range(8)])
    )
    assert model.votes.tolist() == [0.75]
    assert_same_rows(score_quality(docs, model), [(n, 0.75, 1, 1.0) for n in range(8)])


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, None)]])
def test_scores_are_neutral_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    model = fit_quality(docs, create_df(spark, LABELS_SCHEMA, []))
    assert_same_rows(
        score_quality(docs, model), [(doc_id, 0.5, 0, 0.0) for doc_id, _ in rows]
    )
