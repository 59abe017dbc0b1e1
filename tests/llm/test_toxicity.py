"""Toxicity classifier tests: comparison with a reference fit and held-out metrics. The toxic words are synthetic."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, texts_by_doc_id, documents, stored, text
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.llm import toxicity
from timepoint.llm.queries import toxicity_scores
from timepoint.llm.toxicity import fit_toxicity, log_count_ratios, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int, text string"


def test_log_count_ratios_are_signed_by_class_and_omit_weak_features():
    buckets, ratios = log_count_ratios(
        np.array([40.0, 2, 0, 58]), np.array([0.0, 0, 40, 60]), 15
    )
    assert buckets.tolist() == [0, 2] and ratios == pytest.approx(
        [math.log(41), -math.log(41)]
    )


def test_held_out_precision_and_recall(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = dict(stored(folder, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(toxicity_scores(spark, folder))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        ) and predicted == (score >= 0.7)
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
        and true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    )


def test_handles_edge_cases_and_unseen_spellings(spark):
    rows = [
        (n, f"{text(n, 40)} {'grobnitz' * (n % 4 == 0)} {text(-n, 40)}")
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (-1, 0),
    ]
    model = fit_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, *rows]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    unseen = [
        (1, "You GROBNITZES!"),
        (2, f"{text('long', 50_000)} grobnitz"),
        (3, text("kind", 80)),
    ]
    predictions_df = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, *unseen]), model
    ).select("doc_id", "predicted")
    assert_same_rows(
        predictions_df,
        [
            *((doc_id, 0) for doc_id in texts_by_doc_id(EDGE_CASE_ROWS)),
            (1, 1),
            (2, 1),
            (3, 0),
        ],
    )


def test_learns_minority_class_under_extreme_imbalance(spark):
    rows = [(n, f"{text(n, 12)} {'grobnitz' * (n < 40)}") for n in range(60_000)]
    model = fit_toxicity(
        documents(spark, rows),
        create_df(spark, LABELS_SCHEMA, [(n, int(n < 40)) for n, _ in rows]),
    )
    unseen = [(n, f"{text(~n, 12)} {'grobnitz' * (n % 2)}") for n in range(200)]
    predictions_df = score_toxicity(documents(spark, unseen), model).select(
        "doc_id", "predicted"
    )
    assert_same_rows(predictions_df, [(n, n % 2) for n in range(200)])


def test_scores_match_reference_newton_fit_regardless_of_partitioning(spark):
    texts = [
        f"{text(n, 6)} {'grobnitz' * (n % 4 == 0)} {'zwelp' * (n % 6 == 0)}"
        for n in range(300)
    ]
    is_toxic = np.array(
        [(n % 4 == 0 or n % 6 == 0) != (n % 7 == 0) for n in range(300)]
    )
    ngram_counts = [
        Counter(f" {doc_text} "[i : i + 3] for i in range(len(doc_text)))
        for doc_text in texts
    ]
    ngrams = sorted(set().union(*ngram_counts))
    log_tf = np.array(
        [
            [1 + math.log(counts[ngram]) if ngram in counts else 0 for ngram in ngrams]
            for counts in ngram_counts
        ]
    )
    selected_features, ratios = log_count_ratios(
        log_tf[is_toxic].sum(axis=0), log_tf[~is_toxic].sum(axis=0), 15
    )
    design = np.column_stack([log_tf[:, selected_features] * ratios, np.ones(300)])
    weights = np.zeros(len(ratios) + 1)
    penalty = np.diag([0.1] * len(ratios) + [0])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (expected * (1 - expected)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (expected - is_toxic) + penalty @ weights
        )

    docs = documents(spark, enumerate(texts))
    labels = create_df(spark, LABELS_SCHEMA, enumerate(map(int, is_toxic)))
    for num_partitions in (1, 5):
        scores_df = score_toxicity(
            docs, fit_toxicity(docs.repartition(num_partitions), labels, range(3, 4))
        )
        assert [
            score for _, score, _ in sorted(collect_rows(scores_df))
        ] == pytest.approx(expected, abs=0.01)


def test_chunked_ngram_extraction_matches_unchunked(monkeypatch):
    texts = pa.array(["ab", text("long", 300), "", "É 𠮷" * 50])
    expected = toxicity._extract_ngrams(texts, range(3, 8))
    monkeypatch.setattr(toxicity, "STRETCH_CHARACTERS", 13)
    assert all(
        map(np.array_equal, toxicity._extract_ngrams(texts, range(3, 8)), expected)
    )


@pytest.mark.parametrize("rows", [[], [(1, "only one kind of label")]])
def test_empty_or_single_class_training_data_flags_no_documents(spark, rows):
    docs = documents(spark, rows)
    model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert_same_rows(
        score_toxicity(docs, model), [(doc_id, 0.5, 0) for doc_id, _ in rows]
    )
