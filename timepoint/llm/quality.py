"""A k-nearest-neighbours (kNN) classifier for text quality.

The labelled texts are broadcast as reference vectors in a :mod:`latent space <timepoint.llm.latent_space>`.
Every document is compared with every reference vector, block by block, so the neighbours are exact
and scoring never shuffles text. A score depends only on the document's text. See :mod:`timepoint.llm.corpus`
for input edge cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import flatten_lists, to_list_array
from timepoint.llm.corpus import select_texts
from timepoint.llm.examples import sample_examples
from timepoint.llm.latent_space import (
    LatentSpace,
    fit_latent_space,
    fit_vocabulary,
    iter_text_blocks,
)
from timepoint.sources.scratch import ScratchDir

register_module_by_value(__name__)

# Number of reference vectors multiplied with a block of documents at a time.
BLOCK_VOTERS = 2048

# Similarities within this tolerance are ties, so that rounding error never affects neighbour selection.
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A latent space, with the unit vector (``voters``) and mean label (``votes``) of each distinct labelled text."""

    space: LatentSpace
    voters: np.ndarray
    votes: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    vocabulary_size: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on the documents labelled good (1) or poor (0) in the ``quality`` column of ``labels``.

    Term frequencies are computed over all documents. The latent space and reference vectors use at most
    ``examples_per_label`` documents per label, sampled by a hash of their id. This caps the model size
    (17 MB by default) and keeps every example of a rare label. Null labels are ignored, and a document with
    several labels gets the maximum. Examples with identical text share one reference vector with their mean label.
    """
    texts = select_texts(docs)
    vocabulary = fit_vocabulary(texts, vocabulary_size)
    with ScratchDir(docs.sparkSession) as scratch:
        sampled = sample_examples(texts, labels, "quality", examples_per_label)
        examples = scratch.hold(sampled.groupBy("text").agg(avg("label").alias("vote")))
        space = fit_latent_space(examples, vocabulary, dimensions)
        return QualityModel(space, *_collect_reference_vectors(examples, space))


def score_quality(
    docs: DataFrame, model: QualityModel, k: int = 5, threshold: float = 0.7
) -> DataFrame:
    """Compute each document's ``score`` in [0, 1], with ``predicted`` set to 1 if it reaches ``threshold``, else 0.

    The score is the mean label of the ``k`` nearest neighbours, including ties with the k-th, weighted by
    cosine similarity; ``similarity`` is that of the nearest neighbour. A text with no positive similarity to any
    reference vector (possible for empty text) gets the mean of all reference labels, or 0.5 if there are none.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.space.to_arrays(), model.voters, model.votes)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space_arrays, ref_vectors, ref_labels = broadcast_model.value
        space = LatentSpace.from_arrays(*space_arrays)
        for block in iter_text_blocks(batches):
            scores, similarity = knn_vote(
                space.embed(block["text"]), ref_vectors, ref_labels, k
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": scores, "similarity": similarity}
            )

    scored = select_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double, similarity double"
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "similarity",
    )


def knn_vote(
    vectors: np.ndarray, ref_vectors: np.ndarray, ref_labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's weighted kNN vote and its cosine similarity to the nearest neighbour."""
    top_cosines = np.zeros((len(vectors), k))
    candidates = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
    for start in range(0, len(ref_vectors), BLOCK_VOTERS):
        cosines = vectors @ ref_vectors[start : start + BLOCK_VOTERS].T
        top_cosines = np.partition(np.hstack([top_cosines, cosines]), -k, axis=1)[
            :, -k:
        ]
        row_idx, ref_idx = np.nonzero(
            cosines >= np.maximum(top_cosines[:, :1] - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        candidates.append(
            (row_idx, cosines[row_idx, ref_idx], ref_labels[start + ref_idx])
        )
    row_idx, cosines, labels = map(np.concatenate, zip(*candidates))
    weights = cosines * (cosines >= top_cosines[row_idx, 0] - _TIE_TOLERANCE)
    weighted_sum, total_weight = (
        np.bincount(row_idx, values, len(vectors))
        for values in (weights * labels, weights)
    )
    fallback = np.full(len(vectors), ref_labels.mean() if len(ref_labels) else 0.5)
    return np.divide(
        weighted_sum, total_weight, out=fallback, where=total_weight > 0
    ), np.minimum(top_cosines.max(axis=1), 1)


def _collect_reference_vectors(
    examples: DataFrame, space: LatentSpace
) -> tuple[np.ndarray, np.ndarray]:
    dimensions = space.axes.shape[1]

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            vectors = to_list_array(
                space.embed(block["text"]).ravel(),
                np.arange(len(block) + 1) * dimensions,
            )
            yield pa.record_batch({"vector": vectors, "vote": block["vote"]})

    references = examples.mapInArrow(
        embed_batches, "vector array<double>, vote double"
    ).toArrow()
    return (
        flatten_lists(references["vector"])[0].reshape(len(references), dimensions),
        references["vote"].to_numpy(),
    )
