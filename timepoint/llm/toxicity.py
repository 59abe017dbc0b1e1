"""A toxicity classifier on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

N-grams use sublinear term frequency (TF), one plus the log of the count, which separates one-off from frequent
use without letting one repeated word dominate. Each logistic regression feature is the TF times the n-gram's
log-count ratio between toxic and clean texts. The model is fitted once, on a bounded sample per label, and a score
depends only on the text. See :mod:`timepoint.llm.corpus` for how edge-case rows are handled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import rebatch_by_text_size
from timepoint.llm.corpus import select_texts
from timepoint.llm.examples import sample_examples
from timepoint.llm.logistic import ExampleBlock, fit_logistic
from timepoint.llm.shuffles import merge_key_counts, sum_counter_tables
from timepoint.sources.scratch import ScratchDir

register_module_by_value(__name__)

_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Long texts are hashed in overlapping chunks of this many characters.
STRETCH_CHARACTERS = 1 << 19

# Rolling hash multiplier: the 32-bit golden ratio constant.
_HASH_MULTIPLIER = 0x9E3779B1

# Non-alphanumeric ASCII code points are word separators. The last entry covers all non-ASCII code points.
_IS_WORD_SEPARATOR = np.array(
    [not chr(code).isalnum() for code in range(128)] + [False]
)


class ToxicityModel(NamedTuple):
    """The selected n-gram hash buckets, each with its fitted weight times its log-count ratio."""

    gram_lengths: range
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    gram_lengths: range = range(3, 8),
    min_g_statistic: float = 15.0,
    l2_penalty: float = 0.1,
    examples_per_label: int = 4_000,
) -> ToxicityModel:
    """Fit the classifier on the documents labeled by the ``toxic`` column of ``labels``.

    At most ``examples_per_label`` documents are sampled per label and weighted by how many they represent,
    so the regression approximates a fit on all labels. Duplicate texts become one example with their summed
    weight. Null labels are ignored, and a document with several labels takes the maximum.

    An n-gram is selected if the G statistic of its counts is at least ``min_g_statistic``; below that, its
    ratio is attributed to chance. ``l2_penalty`` scales the squared weights relative to the summed loss. If
    either class has no examples, nothing can be learned and the model scores every text 0.5.
    """

    def count_ngrams(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in rebatch_by_text_size(batches):
            rows, buckets, term_freqs = _extract_ngrams(batch["text"], gram_lengths)
            np.add.at(
                table,
                buckets + _NUM_BUCKETS * batch["label"].to_numpy()[rows],
                term_freqs,
            )

    with ScratchDir(docs.sparkSession) as scratch:
        sampled = sample_examples(
            select_texts(docs), labels, "toxic", examples_per_label
        )
        examples = scratch.hold(
            sampled.groupBy("text", "label").agg(F.sum("stands_for").alias("weight"))
        )
        clean, toxic = sum_counter_tables(
            examples, 2 * _NUM_BUCKETS, count_ngrams
        ).reshape(2, -1)
        buckets, ratios = log_count_ratios(toxic, clean, min_g_statistic)
        if not len(buckets):
            return ToxicityModel(gram_lengths, buckets, ratios, 0.0)
        coefficients = _fit_regression(
            examples, ToxicityModel(gram_lengths, buckets, ratios, 0.0), l2_penalty
        )
    return ToxicityModel(
        gram_lengths, buckets, ratios * coefficients[:-1], float(coefficients[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each document's ``score`` from 0 to 1, with ``predicted`` 1 if it is at least ``threshold``, else 0.

    An empty text is scored from the bias alone.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, _, values in _extract_features(batches, model):
            margin = model.bias + np.bincount(rows, values, len(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -margin))}
            )

    scores = select_texts(docs).mapInArrow(score_partition, "doc_id long, score double")
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def log_count_ratios(
    toxic: np.ndarray, clean: np.ndarray, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that pass a G-test between the classes, and their smoothed log-count ratios."""
    totals = np.array([[toxic.sum()], [clean.sum()]])
    if not totals.all():
        return np.empty(0, np.int64), np.empty(0)
    class_shares = totals / totals.sum()
    max_g_per_count = -2 * np.log(class_shares.ravel())
    candidates = np.flatnonzero(
        (toxic >= min_g_statistic / max_g_per_count[0])
        | (clean >= min_g_statistic / max_g_per_count[1])
    )
    counts = np.stack([toxic[candidates], clean[candidates]])
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_shares * counts.sum(axis=0)))
    ).sum(axis=0)
    is_significant = g_statistic >= min_g_statistic
    log_rates = np.log((counts[:, is_significant] + 2 * class_shares) / totals)
    return candidates[is_significant], log_rates[0] - log_rates[1]


def _fit_regression(
    examples: DataFrame, ratio_model: ToxicityModel, l2_penalty: float
) -> np.ndarray:
    """Fit the weights and bias in one task on sorted examples, so the result is independent of partitioning."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            ExampleBlock(
                *(np.array(batch[name]) for name in ("label", "weight")),
                np.bincount(rows, minlength=len(batch)),
                features.astype(np.int32),
                values.astype(np.float32),
            )
            for batch, rows, features, values in _extract_features(batches, ratio_model)
        ]
        yield pa.record_batch(
            {"fitted": fit_logistic(blocks, len(ratio_model.buckets), l2_penalty)}
        )

    sorted_examples = examples.coalesce(1).sortWithinPartitions("text", "label")
    return (
        sorted_examples.mapInArrow(fit_partition, "fitted double")
        .toArrow()["fitted"]
        .to_numpy()
    )


def _extract_features(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batch slices with the row indices, feature indices and weighted TFs of the model's n-grams."""
    bucket_mask = np.zeros(_NUM_BUCKETS, bool)
    bucket_mask[model.buckets] = True
    for batch in rebatch_by_text_size(batches):
        rows, buckets, term_freqs = _extract_ngrams(
            batch["text"], model.gram_lengths, bucket_mask
        )
        features = np.searchsorted(model.buckets, buckets)
        yield batch, rows, features, model.weights[features] * term_freqs


def _extract_ngrams(
    texts: pa.Array, lengths: range, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and sublinear TF of each distinct n-gram, sorted. Ignores case and punctuation."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    codes = np.where(_IS_WORD_SEPARATOR.take(codes, mode="clip"), np.uint32(32), codes)
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    keys = counts = np.empty(0, np.int64)
    for start in range(0, len(codes), STRETCH_CHARACTERS):
        chunk = slice(start, start + STRETCH_CHARACTERS + lengths.stop)
        keys, counts = merge_key_counts(
            keys,
            counts,
            _ngram_keys(codes[chunk], row_ids[chunk], lengths, bucket_mask),
        )
    return keys >> _BUCKET_BITS, keys & (_NUM_BUCKETS - 1), 1 + np.log(counts)


def _ngram_keys(
    codes: np.ndarray,
    row_ids: np.ndarray,
    lengths: range,
    bucket_mask: np.ndarray | None,
) -> np.ndarray:
    """Return a packed (row, bucket) key for each n-gram that starts within a chunk."""
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for length in range(1, lengths.stop):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in lengths:
            buckets = hashes[:STRETCH_CHARACTERS] >> (32 - _BUCKET_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            starts = starts[row_ids[starts] == row_ids[starts + length - 1]]
            keys.append(
                row_ids[starts].astype(np.int64) << _BUCKET_BITS | buckets[starts]
            )
    return np.concatenate(keys)
