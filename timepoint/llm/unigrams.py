"""A unigram model with additive smoothing, used as a baseline for stronger language models.

A text's tokens are its words, with A-Z lowercased, followed by one end token. Words are identified by
64-bit fingerprints. See :mod:`timepoint.llm.corpus` for how edge-case rows are handled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, log10, size

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import to_list_array, rebatch_by_text_size, hash_words
from timepoint.llm.corpus import select_texts
from timepoint.llm.shuffles import count_keys
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

_END_TOKEN = 0


def count_tokens(docs: DataFrame) -> DataFrame:
    """Compute and materialize the ``count`` of each token ``key`` in the documents."""
    return materialize(
        count_keys(select_texts(docs), lambda texts: _tokenize(texts)[0])
    )


def score_tokens(
    docs: DataFrame,
    counts: DataFrame,
    smoothing: float = 0.1,
    max_shared: int = 1 << 20,
) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known`` and log10 probability ``base_score``, with ``train_tokens``.

    Up to ``max_shared`` of the most frequent tokens are broadcast for a map-side lookup. The rest
    are joined with their counts; they are rare, so they do not skew the join.
    """
    log2_count = (length(F.bin("count")) - 1).alias("octave")
    histogram = (
        counts.groupBy(log2_count)
        .agg(count("*").alias("distinct"), F.sum("count").alias("total"))
        .collect()
    )
    total = sum(row.total for row in histogram)
    vocab_size = sum(row.distinct for row in histogram)
    cutoff = next(
        n
        for n in range(64)
        if sum(row.distinct for row in histogram if row.octave >= n) <= max_shared
    )
    frequent = counts.where(log2_count >= cutoff).toArrow()
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )

    def score_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, frequencies = broadcast.value
        index = pd.Index(keys)
        gains = np.append(np.log10(1 + frequencies / smoothing), 0)
        for batch in rebatch_by_text_size(batches):
            tokens, bounds = _tokenize(batch["text"])
            positions = index.get_indexer(tokens)
            rare_indices = np.flatnonzero(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "gain": np.add.reduceat(gains[positions], bounds[:-1]),
                    "rare": to_list_array(
                        tokens[rare_indices], np.searchsorted(rare_indices, bounds)
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, gain double, rare array<long>"
    partial_scores = materialize(
        select_texts(docs).mapInArrow(score_frequent_tokens, schema)
    )
    rare_scores = (
        partial_scores.select("doc_id", explode("rare").alias("key"))
        .join(counts.where(log2_count < cutoff), "key")
        .groupBy("doc_id")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
    )
    unknown_log_prob = math.log10(smoothing / (total + smoothing * (vocab_size + 1)))
    return (
        partial_scores.withColumn("rare", size("rare"))
        .join(rare_scores, "doc_id", "left")
        .fillna(0)
        .select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - rare + rare_known AS n_known"),
            lit(total).cast("long").alias("train_tokens"),
            (col("n_tokens") * unknown_log_prob + col("gain") + col("rare_gain")).alias(
                "base_score"
            ),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = hash_words(texts)
    return np.insert(words, bounds[1:], _END_TOKEN).view(np.int64), bounds + np.arange(
        len(bounds)
    )
