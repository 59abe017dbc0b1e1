"""Text embeddings from latent semantic analysis (Deerwester et al., 1990).

Each text has three feature types: words, word-shape unigrams and bigrams (``Aa,`` for "Hello,"), and
length and lexical diversity statistics. Terms are weighted by TF-IDF and each feature type is L2-normalised
separately, so that a large vocabulary doesn't dominate the structural features. The top right singular vectors
of that matrix are computed by subspace iteration (Halko et al., 2011), with one Spark pass per iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays
from timepoint.llm.shuffles import sum_counter_tables

register_module_by_value(__name__)

# Maximum number of texts vectorised at once.
BLOCK_ROWS = 256

# A term id is its feature type followed by this many bits of its hash.
_TERM_BITS = 18
_NUM_FEATURE_TYPES = 3
_NUM_TERMS = _NUM_FEATURE_TYPES << _TERM_BITS

_OVERSAMPLING_DIMENSIONS = 16
_EPSILON = 1e-9


class Vocabulary(NamedTuple):
    """The column index of each term (-1 if out of vocabulary) and the inverse document frequency of each column."""

    columns: np.ndarray
    rarity: np.ndarray

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices present in a block of texts and the TF-IDF matrix over those columns."""
        rows, terms, counts = count_terms(texts)
        in_vocabulary = self.columns[terms] >= 0
        rows, terms, columns = (
            rows[in_vocabulary],
            terms[in_vocabulary],
            self.columns[terms[in_vocabulary]],
        )
        weights = (1 + np.log(counts[in_vocabulary])) * self.rarity[columns]
        norm_groups = rows * _NUM_FEATURE_TYPES + (terms >> _TERM_BITS)
        active_columns, local_columns = np.unique(columns, return_inverse=True)
        tfidf = np.zeros((len(texts), len(active_columns)))
        tfidf[rows, local_columns] = (
            weights / np.sqrt(np.bincount(norm_groups, weights**2))[norm_groups]
        )
        return active_columns, tfidf


class LatentSpace(NamedTuple):
    """A vocabulary and a projection matrix with one row per vocabulary column."""

    vocabulary: Vocabulary
    axes: np.ndarray

    @classmethod
    def from_arrays(
        cls, columns: np.ndarray, idf: np.ndarray, axes: np.ndarray
    ) -> LatentSpace:
        return cls(Vocabulary(columns, idf), axes)

    def to_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return plain arrays that can be saved, or broadcast to executors that lack this package."""
        return *self.vocabulary, self.axes

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text in a block, or zeros if its projection is negligible."""
        active_columns, tfidf = self.vocabulary.weigh(texts)
        vectors = tfidf @ self.axes[active_columns]
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.divide(
            vectors, norms, out=np.zeros_like(vectors), where=norms > _EPSILON
        )


def fit_vocabulary(texts: DataFrame, size: int) -> Vocabulary:
    """Select the top ``size`` terms in ``text`` by document frequency, breaking ties by lowest term id."""

    def count_doc_freqs(
        counters: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for block in iter_text_blocks(batches):
            np.add.at(counters, count_terms(block["text"])[1], 1.0)
            counters[_NUM_TERMS] += len(block)

    totals = sum_counter_tables(texts.select("text"), _NUM_TERMS + 1, count_doc_freqs)
    doc_freqs = totals[:_NUM_TERMS]
    num_docs = totals[_NUM_TERMS]
    top_terms = np.argsort(-doc_freqs, kind="stable")[
        : min(size, np.count_nonzero(doc_freqs))
    ]
    columns = np.full(_NUM_TERMS, -1, np.int32)
    columns[top_terms] = np.arange(len(top_terms))
    return Vocabulary(columns, np.log1p(num_docs / doc_freqs[top_terms]))


def fit_latent_space(
    texts: DataFrame, vocabulary: Vocabulary, dimensions: int, iterations: int = 3
) -> LatentSpace:
    """Fit a truncated SVD with at most ``dimensions`` components. Each iteration scans ``texts`` once."""
    axes = np.random.default_rng(0).standard_normal(
        (len(vocabulary.rarity), dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(iterations):
        if not axes.size:
            break
        basis, singular_values, _ = np.linalg.svd(
            _multiply_by_gram_matrix(texts, vocabulary, axes), full_matrices=False
        )
        axes = basis[:, singular_values > _EPSILON * singular_values[0]]
    return LatentSpace(vocabulary, np.ascontiguousarray(axes[:, :dimensions]))


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks bounded by row count and bytes of ``text``. A single text is never split."""
    max_bytes = 2 * arrays.SLICE_BYTES
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // BLOCK_ROWS
        )
        yield from (batch[rows] for rows in arrays.chunk_by_size(sizes, max_bytes))


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and count of each distinct term in each text."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends = arrays.find_true_runs(~arrays.is_whitespace(data), offsets)
    rows = arrays.parent_indices(np.searchsorted(starts, offsets))
    word_terms = _count_hashed_terms(
        0, rows, arrays.hash_spans(arrays.lower_ascii(data), starts, ends)
    )

    shapes = _hash_word_shapes(data, starts, ends)
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigrams = arrays.hash_windows(shapes, 2)[bigram_starts]
    shape_terms = _count_hashed_terms(
        1, np.append(rows, rows[bigram_starts]), np.append(shapes, bigrams)
    )

    num_words, num_distinct = (
        np.bincount(row_indices, minlength=len(texts))
        for row_indices in (rows, word_terms[0])
    )
    log_buckets = np.log2(
        [num_words + 1, num_distinct + 1, (num_words + 1) / (num_distinct + 1)]
    ).astype(np.uint64)
    stat_hashes = arrays.mix64(log_buckets + np.array([[64], [128], [192]], np.uint64))
    stat_terms = _count_hashed_terms(
        2, np.tile(np.arange(len(texts)), len(stat_hashes)), stat_hashes.ravel()
    )
    return tuple(map(np.concatenate, zip(word_terms, shape_terms, stat_terms)))


def _hash_word_shapes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word after collapsing every run of capitals, other letters or digits to one character."""
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[ord("0") : ord("9") + 1], char_classes[ord("A") : ord("Z") + 1] = ord(
        "0"
    ), ord("A")
    char_classes[ord("a") : ord("z") + 1] = char_classes[128:] = ord("a")
    symbols = char_classes.take(data)
    keep_mask = arrays.changes(symbols) | (
        (symbols != ord("a")) & (symbols != ord("A")) & (symbols != ord("0"))
    )
    keep_mask[starts] = True
    indices = np.flatnonzero(keep_mask)
    return arrays.hash_spans(
        symbols[indices],
        np.searchsorted(indices, starts),
        np.searchsorted(indices, ends),
    )


def _count_hashed_terms(
    feature_type: int, rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = rows << _TERM_BITS | (hashes >> (64 - _TERM_BITS)).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return (
        keys >> _TERM_BITS,
        feature_type << _TERM_BITS | keys & ((1 << _TERM_BITS) - 1),
        counts,
    )


def _multiply_by_gram_matrix(
    texts: DataFrame, vocabulary: Vocabulary, axes: np.ndarray
) -> np.ndarray:
    broadcast_space = texts.sparkSession.sparkContext.broadcast(
        LatentSpace(vocabulary, axes).to_arrays()
    )

    def accumulate_product(
        counters: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        space = LatentSpace.from_arrays(*broadcast_space.value)
        product = counters.reshape(space.axes.shape)
        for block in iter_text_blocks(batches):
            active_columns, tfidf = space.vocabulary.weigh(block["text"])
            product[active_columns] += tfidf.T @ (tfidf @ space.axes[active_columns])

    try:
        return sum_counter_tables(
            texts.select("text"), axes.size, accumulate_product
        ).reshape(axes.shape)
    finally:
        broadcast_space.destroy()
