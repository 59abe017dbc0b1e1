"""Exact phrase (n-gram) counts per language.

Each text is ASCII-lowercased and split into *segments* at punctuation and line breaks. A phrase is a run of
words within one segment, joined by single spaces. Counts are keyed by the phrase text and pre-aggregated
within each task, so even the most frequent phrase is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays

register_module_by_value(__name__)

# Bytes that end a segment, and bytes that only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

# Pair filter size in 64-bit words (8 MB), regardless of the number of pairs. Each word holds 16 slots of 4 bits.
PAIR_FILTER_WORDS = 1 << 20

_SLICE_BYTES = 1 << 22
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_SEPARATORS))


class WordBatch(NamedTuple):
    """The words of a batch of texts in order, with each word's language and segment id (``pieces``)."""

    words: pa.DictionaryArray
    langs: pa.DictionaryArray
    pieces: np.ndarray

    def starts(self, length: int) -> np.ndarray:
        """Return the start indices of all phrases of ``length`` words. The empty phrase starts at every word."""
        end_segments = self.pieces[max(length - 1, 0) :]
        return np.flatnonzero(end_segments == self.pieces[: len(end_segments)])

    def count(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """Count the phrases of ``length`` words at ``starts``, grouped by ``lang`` and ``phrase``."""
        codes = {f"word{n}": self.words.indices.take(starts + n) for n in range(length)}
        ngrams = pa.table({"lang": self.langs.indices.take(starts), **codes})
        counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        lang, count, *code_columns = (
            counts[name].combine_chunks() for name in ("lang", "count_all", *codes)
        )
        decoded_words = [
            self.words.dictionary.take(column) for column in code_columns
        ] or [pa.repeat("", len(counts))]
        phrase = pc.binary_join_element_wise(*decoded_words, " ")
        return pa.record_batch(
            {"lang": self.langs.dictionary.take(lang), "phrase": phrase, "count": count}
        )

    def marks(self, pair_filter: np.ndarray) -> np.ndarray:
        """Look up the flags of each adjacent word pair in a filter from :func:`build_pair_filter`."""
        word_hashes, lang_hashes = (
            _hash_strings(col.dictionary)[col.indices.to_numpy()]
            for col in (self.words, self.langs)
        )
        indices, shifts = _hash_pair_slots(
            lang_hashes[:-1], word_hashes[:-1], word_hashes[1:], len(pair_filter)
        )
        return (pair_filter[indices] >> shifts & 15).astype(np.uint8)


def count_phrases(
    texts: DataFrame,
    select_phrases: Callable[[WordBatch], Iterator[tuple[np.ndarray, int]]],
) -> DataFrame:
    """Count by ``lang`` and ``phrase`` over the start indices and lengths that ``select_phrases`` yields."""

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _SLICE_BYTES):
            words = split_words(batch["text"], batch["lang"])
            yield from (
                words.count(starts, length)
                for starts, length in select_phrases(words)
                if len(starts)
            )

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_in_batches, "lang string, phrase string, count long"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def build_pair_filter(pairs: DataFrame) -> np.ndarray:
    """Build a fixed-size hash filter of 4-bit flags (``marks``), keyed by ``lang``, ``first`` and ``last`` word.

    The flags of colliding pairs are ORed together, so false positives are possible but false negatives are not.
    """
    size = PAIR_FILTER_WORDS

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, shifts = _hash_pair_slots(
                *(_hash_strings(batch[name]) for name in ("lang", "first", "last")),
                size,
            )
            bits = batch["marks"].to_numpy().astype(np.uint64) << shifts
            yield pa.record_batch(
                {"word": indices.astype(np.int32), "bits": bits.view(np.int64)}
            )

    hashed = pairs.select("lang", "first", "last", "marks").mapInArrow(
        hash_batches, "word int, bits long"
    )
    merged = hashed.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    pair_filter = np.zeros(size, np.int64)
    pair_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return pair_filter.view(np.uint64)


def split_words(texts: pa.Array, langs: pa.Array) -> WordBatch:
    """Split texts into words tagged with their language and segment. Neither array may contain nulls."""
    data, offsets = arrays.flatten_bytes(texts)
    in_word = _IS_WORD_BYTE.take(data)
    starts, ends = arrays.find_true_runs(in_word, offsets)
    words = arrays.to_binary_array(
        arrays.lower_ascii(data[in_word]), arrays.lengths_to_offsets(ends - starts)
    ).view(pa.string())
    row_idx = arrays.parent_indices(np.searchsorted(starts, offsets))
    segment_ids = row_idx + np.searchsorted(
        np.flatnonzero(_IS_SEGMENT_DELIMITER.take(data)), starts
    )
    return WordBatch(
        words.dictionary_encode(),
        langs.cast(pa.string()).dictionary_encode().take(row_idx),
        segment_ids,
    )


def _hash_strings(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    return arrays.hash_spans(data, offsets[:-1], offsets[1:])


def _hash_pair_slots(
    lang_hashes: np.ndarray,
    first_hashes: np.ndarray,
    last_hashes: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    keys = arrays.mix64(
        (lang_hashes * arrays.GOLDEN_RATIO_64 + first_hashes) * arrays.GOLDEN_RATIO_64
        + last_hashes
    )
    return (keys % size).view(np.int64), keys >> 60 << 2
