"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Maximum number of words and token ids cached per worker.
MAX_CACHED_WORDS = 1 << 22
MAX_CACHED_IDS = 1 << 23

_PROBE_TEXT = "It's  A\ttrial, ISN'T it?!\nCafé no. 12 (x-y)... "


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file, by default :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.

    Tasks call the returned function to get their encoder. It is cached on the broadcast value, which a
    worker reuses across tasks.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            # Spark allocates one core per task, but the library uses all cores by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that ignores case and whitespace encodes each word independently of its context, so the
    ids are cached by the word's 64-bit fingerprint. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self,
        definition: str,
        max_cached_words: int = MAX_CACHED_WORDS,
        max_cached_ids: int = MAX_CACHED_IDS,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special_openers = {token.content[:2].lower() for token in added_tokens}
        # Each cache entry holds a word's fingerprint and one integer packing the pool offset and count of its ids.
        self._memo = np.zeros((max_cached_words, 2), np.int64)
        self._pool = np.empty(max_cached_ids, np.int32)
        self._pooled = 0
        probe_ids, _ = self._encode_words(pa.array([_PROBE_TEXT]))
        self._splits_at_words = [probe_ids.tolist()] == self._encode_each([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each text."""
        if self._splits_at_words:
            return self._encode_words(texts)
        return _flatten_ids(self._encode_each(texts.to_pylist()))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pooled >= len(self._pool) * 7 // 8:
            self._memo[:], self._pooled = 0, 0
        data, bounds = self._folded(texts)
        is_letter = (data | 32) - 97 < 26
        is_punctuation = (data == ord(".")) | (data == ord(","))
        split_points = np.concatenate(
            [bounds, np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1]
        )
        starts, ends = arrays.find_true_runs(~arrays.is_whitespace(data), split_points)
        keys = arrays.hash_spans(data, starts, ends).view(np.int64)
        cached_keys, pool_refs = self._memo.take(keys % len(self._memo), axis=0).T

        misses = np.flatnonzero(cached_keys != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        raw = data.tobytes()
        spans = zip(
            starts[misses[first_indices]].tolist(), ends[misses[first_indices]].tolist()
        )
        new_pool_refs = self._add_to_pool(
            [raw[start:end].decode() for start, end in spans]
        )
        self._memo[new_keys % len(self._memo)] = np.column_stack(
            [new_keys, new_pool_refs]
        )
        pool_refs[misses] = new_pool_refs[inverse]

        counts = pool_refs & 0xFFFFFFFF
        ids = self._pool.take(arrays.concat_ranges(pool_refs >> 32, counts))
        return ids, arrays.lengths_to_offsets(counts)[np.searchsorted(starts, bounds)]

    def _folded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase ASCII bytes, except before a possible accent or in texts that may contain a special token."""
        data, bounds = arrays.flatten_bytes(texts)
        should_lower = data - 65 < 26
        should_lower[:-1] &= data[1:] < 128
        for prefix in self._special_openers:
            has_prefix = np.asarray(pc.match_substring(texts, prefix, ignore_case=True))
            if has_prefix.any():
                should_lower &= ~has_prefix[arrays.parent_indices(bounds)]
        return data + should_lower * np.uint8(32), bounds

    def _add_to_pool(self, words: list[str]) -> np.ndarray:
        """Encode words into the pool and return packed offsets and counts. Words of only a-z use the model directly."""
        model = self._tokenizer.model
        plain_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        fallback_ids = iter(
            self._encode_each(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        ids, bounds = _flatten_ids(
            [
                (
                    [token.id for token in model.tokenize(word)]
                    if is_plain
                    else next(fallback_ids)
                )
                for word, is_plain in zip(words, plain_mask)
            ]
        )
        start, self._pooled = self._pooled, self._pooled + len(ids)
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._pooled)
        self._pool[start : self._pooled] = ids
        return (start + bounds[:-1]) << 32 | np.diff(bounds)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batched(texts, 512)
            for encoding in encode(batch, add_special_tokens=False)
        ]


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(
        chain.from_iterable(id_lists), np.int32
    ), arrays.lengths_to_offsets(list(map(len, id_lists)))
