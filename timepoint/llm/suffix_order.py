"""Suffix ordering and per-bucket suffix sorting.

Only the first ``length`` bytes of a suffix matter. Its *leading token* (minimizer) is the minimum hash
of their 32-byte substrings. Suffixes are ordered by that token, then by their bytes, then by
position. Equal suffixes have equal tokens, so they are adjacent, as in any suffix array.
Consecutive suffixes of a text usually share a token too, so they are shuffled together as a *run* that
stores their bytes once. This shuffles about three times the text size instead of ``length`` times.

A substring that is *frequent* in the corpus is used as the token only if the suffix has no other. This
avoids skew from the many different suffixes around copies of a passage sharing one token.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays

register_module_by_value(__name__)

TOKEN_BYTES = 32

# Size of the lookup table that flags frequent substrings by hash.
FREQUENT_HASH_SLOTS = 1 << 22

# In periodic text a token recurs indefinitely, so its runs are split at roughly this interval in bytes.
_PERIODIC_RUN_LENGTH = 256


def string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the :data:`TOKEN_BYTES` bytes starting at each position."""
    return arrays.hash_windows(
        arrays.sliding_uint64(data).copy(), TOKEN_BYTES // 8, step=8
    )


def split_into_runs(
    texts: pa.RecordBatch, length: int, is_frequent: np.ndarray
) -> pa.Table:
    """Group all suffixes of at least ``length`` bytes into runs. ``recurs`` flags runs that repeat their token."""
    data, bounds = arrays.flatten_bytes(texts["text"])
    hashes = string_hashes(data) & (2**63 - 1)
    hashes[is_frequent.take(hashes.view(np.int64) & (FREQUENT_HASH_SLOTS - 1))] |= 2**63
    starts, _ = arrays.full_window_starts(bounds, length)
    anchors = arrays.sliding_argmin(hashes, length - TOKEN_BYTES + 1)[starts]
    anchor_changes = np.flatnonzero(arrays.changes(anchors))
    tokens = hashes[anchors[anchor_changes]]
    doc_indices = np.searchsorted(bounds, starts[anchor_changes], "right") - 1
    offsets = starts[anchor_changes] - bounds[doc_indices]
    run_heads = np.flatnonzero(
        arrays.changes(tokens, doc_indices, offsets // _PERIODIC_RUN_LENGTH)
    )
    run_starts = starts[anchor_changes[run_heads]]
    suffix_counts = np.diff(anchor_changes[run_heads], append=len(starts))
    raw = data.tobytes()
    spans = zip(run_starts.tolist(), (run_starts + suffix_counts + length - 1).tolist())
    return pa.table(
        {
            "token": arrays.mix64(tokens[run_heads]),
            "doc_id": texts["doc_id"].take(doc_indices[run_heads]),
            "start": offsets[run_heads],
            "recurs": np.diff(run_heads, append=len(anchor_changes)) > 1,
            "bytes": pa.array([raw[start:end] for start, end in spans], pa.binary()),
        }
    )


class Suffixes:
    """The suffixes in a table of runs, each with its run index (``run``) and offset into ``data`` (``begins``)."""

    def __init__(self, runs: pa.Table, length: int):
        self._runs, self._length = runs, length
        self.data, bounds = arrays.flatten_bytes(runs["bytes"].combine_chunks())
        self.begins, suffix_bounds = arrays.full_window_starts(bounds, length)
        self.run = arrays.parent_indices(suffix_bounds)
        self.tokens = runs["token"].to_numpy()[self.run]
        self._shifts = runs["start"].to_numpy() - bounds[:-1]

    def places(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected suffix's document id and start offset in that document."""
        run = self.run[indices]
        return (
            self._runs["doc_id"].to_numpy()[run],
            self.begins[indices] + self._shifts[run],
        )

    def keys(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return fixed-width sort keys for the selected suffixes."""
        key_dtype = np.dtype(
            [
                ("token", ">u8"),
                ("bytes", "u1", self._length),
                ("doc_id", ">i8"),
                ("start", ">i8"),
            ]
        )
        keys = np.empty(len(self.run[indices]), key_dtype)
        keys["token"], (keys["doc_id"], keys["start"]) = self.tokens[
            indices
        ], self.places(indices)
        if len(keys):
            keys["bytes"] = sliding_window_view(self.data, self._length)[
                self.begins[indices]
            ]
        return keys.view(f"S{key_dtype.itemsize}")


def deduplicate_runs(runs: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the spans of duplicated runs, which are repeated in full, and the distinct runs."""
    content_ids = runs["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    duplicates = runs.filter(counts[content_ids] > 1)
    return duplicates.select(["doc_id", "start"]).append_column(
        "end", pa.array(_run_end_offsets(duplicates))
    ), runs.take(first_indices)


def find_repeated_spans(
    runs: pa.Table, lower: bytes | None, upper: bytes | None, length: int
) -> pa.Table:
    """Return the byte spans of repeated suffixes in the bucket between the keys ``lower`` and ``upper``.

    ``upper`` is the first suffix of the next bucket. It is included in this sort to detect repeats
    across the bucket boundary. Runs are deduplicated before sorting.
    """
    if upper is not None:
        runs = _ensure_suffix(runs, upper, length)
    runs = runs.sort_by("token")
    duplicate_spans, distinct = deduplicate_runs(runs.filter(_can_repeat(runs)))
    distinct = distinct.filter(_can_repeat(distinct))
    spans = [duplicate_spans]
    group_bounds = np.append(
        np.flatnonzero(arrays.changes(distinct["token"].to_numpy())), len(distinct)
    )
    for chunk in arrays.chunk_by_size(
        np.diff(group_bounds), arrays.SLICE_BYTES // length
    ):
        suffixes = Suffixes(
            distinct[group_bounds[chunk.start] : group_bounds[chunk.stop]], length
        )
        in_range = _suffixes_in_range(suffixes, lower, upper, length)
        ranks = multikey_quicksort(
            suffixes.data, suffixes.begins[in_range], length, suffixes.tokens[in_range]
        )
        repeated = in_range[np.bincount(ranks)[ranks] > 1]
        span_heads = np.flatnonzero(
            arrays.changes(suffixes.begins[repeated] - np.arange(len(repeated)))
        )
        doc_ids, starts = suffixes.places(repeated[span_heads])
        ends = starts + np.diff(span_heads, append=len(repeated)) + length - 1
        spans.append(pa.table({"doc_id": doc_ids, "start": starts, "end": ends}))
    return pa.concat_tables(spans)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int, tokens: np.ndarray
) -> np.ndarray:
    """Rank strings of ``length`` bytes by token, then bytes. A rank is the number of strictly smaller strings.

    ``tokens`` must be sorted. As in Bentley and Sedgewick's algorithm, each partition is split three
    ways around a random pivot's current digit (eight bytes here), and only the equal partition advances
    to the next digit. Each step is vectorized across all partitions.
    """
    digits = arrays.sliding_uint64(data)
    offsets = np.minimum(np.arange(0, length, 8), length - 8)
    is_group_start = arrays.changes(tokens)
    base_ranks = np.flatnonzero(is_group_start)
    depths = np.zeros_like(base_ranks)
    ranks = np.empty_like(starts)
    active = np.random.default_rng(0).permutation(len(starts))
    partition = (np.cumsum(is_group_start) - 1)[active]
    starts = starts[active]
    while len(active):
        digit = digits[starts + offsets[depths][partition]].byteswap()
        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[partition] = digit
        pivot = pivots[partition]
        child = partition + len(base_ranks) * (
            (digit >= pivot).astype(np.int64) + (digit > pivot)
        )
        sizes = np.bincount(child, minlength=3 * len(base_ranks))
        num_less, num_equal, _ = sizes.reshape(3, -1)
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + num_less, base_ranks + num_less + num_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        unsorted = (sizes > 1) & (depths < len(offsets))
        ranks[active] = base_ranks[child]
        remaining = np.flatnonzero(unsorted[child])
        active_partitions = np.flatnonzero(unsorted)
        sizes[active_partitions] = np.arange(len(active_partitions))
        active = active[remaining]
        starts = starts[remaining]
        partition = sizes[child[remaining]]
        base_ranks = base_ranks[active_partitions]
        depths = depths[active_partitions]
    return ranks


def _run_end_offsets(runs: pa.Table) -> np.ndarray:
    return runs["start"].to_numpy() + np.diff(
        arrays.flatten_bytes(runs["bytes"].combine_chunks())[1]
    )


def _can_repeat(runs: pa.Table) -> np.ndarray:
    """Flag runs whose token is shared with another run or recurs within the run. Runs must be sorted by token."""
    is_group_start = arrays.changes(runs["token"].to_numpy())
    return ~(is_group_start & np.roll(is_group_start, -1)) | runs["recurs"].to_numpy()


def _ensure_suffix(runs: pa.Table, key: bytes, length: int) -> pa.Table:
    """Append the suffix encoded by ``key`` as a new run, unless an existing run contains it."""
    token, text, doc_id, start = struct.unpack(f">Q{length}sqq", key)
    doc_runs = runs.filter(runs["doc_id"].to_numpy() == doc_id)
    if (
        (doc_runs["start"].to_numpy() <= start)
        & (start + length <= _run_end_offsets(doc_runs))
    ).any():
        return runs
    return pa.concat_tables(
        [
            runs,
            pa.table([[token], [doc_id], [start], [False], [text]], schema=runs.schema),
        ]
    )


def _suffixes_in_range(
    suffixes: Suffixes, lower: bytes | None, upper: bytes | None, length: int
) -> np.ndarray:
    """Return indices of suffixes within the inclusive bounds. Only runs with a bound's token need checking."""
    in_range = np.ones(len(suffixes.run), bool)
    for bound, compare in ((lower, np.greater_equal), (upper, np.less_equal)):
        if bound is not None:
            boundary_indices = np.flatnonzero(
                suffixes.tokens == int.from_bytes(bound[:8])
            )
            for chunk in np.array_split(
                boundary_indices, len(boundary_indices) // arrays.SLICE_BYTES + 1
            ):
                in_range[chunk] &= compare(
                    suffixes.keys(chunk).astype(f"S{8 + length}"), bound[: 8 + length]
                )
    return np.flatnonzero(in_range)
