"""NumPy views of Arrow batches, and the fingerprints that tasks compute on them.

A list of lists is kept flat, with *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timepoint.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# So much text keeps the arrays derived from it in the processor's cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, ..., start + length - 1`` of each range, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the row before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans, which may overlap."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, ends, 1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes add up to ``limit`` at most; a larger item stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``. No text is cut."""
    for batch in batches:
        for rows in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, limit
        ):
            yield batch[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries without nulls, and their bounds."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    wide = texts.cast(pa.large_binary())
    first = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset]
    return np.frombuffer(wide.buffers()[2], np.uint8, bounds[-1], first), bounds


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of lists without nulls, and their bounds."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of each list of numbers."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a blank, a tab or a line, page or carriage control."""
    return (data == 32) | (data - 9 < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + (data - 65 < 26) * np.uint8(32)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each span of bytes."""
    lengths = ends - starts
    parts = np.maximum(1, (lengths + 7) >> 3)
    bounds = lengths_to_offsets(parts)
    part_no = concat_ranges(0, parts)
    loaded = sliding_uint64(data)[np.repeat(starts, parts) + 8 * part_no]
    loaded[bounds[1:] - 1] <<= (8 * (8 * parts - lengths)).view(np.uint64)
    scrambled = mix64(mix64(loaded) + part_no.view(np.uint64) * GOLDEN_RATIO_64)
    return mix64(np.add.reduceat(scrambled, bounds[:-1]) + lengths.view(np.uint64))


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each longest run of true values starts and ends. No run crosses a bound."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    joined[bounds] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of each text's words, with A to Z in lower case, and their bounds."""
    data, bounds = flatten_bytes(texts)
    starts, ends = find_true_runs(~is_whitespace(data), bounds)
    return hash_spans(lower_ascii(data), starts, ends), np.searchsorted(starts, bounds)


def hash_windows(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """At each position, a fingerprint of ``width`` values that lie ``step`` apart, from there on.

    Windows run over the ends of lists; :func:`whole_windows` names those that don't.
    """
    combined = hashes.copy()
    for distance in range(step, width * step, step):
        combined *= GOLDEN_RATIO_64
        combined[:-distance] += hashes[distance:]
    return mix64(combined)


def full_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions where ``width`` values of one list start, and their bounds."""
    counts = np.maximum(0, np.diff(bounds) - width + 1)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """At each position, where the least of the next ``width`` hashes is, by their upper halves.

    The first wins a tie, so equal stretches always choose the same place within themselves.
    """
    keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & 0xFFFFFFFF).view(np.int64)
