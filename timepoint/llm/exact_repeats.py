"""Exact substring deduplication with a distributed suffix array (Lee et al., 2022).

Sampled splitters range-partition the suffixes, ordered as in :mod:`timepoint.llm.suffix_order`, into
equal-sized buckets. Each bucket sorts its suffixes and compares adjacent ones byte for byte. A suffix's
position is the last part of its sort key, so even copies of one passage are spread over many buckets. See
:mod:`timepoint.llm.corpus` for how invalid and duplicate rows are handled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays
from timepoint.llm.corpus import select_texts
from timepoint.llm.shuffles import prefiltered_join, count_keys
from timepoint.llm.suffix_order import (
    FREQUENT_HASH_SLOTS,
    TOKEN_BYTES,
    Suffixes,
    split_into_runs,
    find_repeated_spans,
    deduplicate_runs,
    string_hashes,
)
from timepoint.session import get_shuffle_partitions
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

SUFFIXES_PER_BUCKET = 1 << 21

# Approximate cap on the number of broadcast splitters. A corpus that would need more gets larger buckets instead.
MAX_SPLITTERS = 1 << 20

_SAMPLES_PER_BUCKET = 16
_BUCKETS_PER_TASK = 4
_SERIALIZE_CHUNK_BYTES = 1 << 23


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove repeated substrings of at least ``length`` bytes.

    Returns each document's UTF-8 size (``n_bytes``), sorted ``removed`` spans and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs at another position, in
    the same or another document, even if the occurrences overlap. All copies are removed. Substrings never
    cross document boundaries, and a span boundary may fall inside a multi-byte character.
    """
    if length < TOKEN_BYTES:
        raise ValueError(f"repeats must be at least {TOKEN_BYTES} bytes long")
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    sample = _sample_suffixes(texts, length, bucket_suffixes)
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent_slots = broadcast(_find_frequent_hash_slots(sample))
    splitters = broadcast(_select_splitters(sample, length, frequent_slots))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate runs map-side and bucket them. Duplicate spans bypass the sort under a negative bucket id."""
        for batch in arrays.rebatch_by_text_size(batches, _SERIALIZE_CHUNK_BYTES):
            runs = pa.concat_tables(
                split_into_runs(chunk, length, frequent_slots.value)
                for chunk in arrays.rebatch_by_text_size([batch])
            )
            duplicate_spans, distinct_runs = deduplicate_runs(runs.combine_chunks())
            partitions = [
                (batch["doc_id"][0].as_py() | -(2**63), duplicate_spans),
                *_partition_by_bucket(distinct_runs, splitters.value, length),
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {"bucket": bucket, "rows": _serialize_rows(rows)}
                    for bucket, rows in partitions
                ]
            )

    def find_bucket_repeats(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        keys = splitters.value
        rows = pa.concat_tables(
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in group["rows"]
        )
        if bucket < 0:
            return rows
        lower, upper = (keys[i : i + 1].tobytes() or None for i in (bucket - 1, bucket))
        return find_repeated_spans(rows, lower, upper, length)

    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        len(splitters.value) // _BUCKETS_PER_TASK,
    )
    buckets = (
        texts.mapInArrow(assign_buckets, "bucket long, rows binary")
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
    )
    spans = buckets.applyInArrow(
        find_bucket_repeats, "doc_id long, start long, end long"
    )
    spans = materialize(
        spans.groupBy("doc_id").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return prefiltered_join(texts, spans, "doc_id", "left").mapInArrow(
        _remove_spans, schema
    )


def _sample_suffixes(texts: DataFrame, length: int, bucket_suffixes: int) -> DataFrame:
    """Sample a few suffixes per bucket evenly across all texts, returning their ``start`` and first ``length`` bytes."""
    suffix_count = greatest(lit(0), F.length("text") - length + 1).cast("long")
    total_suffixes = texts.agg(F.sum(suffix_count)).first()[0] or 0
    n_buckets = min(
        MAX_SPLITTERS,
        max(
            get_shuffle_partitions(texts.sparkSession),
            total_suffixes // bucket_suffixes,
        ),
    )
    stride = lit(total_suffixes // (n_buckets * _SAMPLES_PER_BUCKET) + 1).cast("long")
    offset = pmod(xxhash64("doc_id"), stride)
    return materialize(
        texts.filter(offset < suffix_count)
        .select(
            "doc_id",
            "text",
            explode(sequence(offset, suffix_count - 1, stride)).alias("start"),
        )
        .withColumn("text", expr(f"substring(text, int(start) + 1, {length})"))
    )


def _find_frequent_hash_slots(sample: DataFrame) -> np.ndarray:
    """Return a boolean mask of the hash slots of substrings that are frequent in the sample."""

    def hash_substrings(texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(texts)
        return string_hashes(data)[arrays.full_window_starts(offsets, TOKEN_BYTES)[0]]

    frequent_hashes = count_keys(sample, hash_substrings).filter(
        f"count >= {_SAMPLES_PER_BUCKET // 4}"
    )
    slots = (
        frequent_hashes.selectExpr(f"key & {FREQUENT_HASH_SLOTS - 1} AS slot")
        .distinct()
        .toArrow()
    )
    is_frequent = np.zeros(FREQUENT_HASH_SLOTS, bool)
    is_frequent[slots["slot"].to_numpy()] = True
    return is_frequent


def _select_splitters(
    sample: DataFrame, length: int, frequent_slots: Broadcast
) -> np.ndarray:
    """Return the sort keys of evenly spaced suffixes in the sorted sample.

    The sample is range-partitioned on the full key, so common prefixes can't cause skew. Each partition
    starts a new bucket.
    """

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            runs = split_into_runs(batch, length, frequent_slots.value)
            keys = Suffixes(
                runs.drop("start").append_column("start", batch["start"]), length
            ).keys()
            yield pa.record_batch(
                {"key": arrays.to_binary_array(keys, np.arange(len(keys) + 1))}
            )

    keys = materialize(sample.mapInArrow(compute_sort_keys, "key binary"))
    ranked = keys.orderBy("key").withColumn("serial", monotonically_increasing_id())
    splitters = (
        ranked.filter(f"serial % {_SAMPLES_PER_BUCKET} = 0").select("key").toArrow()
    )
    return np.sort(
        arrays.flatten_bytes(splitters["key"].combine_chunks())[0].view(
            f"S{length + 24}"
        )
    )


def _partition_by_bucket(
    runs: pa.Table, splitters: np.ndarray, length: int
) -> Iterator[tuple[int, pa.Table]]:
    """Return ``(bucket, runs)`` pairs, assigning each run to every bucket that contains one of its suffixes.

    The token determines the bucket for the whole run, unless a splitter has the same token.
    """
    splitter_tokens = np.ndarray(
        len(splitters), ">u8", splitters, strides=splitters.strides
    ).astype(np.uint64)
    first, last = (
        np.searchsorted(splitter_tokens, runs["token"].to_numpy(), side)
        for side in ("left", "right")
    )
    n_buckets = len(splitters) + 1
    boundary_runs = np.flatnonzero(first < last)
    assignments = [(np.arange(len(runs)) * n_buckets + first)[first == last]]
    for chunk in np.array_split(
        boundary_runs, len(boundary_runs) * length // arrays.SLICE_BYTES + 1
    ):
        suffixes = Suffixes(runs.take(chunk), length)
        assignments.append(
            np.unique(
                chunk[suffixes.run] * n_buckets
                + np.searchsorted(splitters, suffixes.keys(), "right")
            )
        )
    run_indices, bucket_ids = np.divmod(np.concatenate(assignments), n_buckets)
    sorted_runs = runs.take(
        run_indices[np.lexsort((runs["token"].to_numpy()[run_indices], bucket_ids))]
    )
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    return zip(
        buckets.tolist(),
        map(sorted_runs.slice, arrays.lengths_to_offsets(sizes), sizes),
    )


def _serialize_rows(rows: pa.Table) -> bytes:
    """Serialize rows to a single compressed Arrow IPC stream, which halves the shuffle size."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        doc_starts = offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
        is_removed = arrays.span_mask(
            len(data),
            *(
                endpoint.to_numpy() + doc_starts
                for endpoint in batch["spans"].flatten().flatten()
            ),
        )
        starts, ends = arrays.find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[arrays.parent_indices(span_offsets)]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(removed, span_offsets),
                "kept": arrays.to_binary_array(
                    data[~is_removed],
                    offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
