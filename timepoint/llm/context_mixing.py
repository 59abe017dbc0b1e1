"""A byte-level language model based on online logistic context mixing (Mahoney, 2005).

Every bit of a text is predicted by several contexts. A gate selects a weight vector based on the
contexts' observation counts, the weights mix the predictions in the logistic domain, and an adaptive
probability map calibrates the result.

A byte and all of its context are packed into one 64-bit *event*. The corpus is aggregated into
distinct events and their counts, which makes it feasible to train on every byte:

1. Events are sharded by the two bytes before the predicted byte. A context that includes those bytes
   falls within one shard, which counts its bits exactly. Shorter contexts use broadcast count tables.
   Skewed two-byte keys are subpartitioned by four bytes, and contexts that then span multiple shards are
   aggregated separately by their own keys.
2. Each shard trains a mixer online, and the per-shard weights are then merged.
3. A final pass fits the probability map to the merged mixer's residual errors.

The costs of the most frequent events are broadcast. All other costs are computed per shard and joined.

Texts are ASCII-lowercased and terminated with an end symbol, so an empty text also has a
probability. See :mod:`timepoint.llm.corpus` for null and duplicate handling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays
from timepoint.llm.corpus import select_texts
from timepoint.llm.shuffles import count_keys, salted_join, sum_counter_tables
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)


class ContextSpec(NamedTuple):
    """A predictor's context: the number of preceding bytes (at most six) and whether to use the offset in the word."""

    order: int
    word_offset: bool = False

    @property
    def mask(self) -> int:
        """This context's bitmask over an event, whose high byte is the target and low byte is the word offset."""
        return ((1 << 8 * self.order) - 1) << (
            56 - 8 * self.order
        ) | 0xFF * self.word_offset


CONTEXTS = (
    ContextSpec(0, True),
    ContextSpec(1),
    ContextSpec(2, True),
    ContextSpec(3),
    ContextSpec(4, True),
    ContextSpec(5),
)

_END_SYMBOL = 0xFF
_MAX_WORD_OFFSET = 15
_PSEUDO_COUNT = np.float32(0.25)
_CONFIDENCE_THRESHOLDS = (1, 4, 16, 64)
_LOGIT_LIMIT = 14
_PROBABILITY_MAP_SHAPE = (256, 2 * _LOGIT_LIMIT + 1, 2)
_PRIOR_STRENGTH = 20.0
_EVENTS_PER_BATCH = 2048
_SHARD_EVENTS = 1 << 17
_SHARD_ORDER = 2
_PART_ORDER = 4
_PREDICTED_BYTE_MASK = -1 << 56
_SHORT_CONTEXT_SLOTS = 256 * (_MAX_WORD_OFFSET + 1) * 256
_COST_UNITS_PER_BIT = 1 << 13


class MixingModel(NamedTuple):
    """A fitted model: event counts, short-context bit counts, per-gate weights and the probability map.

    ``frequent`` is a broadcast hash table that caches frequent events and their costs.
    """

    contexts: Sequence[ContextSpec]
    events: DataFrame
    counters: Broadcast
    weights: np.ndarray
    corrections: np.ndarray
    frequent: Broadcast | None = None


class _BitBatch(NamedTuple):
    """Per-bit data for a batch of events: the value, the preceding bits in its byte, the gate and the mixer inputs."""

    values: np.ndarray
    prefixes: np.ndarray
    gates: np.ndarray
    inputs: np.ndarray


def fit_mixing_model(
    docs: DataFrame, contexts: Sequence[ContextSpec] = CONTEXTS, table_bits: int = 22
) -> MixingModel:
    """Fit a model on every byte of the documents.

    The broadcast cost cache has ``2 ** table_bits`` slots; its size does not affect scores.
    ``contexts`` must be ordered from shortest to longest. With no documents, every byte costs eight bits.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    short_contexts = [context for context in contexts if context.order < _SHARD_ORDER]

    def accumulate_bit_counts(
        table: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in batches:
            events = batch["key"].to_numpy().view(np.uint64)
            sample_weights = np.repeat(batch["count"].to_numpy(), 8)
            values, prefixes = _unpack_bits(events)
            for bit_counts, context in zip(
                table.reshape(-1, 2 * _SHORT_CONTEXT_SLOTS), short_contexts
            ):
                np.add.at(
                    bit_counts,
                    2 * _counter_indices(events, prefixes, context) + values,
                    sample_weights.astype(float),
                )

    event_counts = materialize(
        count_keys(
            select_texts(docs), lambda texts: _extract_events(texts, contexts)[0]
        )
    )
    counters = sum_counter_tables(
        event_counts,
        2 * _SHORT_CONTEXT_SLOTS * len(short_contexts),
        accumulate_bit_counts,
    ).astype(np.float32)
    counters_bc = broadcast(
        dict(
            zip(
                (context.mask for context in short_contexts),
                counters.reshape(-1, _SHORT_CONTEXT_SLOTS, 2),
            )
        )
    )
    shards = _shard_events(event_counts, contexts)
    weights = _fit_weights(shards, contexts, counters_bc)
    model = MixingModel(
        contexts,
        event_counts,
        counters_bc,
        weights,
        _fit_corrections(shards, contexts, counters_bc, weights),
    )
    return model._replace(frequent=broadcast(_build_cost_cache(model, 1 << table_bits)))


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each document's ``n_bytes``, log10 probability (``score``) and ``bits_per_byte``.

    The end symbol counts as a byte in ``bits_per_byte``. Scoring does not update the model.
    """
    contexts = model.contexts
    cost_cache = model.frequent

    def lookup_cached_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            events, offsets = _extract_events(batch["text"], contexts)
            cached_keys, costs = cost_cache.value.take(
                _hash_slots(events, len(cost_cache.value)), axis=0
            ).T
            miss_indices = np.flatnonzero(
                (cached_keys != events.view(np.int64)) | (costs == 0)
            )
            costs[miss_indices] = 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets) - 1,
                    "cost": np.add.reduceat(costs, offsets[:-1]),
                    "rare": arrays.to_list_array(
                        events[miss_indices].view(np.int64),
                        np.searchsorted(miss_indices, offsets),
                    ),
                }
            )

    schema = "doc_id long, n_bytes long, cost long, rare array<long>"
    partial_costs = materialize(
        select_texts(docs).mapInArrow(lookup_cached_costs, schema)
    )
    cache_misses = partial_costs.select("doc_id", explode("rare").alias("key"))
    costs = _compute_quantized_costs(
        materialize(cache_misses.select("key").distinct()), model
    ).select("key", "cost")
    miss_costs = (
        salted_join(cache_misses, costs, ["key"], "doc_id")
        .groupBy("doc_id")
        .agg(F.sum("cost").alias("rare_cost"))
    )
    total_bits = (col("cost") + coalesce("rare_cost", lit(0))) / _COST_UNITS_PER_BIT
    return partial_costs.join(miss_costs, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        (-total_bits * math.log10(2)).alias("score"),
        (total_bits / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def event_costs(events: np.ndarray, model: MixingModel) -> np.ndarray:
    """Return the coding cost, in bits, of each event's predicted byte."""
    keys, inverse = np.unique(events.view(np.int64), return_inverse=True)
    query_keys = model.events.sparkSession.createDataFrame(pa.table({"key": keys}))
    return (
        _compute_quantized_costs(query_keys, model)
        .toArrow()
        .sort_by("key")["cost"]
        .to_numpy()[inverse]
        / _COST_UNITS_PER_BIT
    )


def _compute_quantized_costs(query_keys: DataFrame, model: MixingModel) -> DataFrame:
    """Return the training ``count`` and fixed-point ``cost`` (never 0) of each distinct event ``key``."""
    contexts = model.contexts
    counters = model.counters
    weights = model.weights
    corrections = model.corrections

    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for minibatch, bits in _iter_minibatches(
            batches, contexts, counters.value, counted=False
        ):
            logits = _mix_logits(bits, weights)
            logits += corrections[_probability_map_indices(bits, logits)]
            nats = (
                np.log1p(np.exp(np.where(bits.values, -logits, logits)))
                .reshape(-1, 8)
                .sum(axis=1)
            )
            yield minibatch.append_column(
                "cost",
                np.rint(nats / math.log(2) * _COST_UNITS_PER_BIT)
                .clip(1)
                .astype(np.int64),
            )

    query_rows = query_keys.selectExpr("key", "0L AS count", "true AS wanted")
    rows = model.events.withColumn("wanted", lit(False)).unionByName(query_rows)
    return _shard_events(rows, contexts).mapInArrow(
        score_shard, "key long, count long, cost long"
    )


def _build_cost_cache(model: MixingModel, size: int) -> np.ndarray:
    """Build a hash table of ``size`` (event, cost) slots, zero if unused. Collisions keep the more frequent event."""
    log2_count = (length(F.bin("count")) - 1).alias("octave")
    histogram = (
        model.events.groupBy(log2_count).agg(count("*").alias("distinct")).collect()
    )
    min_log2_count = next(
        n
        for n in range(64)
        if sum(row.distinct for row in histogram if row.octave >= n) <= size
    )
    scored = (
        _compute_quantized_costs(
            model.events.filter(log2_count >= min_log2_count), model
        )
        .toArrow()
        .sort_by([("count", "descending")])
    )
    keys = scored["key"].to_numpy()
    costs = scored["cost"].to_numpy()
    slots, first_indices = np.unique(
        _hash_slots(keys.view(np.uint64), size), return_index=True
    )
    table = np.zeros((size, 2), np.int64)
    table[slots] = np.column_stack([keys[first_indices], costs[first_indices]])
    return table


def _hash_slots(events: np.ndarray, size: int) -> np.ndarray:
    return (events * arrays.GOLDEN_RATIO_64 >> (65 - size.bit_length())).view(np.int64)


def _extract_events(
    texts: pa.Array, contexts: Sequence[ContextSpec]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte and end of text, plus per-text offsets. Texts are left-padded with end symbols."""
    data, offsets = arrays.flatten_bytes(texts)
    padded = np.insert(arrays.lower_ascii(data), np.repeat(offsets, 7), _END_SYMBOL)
    positions = np.arange(len(padded), dtype=np.int32)
    word_offsets = positions - np.maximum.accumulate(
        positions * (arrays.is_whitespace(padded) | (padded == _END_SYMBOL))
    )
    events = arrays.sliding_uint64(padded)[: len(padded) - 7].copy()
    events.view(np.uint8)[::8] = np.minimum(word_offsets[6:-1], _MAX_WORD_OFFSET)
    events &= np.bitwise_or.reduce(
        np.array([0xFF << 56, *(context.mask for context in contexts)], np.uint64)
    )
    padding_indices = (offsets[1:] + 7 * np.arange(len(texts)))[:, None] + np.arange(
        1, 7
    )
    return np.delete(events, padding_indices.ravel()), offsets + np.arange(len(offsets))


def _shard_events(events: DataFrame, contexts: Sequence[ContextSpec]) -> DataFrame:
    """Repartition events into shards of bounded size, adding totals for contexts that span multiple shards.

    ``total_of`` holds the context mask for total rows and 0 for event rows. The two-byte shard key (``lead``)
    has at most 65,536 values, which bounds the data collected and broadcast.
    """
    key = col("key")
    keyed = events.withColumns(
        {
            "lead": key.bitwiseAND(ContextSpec(_SHARD_ORDER).mask),
            "total_of": lit(0).cast("long"),
        }
    )
    key_counts = dict(keyed.groupBy("lead").agg(count("*")).collect())
    n_partitions = sum(key_counts.values()) // _SHARD_EVENTS + 1
    skewed_keys = [
        {"lead": shard_key, "parts": -(-n // _SHARD_EVENTS)}
        for shard_key, n in key_counts.items()
        if n > _SHARD_EVENTS
    ]
    if not skewed_keys:
        return keyed.repartition(n_partitions, "lead").drop("lead")
    with_part_counts = keyed.join(
        F.broadcast(
            events.sparkSession.createDataFrame(pa.Table.from_pylist(skewed_keys))
        ),
        "lead",
        "left",
    )
    subpartition = pmod(
        xxhash64(key.bitwiseAND(ContextSpec(_PART_ORDER).mask)),
        coalesce("parts", lit(1)),
    )
    totals = (
        with_part_counts.filter("parts > 1")
        .groupBy(
            "lead",
            "parts",
            key.bitwiseAND(_PREDICTED_BYTE_MASK | context.mask).alias("key"),
        )
        .agg(F.sum("count").alias("count"), lit(context.mask).alias("total_of"))
        .withColumn("part", explode(expr("sequence(0, parts - 1)")))
        for context in contexts
        if _SHARD_ORDER <= context.order < _PART_ORDER
    )
    rows = union_all([with_part_counts.withColumn("part", subpartition), *totals])
    return rows.repartition(n_partitions, expr("lead + part")).drop(
        "lead", "parts", "part"
    )


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch],
    contexts: Sequence[ContextSpec],
    counters: dict[int, np.ndarray],
    counted: bool,
) -> Iterator[tuple[pa.RecordBatch, _BitBatch]]:
    """Yield a shard's minibatches with per-bit predictions: training events if ``counted``, else ``wanted`` events."""
    if not (buffered := list(batches)):
        return
    shard = pa.Table.from_batches(buffered)
    event_rows = shard.filter(shard["total_of"].to_numpy() == 0)
    events, inverse = np.unique(
        event_rows["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    counts = np.bincount(inverse, event_rows["count"].to_numpy()).astype(np.int64)
    shard_counters = {
        context.mask: _count_context_bits(
            events,
            counts,
            context,
            shard.filter(shard["total_of"].to_numpy() == context.mask),
        )
        for context in contexts
        if context.mask not in counters
    }
    if counted:
        event_order = np.argsort(arrays.mix64(events << 8), kind="stable")
    else:
        event_order = np.sort(inverse[event_rows["wanted"].to_numpy()])
    for start in range(0, len(event_order), _EVENTS_PER_BATCH):
        indices = event_order[start : start + _EVENTS_PER_BATCH]
        values, prefixes = _unpack_bits(events[indices])
        bit_counts = np.empty((2, len(contexts), len(values)), np.float32)
        for i, context in enumerate(contexts):
            if context.mask in counters:
                bit_counts[:, i] = (
                    counters[context.mask]
                    .take(_counter_indices(events[indices], prefixes, context), axis=0)
                    .T
                )
            else:
                table, row_indices = shard_counters[context.mask]
                bit_counts[:, i] = (
                    table.take(row_indices[indices], axis=0).reshape(-1, 2).T
                )
        minibatch = pa.record_batch(
            {"key": events[indices].view(np.int64), "count": counts[indices]}
        )
        yield minibatch, _predict_context_logits(values, prefixes, *bit_counts, counted)


def _count_context_bits(
    events: np.ndarray,
    counts: np.ndarray,
    context: ContextSpec,
    global_totals: pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero and one counts for the eight bits of each distinct (context, byte), and each event's row index.

    ``global_totals`` override the shard-local totals.
    """
    all_events = np.concatenate(
        [events, global_totals["key"].to_numpy().view(np.uint64)]
    )
    keys, inverse = np.unique(
        (all_events & context.mask) << 8 | all_events >> 56, return_inverse=True
    )
    row_indices, global_indices = np.split(inverse, [len(events)])
    totals = np.bincount(row_indices, counts, len(keys))
    table = np.empty((len(keys), 8, 2), np.float32)
    totals[global_indices] = global_totals["count"].to_numpy()
    for bit in range(8):
        nodes = np.cumsum(arrays.changes(keys >> (8 - bit))) - 1
        branches = 2 * nodes + (keys >> (7 - bit) & 1).view(np.int64)
        table[:, bit] = (
            np.bincount(branches, totals, 2 * len(keys))
            .reshape(-1, 2)
            .take(nodes, axis=0)
        )
    return table, row_indices


def _unpack_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each predicted bit's value and prefix (the preceding bits in its byte, after a sentinel 1 bit)."""
    byte = (events >> 56).view(np.int64)[:, None] | 256
    return (byte >> np.arange(7, -1, -1) & 1).ravel(), (
        byte >> np.arange(8, 0, -1)
    ).ravel()


def _counter_indices(
    events: np.ndarray, prefixes: np.ndarray, context: ContextSpec
) -> np.ndarray:
    """Return the index of each bit's counter pair in a short context's count table."""
    context_keys = (events & context.mask).view(np.int64)
    return (
        256 * np.repeat(256 * (context_keys & 0xFF) + (context_keys >> 48), 8)
        + prefixes
    )


def _predict_context_logits(
    values: np.ndarray,
    prefixes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    counted: bool,
) -> _BitBatch:
    """Build the gates and mixer inputs (context logits and a bias term), with leave-one-out counts if ``counted``."""
    if counted:
        zeros = zeros - (values == 0)
        ones = ones - (values == 1)
    inputs = np.ones((len(zeros) + 1, len(values)), np.float32)
    np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT), out=inputs[:-1])
    totals = zeros + ones
    confidence = (totals[:-1] > 0).sum(axis=0, dtype=np.int16) * (
        len(_CONFIDENCE_THRESHOLDS) + 1
    )
    for threshold in _CONFIDENCE_THRESHOLDS:
        confidence += totals[-1] >= threshold
    return _BitBatch(
        values,
        prefixes,
        8 * confidence + np.tile(np.arange(8), len(values) // 8),
        inputs,
    )


def _mix_logits(bits: _BitBatch, weights: np.ndarray) -> np.ndarray:
    return (
        (weights.T.take(bits.gates, axis=1) * bits.inputs)
        .sum(axis=0)
        .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
    )


def _probability_map_indices(
    bits: _BitBatch, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return bits.prefixes, np.rint(logits).astype(np.int64) + _LOGIT_LIMIT


def _fit_weights(
    shards: DataFrame, contexts: Sequence[ContextSpec], counters: Broadcast
) -> np.ndarray:
    """Fit mixer weights with online Newton steps on the log loss, then take a curvature-weighted mean over shards."""
    n_gates = 8 * len(contexts) * (len(_CONFIDENCE_THRESHOLDS) + 1)
    n_inputs = len(contexts) + 1
    initial = np.tile(
        np.append(np.full(len(contexts), 1 / len(contexts)), 0), (n_gates, 1)
    )
    prior = _PRIOR_STRENGTH * np.eye(n_inputs)

    def fit_shard(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        curvature, weighted_delta = np.split(
            table.reshape(n_gates, n_inputs, n_inputs + 1), [n_inputs], axis=2
        )
        weights = initial.copy()
        for minibatch, bits in _iter_minibatches(
            batches, contexts, counters.value, counted=True
        ):
            sample_weights = np.repeat(minibatch["count"].to_numpy(), 8).astype(float)
            error = bits.values - 1 / (1 + np.exp(-_mix_logits(bits, weights)))
            # The absolute error is an upper bound on the true curvature, which prevents overshooting.
            weighted_inputs = bits.inputs * (sample_weights * np.abs(error))
            for row, column in zip(*np.triu_indices(n_inputs)):
                curvature[:, row, column] += np.bincount(
                    bits.gates, weighted_inputs[row] * bits.inputs[column], n_gates
                )
                curvature[:, column, row] = curvature[:, row, column]
            gradient = np.transpose(
                [
                    np.bincount(bits.gates, sample_weights * error * feature, n_gates)
                    for feature in bits.inputs
                ]
            )
            weights += np.linalg.solve(prior + curvature, gradient[:, :, None])[:, :, 0]
        weighted_delta += (prior + curvature) @ (weights - initial)[:, :, None]

    sums = sum_counter_tables(
        shards, n_gates * n_inputs * (n_inputs + 1), fit_shard
    ).reshape(n_gates, n_inputs, n_inputs + 1)
    return (
        initial
        + np.linalg.solve(prior + sums[:, :, :n_inputs], sums[:, :, n_inputs:])[:, :, 0]
    ).astype(np.float32)


def _fit_corrections(
    shards: DataFrame,
    contexts: Sequence[ContextSpec],
    counters: Broadcast,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit a logit correction per probability map cell to align expected bit counts with observed counts."""

    def accumulate_calibration_counts(
        table: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        observed, expected = table.reshape(2, -1)
        for minibatch, bits in _iter_minibatches(
            batches, contexts, counters.value, counted=True
        ):
            sample_weights = np.repeat(minibatch["count"].to_numpy(), 8).astype(float)
            logits = _mix_logits(bits, weights).astype(float)
            zero_cells = np.ravel_multi_index(
                (*_probability_map_indices(bits, logits), 0), _PROBABILITY_MAP_SHAPE
            )
            np.add.at(observed, zero_cells + bits.values, sample_weights)
            np.add.at(expected, zero_cells, sample_weights / (1 + np.exp(logits)))
            np.add.at(expected, zero_cells + 1, sample_weights / (1 + np.exp(-logits)))

    sums = (
        sum_counter_tables(
            shards, 2 * math.prod(_PROBABILITY_MAP_SHAPE), accumulate_calibration_counts
        )
        + _PRIOR_STRENGTH
    )
    log_ratios = np.log(np.divide(*sums.reshape(2, *_PROBABILITY_MAP_SHAPE)))
    return (log_ratios[:, :, 1] - log_ratios[:, :, 0]).astype(np.float32)
