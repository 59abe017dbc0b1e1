"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are normalised to templates (:mod:`timepoint.llm.templates`), whose token windows are joined by hash.
Aligned windows form an occurrence, which is reported if it covers enough of the item and its slots are
consistent: slots that share a value in the item also share a value in the occurrence.

A window that appears in many differently worded items, such as an instruction, is *common*. Common windows
don't generate document-item candidate pairs; they only extend pairs generated by the item's distinctive windows.

See :mod:`timepoint.llm.corpus` for how invalid and duplicate documents are handled. Items with a null id or
text are ignored, and an id with several texts matches on any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    lag,
    least,
    lit,
    size,
    try_divide,
    when,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import (
    parent_indices,
    rebatch_by_text_size,
    full_window_starts,
)
from timepoint.llm.corpus import select_texts
from timepoint.llm.shuffles import salted_join, with_group_aggregates
from timepoint.llm.templates import NAME, Template, canonicalise
from timepoint.operators.ordering import first_per_group
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Size of the broadcast bitmap filter, fixed regardless of the number of benchmark windows.
FILTER_BYTES = 1 << 23

_SLICE_BYTES = 1 << 21
_ITEM_VARIANT_KEYS = ["item_id", "wording"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.75,
    min_item_tokens: int = 5,
    max_window_frequency: int = 3,
) -> DataFrame:
    """Return one row per document and matching ``item_id``, describing the longest occurrence.

    An occurrence must match ``min_tokens`` of the item's tokens or a ``min_coverage`` fraction of them. The same
    applies to the item's distinctive tokens, those in no window shared by more than ``max_window_frequency``
    templates; an item that has none must reach ``min_coverage``. An item shorter than ``window_size`` must match
    in full. One shorter than ``min_item_tokens`` is likely a common phrase, so it must match the entire
    document verbatim.

    ``slot_consistency`` is 1 if the slot values of both sides map one-to-one. ``changed_slots`` counts the value
    pairs that differ, so it is 0 for a verbatim copy. ``start`` and ``end`` are token offsets in the document.
    Ties on length are broken by fewest changed slots, then by earliest position.
    """
    min_item_tokens = min(min_item_tokens, window_size)
    item_windows = materialize(
        _with_distinctive_tokens(
            _item_windows(benchmark, window_size, min_item_tokens), max_window_frequency
        )
    )
    doc_windows = materialize(
        _candidate_windows(select_texts(docs), item_windows, min_item_tokens)
    )
    seed_matches = materialize(
        salted_join(
            doc_windows, item_windows.filter("leads"), ["key", "width"], "doc_id"
        )
    )
    extension_windows = (
        seed_matches.select("doc_id", *_ITEM_VARIANT_KEYS)
        .distinct()
        .join(item_windows.filter("NOT leads"), _ITEM_VARIANT_KEYS)
    )
    matches = seed_matches.unionByName(
        extension_windows.join(doc_windows, ["doc_id", "key", "width"])
    )

    pair_keys = [
        "doc_id",
        "folded",
        *_ITEM_VARIANT_KEYS,
        "loose",
        "item_tokens",
        "own_tokens",
    ]
    by_shift = Window.partitionBy(*pair_keys).orderBy("shift")
    slot_pairs = "filter(arrays_zip(item_slots, slots), pair -> (pair.item_slots = pair.slots) IS NOT NULL)"
    distinct_slot_counts = [
        size(array_distinct(f"pairs.{side}")) for side in ("item_slots", "slots")
    ]
    occurrences = (
        matches.withColumn("shift", col("at") - col("item_at"))
        .withColumn("jumps", col("shift") - lag("shift").over(by_shift) > col("drift"))
        .withColumn("occurrence", count_if("jumps").over(by_shift))
        .groupBy(*pair_keys, "occurrence")
        .agg(
            F.min("at").alias("start"),
            expr("max(at + width) AS end"),
            expr(
                "size(array_distinct(flatten(collect_set(sequence(item_at, item_at + width - 1))))) AS matched"
            ),
            expr("size(array_distinct(flatten(collect_set(own)))) AS own"),
            expr(f"array_distinct(flatten(collect_set({slot_pairs}))) AS pairs"),
        )
        .withColumn("coverage", expr("matched / item_tokens"))
        .filter(f"matched >= {min_tokens} OR coverage >= {min_coverage}")
        .filter(
            f"own >= {min_tokens} OR coalesce(try_divide(own, own_tokens), coverage) >= {min_coverage}"
        )
        .select(
            *("doc_id", "item_id", "start", "end"),
            col("matched").alias("matched_tokens"),
            "coverage",
            expr(
                "size(filter(pairs, pair -> pair.item_slots != pair.slots)) AS changed_slots"
            ),
            coalesce(
                try_divide(least(*distinct_slot_counts), size("pairs")), lit(1.0)
            ).alias("slot_consistency"),
        )
    )
    consistent_occurrences = occurrences.filter(
        col("slot_consistency") >= min_consistency
    )
    best_first = [
        desc("coverage"),
        "changed_slots",
        "start",
        "end",
        "matched_tokens",
        "slot_consistency",
    ]
    return first_per_group(consistent_occurrences, ["doc_id", "item_id"], best_first)


def _item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Return each item's distinct windows, both in the original case and case-folded (without name detection).

    Slot-dense items are also indexed by their ``loose`` keys. ``drift`` is the alignment shift allowed between
    windows of one occurrence. It is 0 for loose windows when any repeat within the item, as they would otherwise
    pair the wrong slots.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            original, folded = canonicalise(batch["text"])
            item_keys = pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "template": original.text_keys(False).view(np.int64),
                }
            )
            for template in (original, folded):
                for width in range(1, window_size + 1):
                    yield _build_window_batch(
                        item_keys, template, width, window_size, min_item_tokens
                    )

    items = benchmark.selectExpr("CAST(item_id AS long) AS item_id", "text").dropna()
    windows = items.mapInArrow(
        extract_windows,
        "item_id long, template long, wording long, item_tokens long, item_at long, width long, key long,"
        "item_slots array<long>, loose boolean",
    )
    strict = first_per_group(
        windows.filter("NOT loose"),
        [*_ITEM_VARIANT_KEYS, "key"],
        ["item_at", "template"],
    )
    by_variant = Window.partitionBy(*_ITEM_VARIANT_KEYS, "template")
    has_duplicate_keys = size(collect_set("key").over(by_variant)) < count("*").over(
        by_variant
    )
    loose = (
        windows.filter("loose")
        .distinct()
        .withColumn("drift", when(has_duplicate_keys, 0).otherwise(window_size // 2))
    )
    return materialize(
        strict.withColumn("drift", lit(window_size // 2)).unionByName(loose)
    )


def _build_window_batch(
    item_keys: pa.RecordBatch,
    template: Template,
    width: int,
    window_size: int,
    min_item_tokens: int,
) -> pa.RecordBatch:
    """Build the windows of items whose token count, capped at ``window_size``, equals ``width``."""
    token_counts = np.diff(template.bounds)
    literal_keys = template.text_keys(literal=True)
    starts, offsets = full_window_starts(template.bounds, width)
    matches_width = (
        np.minimum(token_counts, window_size)[parent_indices(offsets)] == width
    )
    starts, item_indices = starts[matches_width], parent_indices(offsets)[matches_width]
    strict_keys = loose_keys = literal_keys[item_indices]
    if width >= min_item_tokens:
        strict_keys, loose_keys = (keys[starts] for keys in template.window_keys(width))
    is_slot_dense = np.isin(item_indices, item_indices[strict_keys != loose_keys])
    starts, item_indices = np.append(starts, starts[is_slot_dense]), np.append(
        item_indices, item_indices[is_slot_dense]
    )
    return pa.record_batch(
        {
            **dict(zip(item_keys.column_names, item_keys.take(item_indices).columns)),
            "wording": (literal_keys + template.text_keys(literal=False))[
                item_indices
            ].view(np.int64),
            "item_tokens": token_counts[item_indices],
            "item_at": starts - template.bounds[item_indices],
            "width": np.full(len(starts), width),
            "key": np.append(strict_keys, loose_keys[is_slot_dense]).view(np.int64),
            "item_slots": template.slot_values(starts, width),
            "loose": np.arange(len(starts)) >= len(strict_keys),
        }
    )


def _with_distinctive_tokens(
    windows: DataFrame, max_window_frequency: int
) -> DataFrame:
    """Add each window's distinctive token positions (``own``) and the item's count of them (``own_tokens``).

    ``leads`` flags the seed windows, which generate candidate pairs. An item with only common windows uses
    its least frequent ones as seeds.
    """
    with_frequency = with_group_aggregates(
        windows,
        ["key", "width"],
        "item_id",
        count_distinct("template").alias("sharers"),
    )
    by_variant = Window.partitionBy(*_ITEM_VARIANT_KEYS)
    positions = expr("sequence(item_at, item_at + width - 1)")
    common_positions = array_distinct(
        flatten(
            collect_set(when(col("sharers") > max_window_frequency, positions)).over(
                by_variant
            )
        )
    )
    derived_columns = {
        "own": array_except(positions, "common"),
        "own_tokens": col("item_tokens") - size("common"),
        "leads": col("sharers")
        <= greatest(lit(max_window_frequency), F.min("sharers").over(by_variant)),
    }
    return (
        with_frequency.withColumn("common", common_positions)
        .withColumns(derived_columns)
        .drop("common", "sharers", "template")
    )


def _candidate_windows(
    texts: DataFrame, item_windows: DataFrame, min_item_tokens: int
) -> DataFrame:
    """Prefilter document windows with a bitmap of the item windows, so only possible matches are shuffled.

    Documents containing names are scanned again case-folded (``folded``), since the apparent names may just
    be a title-cased copy of an item.
    """
    window_types = (
        item_windows.select("width", col("item_tokens") < min_item_tokens)
        .distinct()
        .collect()
    )
    bitmap_entries = item_windows.groupBy(expr(f"key & {FILTER_BYTES - 1} AS byte"))
    bitmap_entries = bitmap_entries.agg(
        expr("bit_or(shiftleft(1, int(shiftrightunsigned(key, 61)))) AS bits")
    ).toArrow()
    bitmap = np.zeros(FILTER_BYTES, np.uint8)
    bitmap[bitmap_entries["byte"].to_numpy()] = bitmap_entries["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            broadcast_bitmap.value[keys & (FILTER_BYTES - 1)] >> (keys >> 61) & 1
        )

    def find_candidates(
        template: Template, width: int, whole_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        if whole_text:
            keys = template.text_keys(literal=True)
            return template.bounds[probe_bitmap(keys)], keys[probe_bitmap(keys)]
        strict_keys, loose_keys = template.window_keys(width)
        slot_dense_starts = np.flatnonzero(strict_keys != loose_keys)
        strict_hits = probe_bitmap(strict_keys)
        loose_hits = slot_dense_starts[probe_bitmap(loose_keys[slot_dense_starts])]
        return np.append(strict_hits, loose_hits), np.append(
            strict_keys[strict_hits], loose_keys[loose_hits]
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            original, folded = canonicalise(batch["text"])
            has_names = (
                np.diff(
                    np.searchsorted(
                        np.flatnonzero(original.kinds == NAME), original.bounds
                    )
                )
                > 0
            )
            for template, (width, whole_text) in product(
                (original, folded), window_types
            ):
                starts, keys = find_candidates(template, width, whole_text)
                doc_indices = np.searchsorted(template.bounds[:-1], starts, "right") - 1
                is_valid = (starts + width <= template.bounds[doc_indices + 1]) & (
                    has_names[doc_indices] | (template is original)
                )
                starts = starts[is_valid]
                doc_indices = doc_indices[is_valid]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "folded": np.full(len(starts), template is folded),
                        "at": starts - template.bounds[doc_indices],
                        "width": np.full(len(starts), width),
                        "key": keys[is_valid].view(np.int64),
                        "slots": template.slot_values(starts, width),
                    }
                )

    return texts.mapInArrow(
        scan_batches,
        "doc_id long, folded boolean, at long, width long, key long, slots array<long>",
    )
