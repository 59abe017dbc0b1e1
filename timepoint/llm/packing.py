"""Pack tokenised documents into training sequences with little padding.

Spark splits the documents into pieces and builds a histogram of their lengths.
:mod:`timepoint.llm.packing_plan` turns that histogram into packing recipes, and each piece is then assigned
to a sequence by its rank among pieces of the same length. See :mod:`timepoint.llm.corpus` for input edge cases.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from timepoint.llm.corpus import select_texts
from timepoint.llm.packing_plan import Recipe, plan_recipes
from timepoint.llm.tokenizing import broadcast_encoder
from timepoint.operators.ordering import with_row_number
from timepoint.session import get_shuffle_partitions
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

MAX_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_SLOT_FIELDS = ("length", "first_rank", "end_rank", "first_sequence", "per_sequence")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = MAX_TOKENS,
    eos_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split its ``ids`` into full-length pieces and a remainder.

    ``start`` is the piece's token offset in the document and ``doc_tokens`` is the document's token count.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers. An empty or null text
    yields one piece containing only ``eos_id``. Pass ``with_ids=False`` if only the layout is needed.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, doc_offsets[1:], eos_id).astype("<i4"),
                np.diff(doc_offsets) + 1,
            )
            num_pieces = -(-doc_lengths // max_tokens)
            doc_idx = parent_indices(lengths_to_offsets(num_pieces))
            starts = concat_ranges(0, num_pieces) * max_tokens
            lengths = np.minimum(max_tokens, doc_lengths[doc_idx] - starts)
            piece_offsets = lengths_to_offsets(lengths)
            pieces = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(piece)
                        for piece in np.split(ids, piece_offsets[1:-1])
                    ],
                    "doc_tokens": doc_lengths[doc_idx],
                }
            )
            yield (
                pieces.append_column("ids", to_list_array(ids, piece_offsets))
                if with_ids
                else pieces
            )

    return select_texts(docs).mapInArrow(
        tokenize_batches,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    length_classes: int = 256,
    max_depth: int = 3,
) -> DataFrame:
    """Assign each piece from :func:`tokenize_into_pieces` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequence ids are consecutive from 0, and pieces are contiguous within a sequence. The plan fits combinations
    of up to ``max_depth`` pieces over ``length_classes`` size classes, and packs the rest by exact length.
    Pieces of equal length are ordered by a hash of ``doc_id`` and ``start``, so adjacent documents in the corpus
    don't end up together. Assignment needs only the lengths; the token ids are shuffled once, in the final
    join. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    sort_hash = shiftrightunsigned(xxhash64("doc_id", "start"), 32)
    block = shiftright(sort_hash * get_shuffle_partitions(spark), 32)
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    piece_lengths = materialized.select("doc_id", "start", "length").withColumns(
        {"draw": sort_hash, "block": block}
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, count in (
        piece_lengths.groupBy(least("length", lit(max_tokens + 1))).count().collect()
    ):
        if not 0 < length <= max_tokens:
            raise ValueError(f"every piece must have between 1 and {max_tokens} tokens")
        histogram[length] = count

    slots = spark.createDataFrame(
        _build_slot_table(plan_recipes(histogram, max_depth, length_classes))
    )
    ranked = with_row_number(
        piece_lengths, ["length"], "block", ["draw", "doc_id", "start"], "rank"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("length"), "rank")
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("doc_id", "start", "sequence_id", "offset")
    )
    return materialized.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, max_tokens: int = MAX_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces into ``input_ids``, listing their ``doc_ids`` and ``lengths`` in order.

    A sequence is padded to ``max_tokens`` unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    padding = f"if(bit_count(n_tokens) = 1, 0, int({max_tokens} - n_tokens))"
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat(flatten(parts.ids), array_repeat({pad_id}, {padding})) AS input_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _build_slot_table(recipes: Counter[Recipe]) -> pa.Table:
    """Map each length's rank ranges to sequences. The table size is bounded by the number of distinct lengths."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for recipe, num_seqs in sorted(recipes.items(), reverse=True):
        for length, per_seq in Counter(recipe).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_seq * num_seqs,
                    first_sequence,
                    per_seq,
                )
            )
            next_rank[length] += per_seq * num_seqs
        first_sequence += num_seqs
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
