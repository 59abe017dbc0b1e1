"""Tests for tokenisation, pack planning and sequence packing, including exact round trips."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, texts_by_doc_id, documents, stored, text
from tests.support.by_hand import group_by_prefix
from tests.support.compare import collect_rows
from timepoint.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from timepoint.llm.packing_plan import (
    enumerate_exact_fills,
    fit_repeat_counts,
    plan_recipes,
)
from timepoint.llm.queries import packed_pieces
from timepoint.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder

FRAGMENTS = [
    *"aIJSZ1.,!)' \n\x0b\x00\x1cΣİ ̇̌😀",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def expected_token_ids(rows):
    tokenizer = Tokenizer.from_str(definition())
    return {
        doc_id: [*tokenizer.encode(doc_text, add_special_tokens=False).ids, 1]
        for doc_id, doc_text in texts_by_doc_id(rows).items()
    }


@pytest.mark.parametrize("memo", [(), (7, 20)])
@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, memo):
    encoder = TextEncoder(definition(name), *memo)
    tokenizer = Tokenizer.from_str(definition(name))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(doc_text, add_special_tokens=False).ids
            for doc_text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_repeat_counts_solve_non_negative_least_squares():
    combinations = list(enumerate_exact_fills(12, 3, 12))
    histogram = np.array([0, 90, 5, 0, 40, 7, 3, 80, 1, 0, 30, 2, 9])
    assert len(set(combinations)) == 19 and {sum(sizes) for sizes in combinations} == {
        12
    }
    repeats = fit_repeat_counts(combinations, histogram)
    matrix = np.array([np.bincount(sizes, minlength=13) for sizes in combinations])
    neg_gradient = matrix @ (histogram - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**11), min_size=1, max_size=24),
    st.integers(1, 30),
)
def test_recipes_use_each_piece_once_within_max_length(counts, length_classes):
    used_counts = Counter()
    for recipe, num_sequences in plan_recipes(
        np.array([0, *counts]), 3, length_classes
    ).items():
        assert num_sequences > 0 and 0 < sum(recipe) <= len(counts)
        for size in recipe:
            used_counts[size] += num_sequences
    assert used_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("shortest, longest", [(9, 9), (5, 30), (20, 100), (1, 2048)])
def test_padding_is_under_one_percent_for_short_and_long_pieces(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 100_000)
    assert (
        lengths.sum()
        > 0.99 * 2048 * plan_recipes(np.bincount(lengths, minlength=2049), 3).total()
    )


def test_stored_documents_pack_losslessly_with_low_padding(spark, folders):
    expected_ids = expected_token_ids(
        stored(folders["medium"], "documents", "doc_id", "text")
    )
    pieces = collect_rows(packed_pieces(spark, folders["medium"]))
    for doc_id, start, length, checksum, total_tokens, _, _ in pieces:
        assert total_tokens == len(expected_ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(expected_ids[doc_id][start : start + length], "<u4")
        )
    sequences = group_by_prefix(sorted((row[5], row[6], row[2]) for row in pieces), 1)
    for spans in [
        *sequences.values(),
        *group_by_prefix(sorted(row[:3] for row in pieces), 1).values(),
    ]:
        assert [start for start, _ in spans] == [
            0,
            *(start + length for start, length in spans[:-1]),
        ]
    assert max(sum(spans[-1]) for spans in sequences.values()) == 2048
    assert (
        sum(row[2] for row in pieces)
        == sum(map(len, expected_ids.values()))
        > 0.99 * 2048 * len(sequences)
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [*EDGE_CASE_ROWS, *((n, text(n % 9, 5)) for n in range(50))]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), max_tokens=100),
        max_tokens=100,
        length_classes=30,
    )
    sequences = {
        sequence_id: (size, ids)
        for sequence_id, size, ids, *_ in collect_rows(
            assemble_sequences(packed_df, 100, pad_id=-1)
        )
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for size, ids in sequences.values():
        assert ids[size:] == [-1] * (0 if size.bit_count() == 1 else 100 - size)
    reconstructed = {doc_id: [] for doc_id in texts_by_doc_id(rows)}
    placements = collect_rows(
        packed_df.select("doc_id", "start", "length", "sequence_id", "offset")
    )
    for doc_id, _, length, sequence_id, offset in sorted(placements):
        reconstructed[doc_id] += sequences[sequence_id][1][offset : offset + length]
    assert reconstructed == expected_token_ids(rows)


def test_empty_input_yields_no_sequences_and_oversized_pieces_raise(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, [])))
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8 tokens"):
        pack_pieces(
            tokenize_into_pieces(documents(spark, [(1, text(0, 20))])), max_tokens=8
        )
