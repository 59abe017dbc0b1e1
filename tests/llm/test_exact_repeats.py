"""Test suffix-array deduplication against brute-force substring counting."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, texts_by_doc_id, documents, stored, text
from tests.support.compare import assert_same_rows
from timepoint.llm.exact_repeats import SUFFIXES_PER_BUCKET, remove_repeats
from timepoint.llm.queries import repeat_removal
from timepoint.llm.suffix_order import (
    FREQUENT_HASH_SLOTS,
    split_into_runs,
    multikey_quicksort,
    deduplicate_runs,
    string_hashes,
)


def reference_remove_repeats(rows, length):
    """Yield each document's id, size in bytes, start offsets of removed spans, and remaining bytes."""
    texts = {
        doc_id: doc_text.encode() for doc_id, doc_text in texts_by_doc_id(rows).items()
    }
    counts = Counter(
        data[i : i + length]
        for data in texts.values()
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts.items():
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        starts = [
            next(run)
            for removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if removed
        ]
        yield doc_id, len(data), starts, bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 0, 1, 255]), min_size=20, max_size=200).map(
        bytes
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(data):
    substrings = [data[i : i + 20] for i in range(len(data) - 19)]
    offsets = np.arange(len(substrings))
    ranks = multikey_quicksort(
        np.frombuffer(data, np.uint8), offsets, 20, np.zeros_like(offsets)
    )
    assert ranks.tolist() == [
        sorted(substrings).index(substring) for substring in substrings
    ]


def test_suffixes_around_frequent_passage_do_not_cause_token_skew():
    passage = text("passage", 100)
    frequent_mask = np.zeros(FREQUENT_HASH_SLOTS, bool)
    texts = [
        f"{text(n, 30)}{chr(300 + n)}{passage}{chr(300 + n)}{text(-n, 30)}"
        for n in range(1, 1001)
    ]

    def max_rows_per_token():
        runs = split_into_runs(
            pa.record_batch({"doc_id": range(1000), "text": texts}), 200, frequent_mask
        )
        return max(Counter(deduplicate_runs(runs)[1]["token"].to_pylist()).values())

    assert max_rows_per_token() > 500
    frequent_mask[
        string_hashes(np.frombuffer(passage.encode(), np.uint8)) % FREQUENT_HASH_SLOTS
    ] = True
    assert max_rows_per_token() < 100


@pytest.mark.parametrize(
    "length, bucket_suffixes", [(200, SUFFIXES_PER_BUCKET), (200, 2000), (37, 5000)]
)
def test_handles_boundaries_overlaps_skew_and_edge_case_rows(
    spark, length, bucket_suffixes
):
    rng = Random(0)
    letters = "".join(rng.choices("abcdefgh", k=2000))
    passage = text("passage", 60)
    texts = [
        *(f"{delimiter}{letters[:length]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[500 : 499 + length]}{delimiter}" for delimiter in "12"),
        letters[1000:1150],
        letters[1150:1300],
        letters[1000:1300],
        "y" * length,
        "z" * (length + 1),
        "\x00" * 30_000,
        "start " + "abc" * 5000 + " end",
        *(text(n, 3) + text(f"line {n}", n) * 4 + text(-n, 3) for n in range(1, 40)),
        *(
            f"{text(n, 9)} {passage[rng.randrange(200) :]} {text(-n, 9)}"
            for n in range(100, 500)
        ),
        *("".join(rng.choices("ab", [60, 1], k=700)) for _ in range(30)),
        *[text("copied", 50)] * 200,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = remove_repeats(documents(spark, rows), length, bucket_suffixes)
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "removed.start", "kept"),
        reference_remove_repeats(rows, length),
    )


def test_finds_repeats_across_bucket_boundaries(spark):
    rows = list(
        enumerate(
            f"{delimiter}{text(n, 8)}{delimiter}"
            for n in range(25)
            for delimiter in "12"
        )
    )
    result_df = remove_repeats(documents(spark, rows), 32, bucket_suffixes=7)
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "removed.start", "kept"),
        reference_remove_repeats(rows, 32),
    )


def test_query_matches_reference_on_sample_data(spark, folders):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, kept_bytes in reference_remove_repeats(
            stored(folders["small"], "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(repeat_removal(spark, folders["small"]), expected)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_empty_input_or_short_texts(spark, rows):
    assert_same_rows(
        remove_repeats(documents(spark, rows)),
        [(doc_id, 5, [], b"short") for doc_id, _ in rows],
    )
