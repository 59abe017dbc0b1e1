"""Test near-duplicate clustering against brute-force all-pairs comparison."""

from collections import Counter
from itertools import chain, combinations, groupby
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_doc_id,
    documents,
    replace_words_at,
    generate_words,
    stored,
    split_words,
)
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from timepoint.llm.near_duplicates import near_duplicate_groups
from timepoint.llm.queries import near_duplicates
from timepoint.llm.shuffles import tiles

DUPLICATE_CLUSTERS = {
    "one boilerplate": [
        generate_words("notice", 84) + generate_words(n, 20) for n in range(300)
    ],
    "one original": [
        replace_words_at(
            generate_words("original", 200), range(5 + n % 7, 195, 12)[: n % 10], n
        )
        for n in range(300)
    ],
}


def brute_force_clusters(rows):
    shingle_sets, bitmaps, bit_positions = {}, {}, {}
    for doc_id, doc_text in texts_by_doc_id(rows).items():
        words = split_words(doc_text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        } - {()}
    doc_freq = Counter(chain(*shingle_sets.values()))
    for doc_id, shingles in shingle_sets.items():
        bitmaps[doc_id] = sum(
            1 << bit_positions.setdefault(shingle, len(bit_positions))
            for shingle in shingles
            if doc_freq[shingle] > 1
        )
    edges = [(doc_id, doc_id) for doc_id in shingle_sets]
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = (bitmaps[left_id] & bitmaps[right_id]).bit_count()
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            edges.append((left_id, right_id))
    for members in set(by_hand.components(edges).values()):
        yield from (
            (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
            for doc_id in members
        )


def test_query_matches_reference_on_sample_data(spark, folders):
    rows = stored(folders["medium"], "documents", "doc_id", "text")
    assert_same_rows(
        near_duplicates(spark, folders["medium"]), brute_force_clusters(rows)
    )


def test_handles_thresholds_transitive_chains_large_clusters_and_edge_case_rows(spark):
    rng = Random(0)
    original = generate_words("original", 200)
    chain_words = generate_words("chain", 900)
    boilerplate = generate_words("notice", 70)
    texts = [
        *(
            generate_words(f"just enough {n}", count)
            for n in range(20)
            for count in (104, 79)
        ),
        *(
            generate_words(f"not enough {n}", count)
            for n in range(20)
            for count in (104, 78)
        ),
        *(chain_words[start : start + 100] for start in range(0, 800, 12)),
        *(
            replace_words_at(
                original, rng.sample(range(200), rng.randint(1, 8)), n % 40
            )
            for n in range(200)
        ),
        *(boilerplate + generate_words(n, rng.randint(2, 90)) for n in range(150)),
        *[generate_words("copied", 30)] * 250,
    ]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(map(" ".join, texts))]
    result_df = near_duplicate_groups(documents(spark, rows), tile_shingles=2000)
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_merges_dense_clusters_linked_near_similarity_threshold(spark):
    texts = []
    for pair in range(60):
        for revision in range(2):
            page = generate_words(f"page {pair}", 1524) + generate_words(
                f"revision {pair} {revision}", 238
            )
            texts += [[*page, f"variant{n}"] for n in range(4 + (pair + revision) % 7)]
    rows = list(enumerate(map(" ".join, texts)))
    pages = [list(group) for _, group in groupby(rows, lambda row: row[1][:200])]
    expected = [row for page in pages for row in brute_force_clusters(page)]
    assert sum(is_kept for *_, is_kept in expected) == 60
    result_df = near_duplicate_groups(documents(spark, rows))
    assert result_df.filter("kept").count() == 60
    assert_same_rows(result_df, expected)


@pytest.fixture
def comparisons(monkeypatch):
    """Patch ``tiles`` to record the number of probe-member pairs for each join key."""
    pair_counts = []

    def tiles_spy(probes_df, members_df, join_key, *args):
        probe_counts, member_counts = (
            dict(df.groupBy(join_key).count().collect())
            for df in (probes_df, members_df)
        )
        pair_counts.extend(
            count * member_counts.get(key_value, 0)
            for key_value, count in probe_counts.items()
        )
        return tiles(probes_df, members_df, join_key, *args)

    monkeypatch.setattr("timepoint.llm.crowds.tiles", tiles_spy)
    return pair_counts


@pytest.mark.parametrize("crowd", DUPLICATE_CLUSTERS)
def test_large_group_of_similar_documents_avoids_all_pairs_comparison(
    spark, comparisons, crowd
):
    rows = list(enumerate(map(" ".join, DUPLICATE_CLUSTERS[crowd])))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_clusters(rows)
    )
    assert sum(comparisons) <= len(rows)


def generate_boilerplate_pages(count):
    rng = Random(1)
    boilerplate = generate_words("notice", 200)
    lines = [generate_words(f"line {n}", 18) for n in range(200)]
    return [
        (n, " ".join(chain(boilerplate, *rng.sample(lines, 4)))) for n in range(count)
    ]


def test_boilerplate_pages_are_compared_only_when_they_share_lines(spark, comparisons):
    rows = generate_boilerplate_pages(1200)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_clusters(rows)
    )
    assert 0 < sum(comparisons) < 50 * len(rows)


def test_handles_singleton_clusters_and_empty_input(spark):
    assert_same_rows(
        near_duplicate_groups(documents(spark, [(1, None), (2, "a")])),
        [(1, 0, 1, True), (2, 1, 2, True)],
    )
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
