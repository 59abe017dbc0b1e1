"""Test the exact filter on rare shingle differences against all-pairs comparison, with no candidate pairs supplied."""

from collections import Counter
from itertools import combinations
from random import Random

from tests.support import by_hand
from timepoint.llm.crowds import link_outliers, link_members_to_hubs
from timepoint.sources.scratch import materialize

MEMBERS_SCHEMA = "doc_id long, hub long, label long, size long, differences array<long>, private long"


def meets_jaccard_threshold(left, right):
    return 4 * len(left & right) >= 3 * len(left | right)


def generate_neighbourhood(hub_id, num_members, num_spans, max_edits):
    """Generate shingle sets that each differ from the hub's by toggling a few of ``num_spans`` random spans."""
    rng = Random(hub_id)
    starts = [rng.randrange(100 + 20 * num_spans) for _ in range(num_spans)]
    spans = [set(range(start, start + rng.randint(1, 24))) for start in starts]
    shingle_sets = {hub_id + n: set(range(100)) for n in range(num_members)}
    for doc_id in list(shingle_sets)[1:]:
        for span in rng.sample(spans, rng.randint(2, max_edits)):
            shingle_sets[doc_id] ^= span
    return shingle_sets


def build_member_rows(shingle_sets):
    hub_id = min(shingle_sets)
    difference_counts = Counter(
        shingle
        for shingles in shingle_sets.values()
        for shingle in shingles ^ shingle_sets[hub_id]
    )
    for doc_id, shingles in shingle_sets.items():
        differences = sorted(shingles ^ shingle_sets[hub_id])
        num_unique = sum(difference_counts[shingle] == 1 for shingle in differences)
        yield doc_id, hub_id, (
            hub_id
            if meets_jaccard_threshold(shingles, shingle_sets[hub_id])
            else doc_id
        ), len(shingles), differences, num_unique


def component_sets(edges):
    return set(by_hand.components(list(map(tuple, edges))).values())


def test_finds_all_outlier_edges_in_sparse_and_dense_neighbourhoods(spark):
    configs = [
        (400, 60, 4),
        (300, 20, 5),
        (150, 12, 9),
        (1, 2, 2),
        *((3 + n, 8, 6) for n in range(30)),
    ]
    neighbourhoods = [
        generate_neighbourhood(1000 * n, *config) for n, config in enumerate(configs)
    ]
    expected = component_sets(
        pair
        for sets in neighbourhoods
        for pair in combinations(sets, 2)
        if meets_jaccard_threshold(*map(sets.get, pair))
    )
    members_df = materialize(
        spark.createDataFrame(
            [row for sets in neighbourhoods for row in build_member_rows(sets)],
            MEMBERS_SCHEMA,
        )
    )
    empty_candidates_df = spark.range(0).selectExpr(
        "id AS source", "id AS target", "1D AS agreement"
    )

    hub_edges = link_members_to_hubs(members_df).collect()
    assert component_sets(hub_edges) != expected
    assert (
        component_sets(
            hub_edges
            + link_outliers(members_df, empty_candidates_df, 75, 500).collect()
        )
        == expected
    )
