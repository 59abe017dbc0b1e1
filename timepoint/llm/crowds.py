"""Find similarity links for sets that are close to a hub but not linked to it.

Each member of a hub's neighbourhood is represented by its ``size`` and its ``differences`` from the ``hub``.
The symmetric difference of two members equals that of their ``differences``, so every comparison here is exact.

1. Prune members that similarity bounds show can have no further link. The remaining members are *eligible*.
2. Verify each eligible member's top candidate pairs, which resolves most of a dense cluster.
3. Compare each eligible member outside the largest resulting component with those sharing its rarest differences
   (prefix and position filtering, Xiao et al., 2008). This finds every link that the candidate pairs missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays
from timepoint.llm.shuffles import (
    prefiltered_join,
    salted_join,
    tiles,
    with_group_aggregates,
)
from timepoint.operators.graph.components import connected_components
from timepoint.operators.ordering import top_n_per_group
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)

# Capacity of one side of a tile, in shingles and in rows.
TILE_SHINGLES = 1 << 18
TILE_ROWS = 256

_INITIAL_CANDIDATES_PER_MEMBER = 4

# Estimated cost of shuffling a member to a block, measured in comparisons.
_BLOCK_ENTRY_COST = 8


def meets_similarity_threshold(
    size_sum: np.ndarray | Column, n_differences: np.ndarray | Column, min_percent: int
) -> np.ndarray | Column:
    """Return whether two sets have a Jaccard similarity of at least ``min_percent`` percent.

    ``size_sum`` is the sum of their sizes and ``n_differences`` is the size of their symmetric difference.
    """
    return 100 * (size_sum - n_differences) >= min_percent * (size_sum + n_differences)


def link_members_to_hubs(members: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) link from each member to its ``label``, excluding self-links."""
    return members.filter("doc_id != label").selectExpr(
        "doc_id AS source", "label AS target"
    )


def link_outliers(
    members: DataFrame, candidates: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Return enough links to connect each outlier to every similar member of its neighbourhood.

    An outlier is a member that is not linked to its hub. ``private`` counts the differences unique to a member.
    ``candidates`` are pairs with an ``agreement`` score; they affect performance but never connectivity.
    """
    entries = _select_block_entries(
        members.filter("doc_id != hub"),
        "private",
        "label != hub AS may_find",
        "true AS may_be_found",
    )
    eligible_ids = materialize(
        _prune_by_bounds(entries, "hub", min_percent).select("doc_id")
    )
    if eligible_ids.isEmpty():
        return link_members_to_hubs(members).limit(0)
    eligible = materialize(prefiltered_join(members, eligible_ids, "doc_id"))
    verified_links = materialize(
        _verify_top_candidates(candidates, eligible, min_percent).union(
            link_members_to_hubs(eligible)
        )
    )
    components = connected_components(verified_links, []).withColumnRenamed(
        "node", "doc_id"
    )
    relabelled = eligible.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component", "label")
    )
    eligible = materialize(relabelled)
    block_members = _assign_candidate_blocks(eligible, min_percent).join(
        eligible, "doc_id"
    )
    return verified_links.union(
        _compare_in_tiles(materialize(block_members), min_percent, tile_shingles)
    )


def _select_block_entries(members: DataFrame, *extra_exprs: str) -> DataFrame:
    return members.selectExpr(
        "doc_id", "hub", "size", "size(differences) AS differing", *extra_exprs
    )


def _difference_slack(n_differences_expr: str, min_percent: int) -> Column:
    """Return a member's share of a link's difference budget minus the differences it is certain to contribute."""
    return (100 - min_percent) * col("size") - (100 + min_percent) * expr(
        n_differences_expr
    ).cast("long")


def _prune_by_bounds(entries: DataFrame, key: str, min_percent: int) -> DataFrame:
    """Keep entries that can still match within their ``key``, as a probe (``may_find``) or target (``may_be_found``).

    The number of differences between two members has two lower bounds: the private differences of both; and
    all differences of one, plus the other's private differences, minus the other's remaining ones. Each bound
    is a sum of one term per member, as is a link's difference budget. A member whose slack is still negative
    after adding the maximum slack of the other side therefore has no link in that group.
    """
    is_probe = col("may_find")
    is_target = col("may_be_found")
    slacks = {
        "finder_private": when(is_probe, _difference_slack("private", min_percent)),
        "found_private": when(is_target, _difference_slack("private", min_percent)),
        "finder_whole": when(is_probe, _difference_slack("differing", min_percent)),
        "found_whole": when(
            is_target, _difference_slack("2 * private - differing", min_percent)
        ),
    }
    roles = {
        "may_find": expr(
            "finder_private + best_found_private >= 0 AND finder_whole + best_found_whole >= 0"
        ),
        "may_be_found": expr(
            "found_private + best_finder_private >= 0 AND found_whole + best_finder_whole >= 0"
        ),
    }
    max_slacks = (F.max(name).alias(f"best_{name}") for name in slacks)
    flagged_entries = with_group_aggregates(
        entries.withColumns(slacks), [key], "doc_id", *max_slacks
    ).withColumns(roles)
    return flagged_entries.filter("may_find OR may_be_found").select(entries.columns)


def _verify_top_candidates(
    candidates: DataFrame, eligible: DataFrame, min_percent: int
) -> DataFrame:
    """Check each eligible member's top pairs by ``agreement`` and return those that meet the threshold."""
    columns = ["source", "target", "agreement"]
    pairs = candidates.select(columns).union(
        candidates.select("target", "source", "agreement")
    )
    for endpoint in ("target", "source"):
        pairs = pairs.join(
            eligible.selectExpr(f"doc_id AS {endpoint}"), endpoint, "left_semi"
        )
    pairs = top_n_per_group(
        pairs,
        ["source"],
        [desc("agreement"), xxhash64(*columns)],
        _INITIAL_CANDIDATES_PER_MEMBER,
    )
    for endpoint, alias in (("source", "one"), ("target", "other")):
        pairs = pairs.join(
            eligible.selectExpr(
                f"doc_id AS {endpoint}", f"struct(size, differences) AS {alias}"
            ),
            endpoint,
        )
    difference_cols = "one.differences", "other.differences"
    n_differences = F.size(concat(*difference_cols)) - 2 * F.size(
        array_intersect(*difference_cols)
    )
    return pairs.filter(
        meets_similarity_threshold(
            expr("one.size + other.size"), n_differences, min_percent
        )
    ).select("source", "target")


def _group_by_shared_differences(eligible: DataFrame) -> DataFrame:
    """Group each member's shared differences by posting list, the set of members that have a difference.

    ``circle`` is a hash of the posting list, so the shingles of a common line collapse into one group.
    ``shared`` is the running count of the member's differences, from the longest posting list to the current one.
    """
    postings = eligible.select("hub", "doc_id", explode("differences").alias("shingle"))
    aggregates = count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias(
        "circle"
    )
    most_frequent_first = Window.partitionBy("doc_id").orderBy(
        desc("holders"), "circle"
    )
    return materialize(
        with_group_aggregates(
            postings, ["hub", "shingle"], "doc_id", *aggregates, having="holders > 1"
        )
        .groupBy("doc_id", "holders", "circle")
        .count()
        .select(
            "doc_id", "circle", F.sum("count").over(most_frequent_first).alias("shared")
        )
    )


def _assign_candidate_blocks(eligible: DataFrame, min_percent: int) -> DataFrame:
    """Assign members to blocks (``meeting``) so that every similar pair with different labels is compared.

    Such members share a difference, or both would be linked to the hub. In the shortest posting list they
    share, all their rarer differences are effectively private, and at least one of them has non-negative slack.
    That member is the probe, unless it belongs to the largest component, whose members never probe.
    The whole neighbourhood becomes a single block when posting lists overlap enough to make that cheaper.
    """
    component_sizes = eligible.groupBy("hub", "label").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by("label", struct("count", "label")).alias("largest")
    )
    members = salted_join(
        _select_block_entries(eligible, "label"), largest_components, ["hub"], "doc_id"
    )

    difference_groups = _group_by_shared_differences(eligible)
    has_slack = _difference_slack("private", min_percent) >= 0
    single_group = difference_groups.groupBy("doc_id").agg(
        lit(0).alias("circle"), F.max("shared").alias("shared")
    )
    entries = (
        difference_groups.withColumn("whole", lit(False))
        .unionByName(single_group.withColumn("whole", lit(True)))
        .join(members, "doc_id")
        .selectExpr(
            "*",
            "differing - shared AS private",
            "explode(array(true, false)) AS finders_have_slack",
        )
        .withColumn("meeting", struct("hub", "whole", "circle", "finders_have_slack"))
        .withColumn(
            "may_find",
            expr("label != largest") & (has_slack == col("finders_have_slack")),
        )
        .withColumn(
            "may_be_found",
            col("finders_have_slack") | (has_slack & expr("label = largest")),
        )
        .select(
            "doc_id",
            "meeting",
            "size",
            "differing",
            "private",
            "may_find",
            "may_be_found",
        )
    )
    entries = materialize(
        _prune_by_bounds(materialize(entries), "meeting", min_percent).select(
            "*", "meeting.*"
        )
    )

    cost = count_if("may_find") * count_if("may_be_found") + _BLOCK_ENTRY_COST * count(
        "*"
    )
    block_costs = entries.groupBy("hub", "whole", "meeting").agg(
        cost.cast("double").alias("work")
    )
    strategy_costs = block_costs.groupBy("hub", "whole").agg(
        F.sum("work").alias("work")
    )
    cheapest_strategy = min_by("whole", struct("work", "whole")).alias("whole")
    # If either blocking strategy produces no blocks, the neighbourhood has no links left to find.
    strategies = (
        strategy_costs.groupBy("hub")
        .agg(cheapest_strategy, count("*").alias("ways"))
        .filter("ways = 2")
    )
    return salted_join(entries, strategies, ["hub", "whole"], "doc_id").select(
        "doc_id", "meeting", "may_find", "may_be_found"
    )


def _compare_in_tiles(
    block_members: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"])
        targets = tile.filter(pc.invert(tile["is_probe"]))
        shingles, offsets = arrays.flatten_lists(targets["differences"])
        order = np.argsort(shingles)
        shingles, target_indices, counts = (
            shingles[order],
            arrays.parent_indices(offsets)[order],
            np.diff(offsets),
        )
        sizes = targets["size"].to_numpy()
        labels = targets["label"].to_numpy().copy()
        links = []
        probe_shingles, offsets = arrays.flatten_lists(probes["differences"])
        lows, highs = (
            np.split(np.searchsorted(shingles, probe_shingles, side), offsets[1:-1])
            for side in ("left", "right")
        )
        for probe_label, size, low, high in zip(
            probes["label"].to_numpy(), probes["size"].to_numpy(), lows, highs
        ):
            overlaps = np.bincount(
                target_indices[arrays.concat_ranges(low, high - low)],
                minlength=len(sizes),
            )
            matched_labels = np.unique(
                labels[
                    meets_similarity_threshold(
                        size + sizes, len(low) + counts - 2 * overlaps, min_percent
                    )
                ]
            )
            links += [
                (probe_label, label) for label in matched_labels if label != probe_label
            ]
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = probe_label
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    columns = "meeting", "doc_id", "label", "size", "differences"
    probe_side, target_side = (
        block_members.filter(role).select(*columns)
        for role in ("may_find", "may_be_found")
    )
    row_weight = greatest(F.size("differences") / tile_shingles, lit(1 / TILE_ROWS))
    return tiles(probe_side, target_side, "meeting", "doc_id", row_weight).applyInArrow(
        find_links, "source long, target long"
    )
