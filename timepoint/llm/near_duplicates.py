"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the lowest id as the representative.
2. Group the representatives into *candidate clusters* with an LSH forest, loosely enough not to split matches.
3. Compare each member's full set with that of its cluster's *hub*, a central member. A member that
   doesn't match the hub is an *outlier*.
4. In clusters with outliers, replace the hub with the medoid, the member closest to all the others.
5. Verify the outliers' candidate pairs and find their remaining matches with an exact filter; see
   :mod:`timepoint.llm.crowds`.

Every match is therefore verified on full sets, and a group of any size derived from one original or
one boilerplate costs one comparison per member. See :mod:`timepoint.llm.corpus` for input edge cases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    concat,
    count,
    explode,
    expr,
    min_by,
    size,
    struct,
    when,
)

from timepoint.functions.shipping import register_module_by_value
from timepoint.llm import arrays
from timepoint.llm.corpus import select_texts
from timepoint.llm.crowds import (
    TILE_SHINGLES,
    meets_similarity_threshold,
    link_outliers,
    link_members_to_hubs,
)
from timepoint.llm.lsh_forest import (
    ForestConfig,
    minhash_signatures,
    find_candidate_pairs,
)
from timepoint.llm.shuffles import (
    prefiltered_join,
    salted_join,
    split_by_key_bitmap,
    with_group_aggregates,
    prefiltered_anti_join,
)
from timepoint.operators.graph.components import connected_components
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import materialize

register_module_by_value(__name__)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    forest: ForestConfig = ForestConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and a ``kept`` flag marking the representative.

    Two documents match if their Jaccard similarity is at least ``min_percent`` percent. Each connected component
    of matches is identified by its lowest ``doc_id``. Words are compared after ASCII lowercasing.
    A text shorter than one shingle counts as a single shingle; a text without words matches nothing.
    """
    texts = select_texts(docs)
    sketches = materialize(_compute_sketches(texts, shingle_words, forest))
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = with_group_aggregates(
        non_empty.select("doc_id", "digest"),
        ["digest"],
        "doc_id",
        F.min("doc_id").alias("first"),
    )
    duplicates = materialize(
        digest_groups.filter("doc_id != first").select("doc_id", "first")
    )

    pairs = materialize(
        find_candidate_pairs(
            prefiltered_anti_join(non_empty, duplicates, "doc_id"),
            forest,
            min_percent / 100,
        )
    )
    members = materialize(prefiltered_join(texts, _select_hubs(pairs), "doc_id"))
    hub_comparisons = materialize(
        _compare_with_hubs(members, shingle_words, min_percent)
    )
    medoid_comparisons = materialize(_recentre_on_medoids(hub_comparisons, min_percent))
    edges = [
        duplicates.toDF("source", "target"),
        link_members_to_hubs(hub_comparisons),
        link_members_to_hubs(medoid_comparisons),
        link_outliers(medoid_comparisons, pairs, min_percent, tile_shingles),
    ]
    components = connected_components(materialize(union_all(edges)), [])
    component_ids = with_group_aggregates(
        components, ["component"], "node", F.min("node").alias("least")
    )
    return (
        sketches.join(
            component_ids.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    word_hashes, offsets = arrays.hash_words(texts)
    word_counts = np.diff(offsets)
    pad_lengths = np.where(
        word_counts > 0, np.maximum(0, shingle_words - word_counts), 0
    )
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    starts, offsets = arrays.full_window_starts(
        arrays.lengths_to_offsets(word_counts + pad_lengths), shingle_words
    )
    sorted_shingles = map(
        np.sort,
        np.split(arrays.hash_windows(padded, shingle_words)[starts], offsets[1:-1]),
    )
    return [shingles[arrays.changes(shingles)] for shingles in sorted_shingles]


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets).view(np.int64), arrays.lengths_to_offsets(
        [len(shingle_set) for shingle_set in sets]
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: ForestConfig
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            sets = _shingle_sets(batch["text"], shingle_words)
            shingles, offsets = _flatten_sets(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        hashlib.sha256(shingle_set).digest()[:16]
                        for shingle_set in sets
                    ],
                    "signature": minhash_signatures(shingles, offsets, forest),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _select_hubs(pairs: DataFrame) -> DataFrame:
    """Map each paired document to its hub, the cluster member with the highest mean signature agreement."""
    endpoints = pairs.select(
        explode(array("source", "target")).alias("node"), "agreement"
    )
    centrality = endpoints.groupBy("node").agg(avg("agreement").alias("centrality"))
    members = connected_components(pairs, []).join(centrality, "node")
    hub = min_by("node", struct(-col("centrality"), "node")).alias("hub")
    return materialize(
        with_group_aggregates(members, ["component"], "node", hub).selectExpr(
            "node AS doc_id", "hub"
        )
    )


def _compare_with_hubs(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each member's symmetric difference with its hub, and set ``label`` to the hub if they match.

    Two members' ``differences`` have the same symmetric difference as their full sets, but are much smaller.
    """

    def compare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            member_sets, hub_sets = (
                _shingle_sets(batch[name], shingle_words)
                for name in ("text", "hub_text")
            )
            differences, offsets = _flatten_sets(
                [
                    np.setxor1d(*pair, assume_unique=True)
                    for pair in zip(member_sets, hub_sets)
                ]
            )
            sizes, hub_sizes = (
                np.array([len(shingle_set) for shingle_set in sets])
                for sets in (member_sets, hub_sets)
            )
            is_match = meets_similarity_threshold(
                sizes + hub_sizes, np.diff(offsets), min_percent
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "hub": batch["hub"],
                    "label": pc.if_else(is_match, batch["hub"], batch["doc_id"]),
                    "size": sizes,
                    "differences": arrays.to_list_array(differences, offsets),
                }
            )

    hubs = members.filter("doc_id = hub").selectExpr("hub", "text AS hub_text")
    schema = "doc_id long, hub long, label long, size long, differences array<long>"
    return salted_join(members, hubs, ["hub"], "doc_id").mapInArrow(
        compare_shingles, schema
    )


def _recentre_on_medoids(hub_comparisons: DataFrame, min_percent: int) -> DataFrame:
    """Recompute the comparisons for clusters with outliers, using the exact medoid as the hub.

    ``private`` counts the differences that are unique to a member.
    """
    members, _ = split_by_key_bitmap(
        hub_comparisons, hub_comparisons.filter("label != hub"), "hub"
    )
    diff_shingles = members.select(
        "hub", "doc_id", explode("differences").alias("shingle")
    )
    shared_counts = (
        with_group_aggregates(
            diff_shingles,
            ["hub", "shingle"],
            "doc_id",
            count("*").alias("holders"),
            having="holders > 1",
        )
        .groupBy("doc_id")
        .agg(count("*").alias("shared"), F.sum("holders").alias("company"))
    )
    members = materialize(members.join(shared_counts, "doc_id", "left").fillna(0))

    # A member's total distance to all other members, minus the hub's total distance.
    relative_distance = expr("crowd * size(differences) - 2 * company")
    medoid = min_by(
        struct("doc_id", "size", "differences"), struct(relative_distance, "doc_id")
    ).alias("medoid")
    medoids = (
        with_group_aggregates(members, ["hub"], "doc_id", count("*").alias("crowd"))
        .groupBy("hub")
        .agg(medoid)
    )
    diff_columns = "differences", "medoid.differences"
    is_match = meets_similarity_threshold(
        col("size") + col("medoid.size"), size("differences"), min_percent
    )
    return (
        salted_join(members, medoids, ["hub"], "doc_id")
        .withColumn("private", size("differences") - col("shared"))
        .withColumn(
            "differences",
            concat(array_except(*diff_columns), array_except(*reversed(diff_columns))),
        )
        .withColumn("hub", col("medoid.doc_id"))
        .withColumn("label", when(is_match, col("hub")).otherwise(col("doc_id")))
        .select(*hub_comparisons.columns, "private")
    )
