"""Test the Merkle manifest against reference trees built in memory. The tampered texts are synthetic."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import array_join, lit, replace, sha2

from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, stored
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, explain_plan
from timepoint.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    root_from_proof,
    leaf_digest,
)
from timepoint.llm.queries import dataset_manifest, manifest_digests

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the root of a ternary Merkle tree and each leaf's proof: its left and right siblings at every level."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, path in zip(positions, paths):
            group_start = position - position % 3
            path.append(
                (nodes[group_start:position], nodes[position + 1 : group_start + 3])
            )
        nodes, positions = [
            sha256_hex(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)
        ], [i // 3 for i in positions]
    return nodes[0], paths


def expected_manifest(rows, get_text_to_verify=lambda row: row[-1]):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, source_rows)))
        for source_rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(source_rows, paths):
            node = leaf_of((*row[:-1], get_text_to_verify(row)))
            siblings = []
            for left, right in path + subroot_path:
                node = sha256_hex(*left, node, *right)
                siblings = siblings + left + right
            yield row[0], leaf_of(row), subroot, root, sha256_hex(
                *siblings
            ), node, node == root


def test_query_matches_reference_on_sample_data(spark, folders):
    expected = expected_manifest(
        stored(folders["medium"], "documents", *DOCUMENT_FIELDS)
    )
    assert_same_rows(dataset_manifest(spark, folders["medium"]), expected)


def test_handles_edge_case_rows_and_detects_tampering(spark):
    sources = [None, "", "+", "a", "A", "～", "𠮷"]
    rows = [
        (doc_id, source, None, n, doc_text)
        for source in sources
        for n, (doc_id, doc_text) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [rows[0], (2**62 + 1, "lone", "en", None, "e"), (None,) * 5]
    extra_cols = (
        lit(1).alias(name)
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "tree",
            "name",
            "digest",
            "position",
            "proof",
        ]
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", replace("text", lit("e")).alias("copy"), *extra_cols
    )
    expected = list(
        expected_manifest(rows, lambda row: row[-1] and row[-1].replace("e", ""))
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(manifest_digests(docs.repartition(3), "copy"), expected)


@pytest.mark.parametrize("height", [1, 2])
def test_trees_spanning_multiple_superblocks_and_range_partitions(spark, height):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 28, 82]
    rows = [
        (n * 100 + size, f"s{size}", "en", 1, "x")
        for size in sizes
        for n in range(size)
    ]
    docs = create_df(session, DOCUMENTS_SCHEMA, rows)
    manifest_df = build_manifest(docs, superblock_height=height)
    assert "FlatMapCoGroupsInPandas" in explain_plan(manifest_df)

    siblings_digest = sha2(replace(array_join("proof", ""), lit("*")), 256)
    recomputed_root = root_from_proof(leaf_digest(*DOCUMENT_FIELDS), "proof")
    joined_df = manifest_df.join(docs, ["doc_id", "source"])
    assert_same_rows(
        joined_df.select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            siblings_digest,
            recomputed_root,
            "verified",
        ),
        expected_manifest(rows),
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    row = (7, "s", "en", 1, "é")
    leaf = sha256_hex("1:7", "1:s", "2:en", "1:1", "2:é")
    assert_same_rows(
        build_manifest(create_df(spark, DOCUMENTS_SCHEMA, [row])),
        [(7, "s", leaf, leaf, leaf, [], leaf, True)],
    )
    assert_same_rows(build_manifest(create_df(spark, DOCUMENTS_SCHEMA, [])), [])
