"""Tests for the shared join and aggregation helpers on data skewed towards one hot key."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    texts_by_doc_id,
    documents,
)
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.llm import shuffles
from timepoint.llm.corpus import deduplicate_documents


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr("id", "IF(id < 2900, 0, id DIV 2) AS key")


def test_deduplication_keeps_max_text_per_id_and_all_columns(spark):
    docs = deduplicate_documents(documents(spark, EDGE_CASE_ROWS))
    assert docs.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        docs.selectExpr("doc_id", "coalesce(text, '')"),
        texts_by_doc_id(EDGE_CASE_ROWS).items(),
    )


@pytest.mark.parametrize("words", [1, shuffles.SIEVE_WORDS])
def test_prefilter_saturation_does_not_affect_join_results(spark, monkeypatch, words):
    monkeypatch.setattr(shuffles, "SIEVE_WORDS", words)
    left_df = spark.range(200)
    right_df = spark.range(0, 400, 3).selectExpr("id", "-id AS extra")
    assert_same_rows(
        shuffles.prefiltered_anti_join(left_df, right_df, "id"),
        [(n,) for n in range(200) if n % 3],
    )
    expected = [(n, None if n % 3 else -n) for n in range(200)]
    assert_same_rows(
        shuffles.prefiltered_join(left_df, right_df, "id", "left"), expected
    )


def test_group_aggregates_are_added_to_every_row_of_hot_key(skewed):
    result_df = shuffles.with_group_aggregates(
        skewed, ["key"], "id", F.min("id").alias("least")
    )
    assert_same_rows(
        result_df.select("id", "least"),
        [(n, 0 if n < 2900 else n - n % 2) for n in range(3000)],
    )


def test_salted_join_matches_unsalted_join(spark, skewed):
    right_df = spark.range(0, 1480).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    assert_same_rows(
        shuffles.salted_join(skewed, right_df, ["key"], "id"),
        collect_rows(skewed.join(right_df, "key")),
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(skewed):
    def count_tile_rows(tile):
        num_probes = sum(tile["is_probe"].to_pylist())
        return pa.table(
            {
                "key": tile["key"][:1],
                "probes": [num_probes],
                "members": [len(tile) - num_probes],
            }
        )

    tiles = shuffles.tiles(
        skewed.filter("id % 2 = 0"), skewed, "key", "id", lit(1 / 500)
    )
    pair_counts = Counter()
    for key, num_probes, num_members in collect_rows(
        tiles.applyInArrow(count_tile_rows, "key long, probes long, members long")
    ):
        assert max(num_probes, num_members) < 600
        pair_counts[key] += num_probes * num_members
    assert pair_counts == {0: 1450 * 2900, **dict.fromkeys(range(1450, 1500), 2)}


def test_counter_tables_are_summed_across_tasks(skewed):
    def count_keys(counters, batches):
        for batch in batches:
            np.add.at(counters, batch["key"].to_numpy() * 30, 1)

    keys = [key * 30 for _, key in collect_rows(skewed)]
    assert (
        shuffles.sum_counter_tables(skewed, 50_000, count_keys)
        == np.bincount(keys, minlength=50_000)
    ).all()
