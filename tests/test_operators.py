"""Tests for general-purpose operators on skewed data."""

import math
from random import Random

from pyspark.sql.functions import col, expr, floor

from tests.support.builders import create_df
from tests.support.by_hand import group_by_prefix
from tests.support.compare import assert_same_rows
from timepoint.operators.copies import count_copies, pair_with_next, explode_copies
from timepoint.operators.ordering import (
    first_per_group,
    latest_before,
    nulls_last,
    with_row_number,
)
from timepoint.operators.percentiles import exact_percentiles


def skewed_rows():
    rng = Random(1)
    group_sizes = {"hot": 1000, "twenty": 20, "two": 2, "one": 1}
    return [
        (key, rng.randrange(-40, 40))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    expected = []
    for (key,), rows in group_by_prefix(skewed_rows(), 1).items():
        values = sorted(value for (value,) in rows)
        ranks = [
            math.ceil(percentile * len(values) / 100)
            for percentile in (25, 50, 85, 100)
        ]
        expected.append(
            (
                key,
                len(values),
                sum(values) / len(values),
                *(values[r - 1] for r in ranks),
            )
        )
    rows = create_df(spark, "key string, value long", skewed_rows())
    assert_same_rows(
        exact_percentiles(rows, ["key"], "value", [25, 50, 85, 100]), expected
    )


def test_blockwise_row_number_matches_full_group_window(spark):
    df = create_df(spark, "key string, value long", skewed_rows())
    blocks_df = df.withColumn("block", floor(col("value") / 7))
    expected = [
        (key, value, row_number)
        for (key,), values in group_by_prefix(skewed_rows(), 1).items()
        for row_number, (value,) in enumerate(sorted(values))
    ]
    numbered_df = with_row_number(blocks_df, ["key"], "block", ["value"], "number")
    assert_same_rows(numbered_df.select("key", "value", "number"), expected)


def test_blockwise_latest_before_matches_full_group_window(spark):
    df = spark.range(60).selectExpr("id % 2 AS key", "id", "id DIV 6 AS block")
    result_df = latest_before(
        df, ["key"], "block", ["id"], expr("IF(id % 13 = 4, id, NULL)"), "latest"
    )
    expected = [
        (n, max((m for m in range(n % 2, n, 2) if m % 13 == 4), default=None))
        for n in range(60)
    ]
    assert_same_rows(result_df.select("id", "latest"), expected)


def test_pair_with_next_on_counts_matches_unaggregated_rows(spark):
    counts_df = count_copies(create_df(spark, "key string, value long", skewed_rows()))
    pairs_df = explode_copies(
        pair_with_next(counts_df, ["key"], ["value"], ["value"]),
        ["key"],
        chunk_copies=4,
    )
    expected = [
        (key, *row, *next_row)
        for (key,), values in group_by_prefix(skewed_rows(), 1).items()
        for row, next_row in zip(sorted(values), sorted(values)[1:])
    ]
    assert_same_rows(
        pairs_df.selectExpr("key", "value", "next.value AS following"), expected
    )


def test_first_per_group_prefers_non_null_values(spark):
    df = create_df(
        spark, "key string, value long", [("a", None), ("a", 2), ("a", 2), ("b", None)]
    )
    assert_same_rows(
        first_per_group(df, ["key"], nulls_last("value")), [("a", 2), ("b", None)]
    )
