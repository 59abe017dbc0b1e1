"""Tests for diffing two versions of a table."""

from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, explain_plan
from timepoint.operators.changes import differences


def test_diff_uses_single_shuffle(spark):
    old_df = create_df(
        spark, "key int, value int", [(1, 1), (2, 2), (2, 2), (3, 3), (None, 4)]
    )
    new_df = create_df(spark, "key int, value int", [(1, 1), (2, 2), (None, 5)])
    diff_df = differences(old_df, new_df, ["key"])
    assert explain_plan(diff_df).count("Exchange") == 1
    expected = [
        (2, 2, 2, 1, False),
        (3, 3, 1, 0, True),
        (None, 4, 1, 0, False),
        (None, 5, 0, 1, False),
    ]
    assert_same_rows(diff_df, expected)
