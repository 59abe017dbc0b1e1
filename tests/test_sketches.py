"""Tests that the approximate queries stay within their stated error bounds."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support.by_hand import group_by_prefix
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    reference_sql_rows,
)
from timepoint.analytics import sketches
from timepoint.sources.dataset import Dataset

QUERIES = [
    "approx_delay_quantiles",
    "approx_feed_coverage",
    "frequent_slow_sections",
    "sample_trip_runs",
]


@pytest.fixture(scope="module", params=["odd", "medium"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def arrivals(folders, tables):
    return collect_rows(run_sql(folders[tables], "SELECT DISTINCT * FROM arrivals"))


def assert_frequent_items(actual, exact_counts):
    """Check the estimates against ``exact_counts``, the number of delayed hops per agency, origin and destination."""
    totals = Counter(key[0] for key in exact_counts.elements())
    assert {key for key, n in exact_counts.items() if n >= 0.02 * totals[key[0]]} <= {
        row[:3] for row in actual
    }
    for *key, estimate, total in actual:
        assert total == totals[key[0]]
        assert (
            abs(estimate - exact_counts[tuple(key)])
            <= 0.01 * total
            <= exact_counts[tuple(key)]
        )


def test_small_weekly_counts_are_exact(results, tables, arrivals):
    weeks = group_by_prefix(
        [
            (a, day - timedelta(day.weekday()), day, t, n)
            for a, day, t, n, _ in arrivals
        ],
        2,
    )
    expected = [
        (
            *week,
            len({r[0] for r in rows}),
            len({r[1] for r in rows}),
            len({r[1:] for r in rows}),
        )
        for week, rows in weeks.items()
    ]
    assert_same_rows(results.get("approx_feed_coverage", tables), expected)


def test_large_weekly_counts_are_within_tolerance_and_ignore_duplicates(spark):
    arrivals = spark.range(300_000).selectExpr(
        "'A' AS agency",
        "DATE'2024-04-01' + INT(id % 7) AS archive_date",
        "STRING(id % 50000) AS trip_id",
        "INT(id % 3) AS stop_sequence",
    )
    duplicated = arrivals.filter("stop_sequence = 1").union(arrivals).repartition(5)
    (baseline,), (with_duplicates,) = (
        collect_rows(sketches.weekly_coverage(sketches.daily_coverage(df)))
        for df in (arrivals, duplicated)
    )
    assert baseline == with_duplicates
    assert baseline[2:] == pytest.approx((7, 50_000, 150_000), rel=0.05)


def test_frequent_sections(results, folders, tables):
    hops = reference_sql_rows(folders[tables], "section_delays_by_sequence")
    counts = Counter((hop[0], *hop[4:6]) for hop in hops if hop[-1] > 60)
    assert_frequent_items(
        collect_rows(results.get("frequent_slow_sections", tables)), counts
    )


def test_frequent_sections_when_cardinality_exceeds_sketch_capacity(spark):
    origin = "CASE WHEN id % 50 = 0 THEN 'on the line' WHEN id % 3 = 0 THEN 'hot' ELSE STRING(id) END"
    hops = spark.range(60_000).selectExpr(
        "'A' agency", f"{origin} o_id", "'\",' d_id", "61 delay"
    )
    counts = Counter(row[:3] for row in collect_rows(hops))
    assert_frequent_items(collect_rows(sketches.frequent_delay_sections(hops)), counts)


def test_sample_keeps_all_rows_for_ten_percent_of_runs(results, tables, arrivals):
    sample = results.get("sample_trip_runs", tables)
    sampled_runs = {row[:3] for row in collect_rows(sample)}
    run_counts = Counter(run[0] for run in {row[:3] for row in arrivals})
    assert Counter(run[0] for run in sampled_runs) == {
        a: math.ceil(n / 10) for a, n in run_counts.items()
    }
    assert_same_rows(sample, [row for row in arrivals if row[:3] in sampled_runs])


def test_sample_depends_only_on_seed(spark, results, folders):
    sample = collect_rows(results.get("sample_trip_runs", "odd"))
    arrivals = Dataset(spark, folders["odd"]).arrivals
    assert_same_rows(
        sketches.sample_runs(arrivals.union(arrivals).repartition(5)), sample
    )
    assert set(collect_rows(sketches.sample_runs(arrivals, seed=1))) != set(sample)
