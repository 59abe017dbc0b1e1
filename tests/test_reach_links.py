"""Tests that the shortest-path search shuffles one row per link, regardless of service frequency."""

from tests.support.builders import create_df
from tests.support.compare import assert_same_rows
from timepoint.operators.graph.reach import _group_edges_by_link, earliest_reach


def test_departures_are_aggregated_into_one_row_per_link(spark):
    rides = [("net", "a", "b", 10 * n, 100 - 11 * n, n) for n in range(9)] * 2
    edges_df = create_df(
        spark,
        "net string, source string, target string, departs long, seconds long, strand long",
        rides,
    )
    (link,) = _group_edges_by_link(edges_df, ["net"]).collect()
    assert sorted(zip(link.departs, link.seconds)) == [ride[3:5] for ride in rides[:9]]
    sources_df = create_df(
        spark, "net string, node string, time long", [("net", "a", 15)]
    )
    assert_same_rows(
        earliest_reach(edges_df, sources_df, ["net"]),
        [("net", "a", 15), ("net", "b", 92)],
    )
