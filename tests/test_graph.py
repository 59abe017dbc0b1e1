"""Tests for the graph algorithms, with each network either processed in one task or partitioned into blocks."""

from random import Random

import pytest

from tests.support import by_hand
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from timepoint.operators.graph.blocks import BLOCK_EDGES
from timepoint.operators.graph.components import connected_components
from timepoint.operators.graph.pagerank import pagerank
from timepoint.operators.graph.reach import earliest_reach
from timepoint.operators.proximity import cluster_positions


def random_edges(num_nodes, num_edges):
    """Generate a large and a small network that share node names and include self-loops and parallel edges."""
    rng = Random(3)
    large_edges = [
        ("large", f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]
    return [
        *large_edges,
        ("small", "n0", "n1"),
        ("small", "n0", "n1"),
        ("small", "n2", "n2"),
    ]


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 40])
def test_earliest_reach(spark, block_edges):
    rng = Random(4)
    edges = [
        (*edge, rng.choice([None, rng.randrange(30)]), rng.randrange(6))
        for edge in random_edges(20, 75)
    ]
    starts = [
        ("large", "n0", 5),
        ("large", "n1", 9),
        ("small", "n0", 0),
        ("no edges", "n0", 1),
    ]
    edges_by_network = by_hand.group_by_prefix(edges, 1)
    expected = [
        (*network_key, node, time)
        for network_key, network_starts in by_hand.group_by_prefix(starts, 1).items()
        for node, time in by_hand.earliest_arrival_times(
            edges_by_network[network_key], network_starts
        ).items()
    ]
    result_df = earliest_reach(
        create_df(
            spark,
            "net string, source string, target string, departs long, seconds long",
            edges,
        ),
        create_df(spark, "net string, node string, time long", starts),
        ["net"],
        block_edges,
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 15])
def test_pagerank(spark, block_edges):
    edges = [(*edge, i % 5 + 1) for i, edge in enumerate(random_edges(25, 28))]
    expected = {
        (*network_key, node): rank
        for network_key, network_edges in by_hand.group_by_prefix(edges, 1).items()
        for node, rank in by_hand.pagerank(network_edges).items()
    }
    edges_df = create_df(
        spark, "net string, source string, target string, weight long", edges
    )
    ranks = collect_rows(
        pagerank(edges_df, ["net"], tolerance=0.005, block_edges=block_edges)
    )
    assert {row[:2]: row[2] for row in ranks} == pytest.approx(expected, rel=0.005)


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 60])
def test_connected_components_with_long_chain(spark, block_edges):
    edges = random_edges(60, 35) + [
        ("large", f"c{n:03}", f"c{n + 1:03}") for n in range(150)
    ]
    expected = {
        (*network_key, members)
        for network_key, network_edges in by_hand.group_by_prefix(edges, 1).items()
        for members in by_hand.components(network_edges).values()
    }
    edges_df = create_df(spark, "net string, source string, target string", edges)
    result_df = connected_components(edges_df, ["net"], block_edges).select(
        "net", "component", "node"
    )
    components = by_hand.group_by_prefix(collect_rows(result_df), 2)
    assert {
        (key[0], frozenset(n for (n,) in nodes)) for key, nodes in components.items()
    } == expected
    assert sum(map(len, components.values())) == sum(
        len(members) for _, members in expected
    )


@pytest.mark.parametrize("direct_comparisons", [1024, 6])
def test_cluster_positions_matches_brute_force(spark, direct_comparisons):
    rng, metres_per_degree = Random(5), 111_195

    def generate_points(name, lat, lon, num_points, spread_metres):
        spread = spread_metres / metres_per_degree
        return [
            (name, lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
            for _ in range(num_points)
        ]

    points = [
        *generate_points("scattered", 35, 139, 120, 1200),
        *(
            p
            for gap in range(120, 150, 4)
            for p in generate_points(f"gap {gap}", 0, 20, 30, 30)
        ),
        *(
            p
            for gap in range(120, 150, 4)
            for p in generate_points(f"gap {gap}", gap / metres_per_degree, 20, 30, 30)
        ),
        *[("copies", 35.0, 139.0)] * 50,
        *(("chain", 35 + n * 99.9 / metres_per_degree, 139.0) for n in range(30)),
        *(("apart", 35 + n * 100.1 / metres_per_degree, 139.0) for n in range(5)),
        *(("date line", 10.0, lon) for lon in (179.9997, -179.9997, 179.998)),
        *(("pole", lat, lon) for lat in (89.9996, 90.0) for lon in (0.0, 180.0)),
    ]
    expected = by_hand.components(
        (i, j)
        for i, (name, *coords) in enumerate(points)
        for j, (other_name, *other_coords) in enumerate(points)
        if name == other_name and by_hand.metres(*coords, *other_coords) <= 100
    )
    indexed_points = [(*point, point_id) for point_id, point in enumerate(points)]
    points_df = create_df(
        spark, "name string, lat double, lon double, id int", indexed_points
    )
    result_df = cluster_positions(points_df, ["name"], 100, direct_comparisons).select(
        "name", "cluster", "id"
    )
    clusters = by_hand.group_by_prefix(collect_rows(result_df), 2).values()
    assert {frozenset(i for (i,) in members) for members in clusters} == set(
        expected.values()
    )
