"""Exact single-linkage clustering of positions, avoiding all-pairs comparisons in dense areas.

Space is divided into a grid of cubes small enough that any two points in a cube are within the
distance threshold. The cubes form the nodes of a graph, each with a bounded number of neighbours
(Gan and Tao, 2015). Whether two neighbours are connected is decided by a sample point from each, by
their bounding boxes, or by pairwise comparison if they have few points. Dense cubes that remain
unresolved are subdivided until one of these tests applies.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, floor, lit, struct

from timepoint.functions.geo import (
    EARTH_RADIUS_METRES,
    to_cartesian,
    haversine_distance,
)
from timepoint.operators.graph.components import connected_components
from timepoint.operators.unions import union_all
from timepoint.sources.scratch import materialize

MAX_DIRECT_COMPARISONS = 1_024

_AXES = "xyz"
# Tolerance in metres, so that floating-point rounding errors don't affect the result.
_MARGIN = 1e-6
# After this many subdivisions, a cube is smaller than double-precision coordinates can resolve.
_MAX_SUBDIVISIONS = 36


def cluster_positions(
    rows: DataFrame,
    group: Sequence[str],
    radius_metres: float,
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Add a ``cluster`` column based on ``lat`` and ``lon``. ``rows`` should be materialized.

    Two rows in a group share a cluster if they are connected by a chain of rows from that group,
    each at most ``radius_metres`` from the next.
    """
    group = list(group)
    chord = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    cube_size = (chord - _MARGIN) / math.sqrt(3)
    with_xyz = rows.withColumns(to_cartesian("lat", "lon"))
    points = with_xyz.select(*group, "lat", "lon", *_AXES).distinct()

    edge_dfs = []
    pairs = _pair_neighbouring_cubes(_summarise_cubes(points, group, cube_size), group)
    edge_keys = [*group, "source", "target"]
    for depth in itertools.count():
        subcube_size = cube_size / 2**depth
        pairs = materialize(
            pairs.filter(_bounding_box_distance() <= chord + _MARGIN).withColumn(
                "touch",
                _is_within_distance(radius_metres, "one.sample", "other.sample"),
            )
        )
        compare_directly = (
            expr("DOUBLE(one.points) * other.points") <= direct_comparisons
        )
        compare_directly = compare_directly | lit(depth == _MAX_SUBDIVISIONS)
        connected = pairs.filter("touch").select(*edge_keys)
        unresolved = pairs.filter("NOT touch")
        point_pairs = _expand_to_point_pairs(
            unresolved.filter(compare_directly), points, group, subcube_size
        )
        edge_dfs += [
            connected,
            point_pairs.filter(
                _is_within_distance(radius_metres, "one", "other")
            ).select(*edge_keys),
        ]
        dense_pairs = unresolved.filter(~compare_directly).join(
            connected, edge_keys, "left_anti"
        )
        if dense_pairs.isEmpty():
            break
        pairs = _expand_to_subcube_pairs(
            dense_pairs, _summarise_cubes(points, group, subcube_size / 2), group
        )

    components = connected_components(
        materialize(union_all(edge_dfs).distinct()), group
    )
    return (
        with_xyz.withColumn("node", _cube_index(cube_size).cast("string"))
        .join(components, [*group, "node"], "left")
        .select(*rows.columns, coalesce("component", "node").alias("cluster"))
    )


def _cube_index(cube_size: float) -> Column:
    return array(*(floor(col(axis) / cube_size) for axis in _AXES))


def _is_within_distance(radius_metres: float, left: str, right: str) -> Column:
    return (
        haversine_distance(f"{left}.lat", f"{left}.lon", f"{right}.lat", f"{right}.lon")
        <= radius_metres
    )


def _bounding_box_distance() -> Column:
    squared_gaps = (
        f"pow(greatest(0, one.min_{axis} - other.max_{axis}, other.min_{axis} - one.max_{axis}), 2)"
        for axis in _AXES
    )
    return expr(f"sqrt({' + '.join(squared_gaps)})")


def _summarise_cubes(
    points: DataFrame, group: list[str], cube_size: float
) -> DataFrame:
    """Return a ``summary`` of each non-empty cube: its index, point count, sample point and bounding box."""
    agg_exprs = [
        "count(*) AS points",
        "min(struct(lat, lon)) AS sample",
        *(
            f"{bound}({axis}) AS {bound}_{axis}"
            for axis in _AXES
            for bound in ("min", "max")
        ),
    ]
    cubes = points.groupBy(*group, _cube_index(cube_size).alias("cube")).agg(
        *map(expr, agg_exprs)
    )
    return cubes.select(*group, struct(*cubes.columns[len(group) :]).alias("summary"))


def _pair_neighbouring_cubes(cubes: DataFrame, group: list[str]) -> DataFrame:
    """Generate candidate pairs covering all cubes up to two steps apart, using 4x4x4 buckets as the join key."""
    corners = ", ".join(
        f"array{corner}" for corner in itertools.product((-2, 2), repeat=3)
    )
    source_cubes = cubes.selectExpr(
        "*", f"explode(array({corners})) AS corner"
    ).selectExpr(
        *group,
        "zip_with(summary.cube, corner, (index, step) -> shiftright(index + step, 2)) AS district",
        "STRING(summary.cube) AS source",
        "summary AS one",
    )
    target_cubes = cubes.selectExpr(
        *group,
        "transform(summary.cube, index -> shiftright(index, 2)) AS district",
        "STRING(summary.cube) AS target",
        "summary AS other",
    )
    return (
        source_cubes.join(target_cubes, [*group, "district"])
        .filter("source < target")
        .drop("district")
    )


def _expand_to_point_pairs(
    pairs: DataFrame, points: DataFrame, group: list[str], cube_size: float
) -> DataFrame:
    contents = points.select(
        *group,
        _cube_index(cube_size).alias("inside"),
        struct("lat", "lon").alias("part"),
    )
    return _expand_pairs(pairs, contents, group)


def _expand_to_subcube_pairs(
    pairs: DataFrame, subcubes: DataFrame, group: list[str]
) -> DataFrame:
    parent_index = "transform(summary.cube, index -> shiftright(index, 1))"
    contents = subcubes.selectExpr(
        *group, f"{parent_index} AS inside", "summary AS part"
    )
    return _expand_pairs(pairs, contents, group)


def _expand_pairs(pairs: DataFrame, contents: DataFrame, group: list[str]) -> DataFrame:
    """Expand each cube pair into the cross product of the cubes' ``part`` values, joined on ``inside``."""
    for side in ("one", "other"):
        expanded = pairs.withColumn("inside", col(f"{side}.cube")).join(
            contents, [*group, "inside"]
        )
        pairs = expanded.drop(side, "inside").withColumnRenamed("part", side)
    return pairs
