"""Tests that compare the spatial operators with brute-force results on synthetic geometry."""

import math
from collections.abc import Callable, Mapping
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from gridreach.functions.wkb import read_rings
from gridreach.spatial.clusters import cluster_points
from gridreach.spatial.components import (
    label_connected_components,
    build_neighbour_links,
)
from gridreach.spatial.national_grid import to_national_grid, to_wgs84
from gridreach.spatial.nearest import with_nearest_site
from gridreach.spatial.polygons import join_points_to_polygons
from gridreach.spatial.spread import fill_from_neighbours
from gridreach.spatial.squares import decode_squares, join_points_to_squares
from tests import made_up
from tests.support import (
    assert_same_rows,
    create_dataframe,
    great_circle_distance_metres,
)

COORDINATE_SCHEMA = "latitude double, longitude double"


def find_connected_components(
    nodes: Mapping[str, tuple], is_adjacent: Callable[[tuple, tuple], bool]
) -> dict[str, str]:
    """Map each node name to the smallest name in its connected component."""
    labels = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (name := frontier.pop()) not in labels:
                labels[name] = start
                frontier += [
                    other
                    for other in nodes
                    if other not in labels and is_adjacent(nodes[name], nodes[other])
                ]
    return labels


def test_projection_matches_known_point_and_returns_null_for_invalid_coordinates(spark):
    invalid_points = [
        (None, -2.0),
        (math.nan, -2.0),
        (51.5, math.inf),
        (0.0, 0.0),
        (-2.5, 51.5),
        (61.01, 0.0),
    ]
    projected_df = to_national_grid(
        create_dataframe(
            spark, COORDINATE_SCHEMA, [(51.7919, -2.3271), *invalid_points]
        )
    )
    rounded_df = projected_df.select(F.round("easting", 3), F.round("northing", 3))
    assert_same_rows(
        rounded_df, [(377536.542, 210411.415)] + [(None, None)] * len(invalid_points)
    )


def test_projection_round_trip_is_within_one_centimetre_across_mainland(spark):
    grid = [
        *product(range(150_000, 550_001, 100_000), range(0, 1_000_001, 200_000)),
        (655_000, 300_000),
    ]
    wgs84_df = to_wgs84(create_dataframe(spark, "x double, y double", grid), "x", "y")
    stats = (
        to_national_grid(wgs84_df)
        .selectExpr("max(hypot(easting - x, northing - y))", "count(easting)")
        .first()
    )
    assert stats[0] < 0.01
    assert stats[1] == len(grid)


def test_square_join_matches_only_interior_points(spark):
    squares_df = decode_squares(
        create_dataframe(
            spark,
            made_up.GRID_SCHEMA,
            [made_up.make_square(x, 199) for x in (399, 400)],
        )
    )
    cases = {
        (399_999.999, 199_000.001): "ST9999",
        (400_000.001, 199_999.999): "SU0099",
        (400_000.0, 199_500.0): None,
        (399_500.0, 199_000.0): None,
        (399_500.0, 200_500.0): None,
        (None, None): None,
    }
    joined_df = join_points_to_squares(
        create_dataframe(spark, "easting double, northing double", cases),
        squares_df,
        "left",
    )
    assert_same_rows(
        joined_df.select("easting", "northing", "plan_no"),
        [(*point, name) for point, name in cases.items()],
    )


@pytest.mark.parametrize("strip_height", [0.3, 1.0, 64.0])
def test_polygon_join_excludes_holes_and_boundaries(spark, strip_height):
    hole = made_up.make_rectangle(2, 2, 4, 4)
    diamond = [(7, 0), (9, 2), (7, 4), (5, 2)]
    shapes = [
        ("ring", made_up.polygon_wkb([made_up.make_rectangle(0, 0, 6, 6), hole])),
        (
            "parts",
            made_up.multipolygon_wkb(
                [made_up.polygon_wkb([hole]), made_up.polygon_wkb([diamond])]
            ),
        ),
    ]
    polygons_df = create_dataframe(spark, "name string, shape binary", shapes).select(
        "name", read_rings("shape").alias("rings")
    )
    points = [(x / 2, y / 2) for x in range(-1, 20) for y in range(-1, 14)]
    expected = [
        (x, y, "ring") for x, y in points if 1 < max(abs(x - 3), abs(y - 3)) < 3
    ]
    expected += [
        (x, y, "parts")
        for x, y in points
        if max(abs(x - 3), abs(y - 3)) < 1 or abs(x - 7) + abs(y - 2) < 2
    ]

    invalid_points = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (1.0, math.nan),
        (1.0, math.inf),
        (1.0, 1e300),
    ]
    joined_df = join_points_to_polygons(
        create_dataframe(spark, "x double, y double", points + invalid_points),
        polygons_df,
        "name",
        "x",
        "y",
        strip_height,
    )
    assert_same_rows(joined_df.select("x", "y", "name"), expected)


@pytest.mark.parametrize("short_list", [12, 10_000])
def test_nearest_site_matches_brute_force_search(spark, short_list):
    rng = Random(1)

    def generate_points(points_per_cluster):
        clusters = [
            (51.5, -2.5, 0.02),
            (51.5, -2.5, 0.001),
            (60.99, 1.99, 0.01),
            (49.0, -9.0, 0.01),
            (52.0, 0.0, 0.01),
        ]
        return [
            (rng.gauss(y, stddev), rng.gauss(x, stddev))
            for y, x, stddev in clusters
            for _ in range(points_per_cluster)
        ]

    def is_in_bounds(position):
        return 49 <= position[0] <= 61 and -9 <= position[1] <= 2

    positions = generate_points(40)
    sites = [
        (f"site {rng.random()}", *position) for position in positions + positions[::5]
    ]
    points = generate_points(150) + positions[:5] * 2
    brute_force_matches = [
        (
            *point,
            *min(
                (great_circle_distance_metres(point, site[1:]), site[0])
                for site in sites
                if is_in_bounds(site[1:])
            ),
        )
        for point in filter(is_in_bounds, points)
    ]
    result_df = with_nearest_site(
        create_dataframe(
            spark, COORDINATE_SCHEMA, [*points, (None, None), (math.nan, -2.5)]
        ),
        create_dataframe(
            spark,
            f"name string, {COORDINATE_SCHEMA}",
            [*sites, ("nowhere", None, None)],
        ),
        "name",
        1000,
        short_list,
    )
    assert_same_rows(
        result_df,
        [
            (y, x, name, metres)
            for y, x, metres, name in brute_force_matches
            if metres <= 1000
        ],
    )


def test_connected_components_follow_long_chains_across_tiles(spark):
    rng = Random(1)
    cells = {("snake", step, step % 2) for step in range(-70, 1100) if step != 300}
    cells |= {
        ("patches", rng.randrange(55, 75), rng.randrange(1015, 1035))
        for _ in range(170)
    }
    cells_by_name = {f"{rng.random()}": cell for cell in sorted(cells)}
    expected = find_connected_components(
        cells_by_name,
        lambda a, b: a[0] == b[0] and abs(a[1] - b[1]) <= 1 and abs(a[2] - b[2]) <= 1,
    )

    cells_df = create_dataframe(
        spark,
        "name string, key string, cell_x bigint, cell_y bigint",
        [(n, *c) for n, c in cells_by_name.items()],
    )
    result_df = label_connected_components(
        cells_df, build_neighbour_links(cells_df, ["key"]), "name", ["key"]
    )
    assert_same_rows(result_df.select("name", "component"), expected.items())


@pytest.mark.parametrize("most_comparisons", [2, 1_000_000])
def test_clusters_match_brute_force_pairwise_comparison(spark, most_comparisons):
    rng = Random(1)
    positions = [
        (rng.uniform(-9000, 9000), rng.uniform(-9000, 9000)) for _ in range(250)
    ]
    # Dense diagonal lines with overlapping extents: the first two are within the link distance, the last two just beyond it.
    positions += [
        (20_000 + step + offset, step - offset)
        for offset in (0, 707, 1415)
        for step in range(0, 400, 5)
    ]
    positions += [(40_000, 0), (40_600, 800), (40_600, 800), (41_600.001, 800)]
    positions_by_name = {f"{rng.random()}": position for position in positions}
    expected = find_connected_components(
        positions_by_name, lambda a, b: math.dist(a, b) <= 1000
    )

    points_df = create_dataframe(
        spark,
        "name string, x double, y double",
        [(name, *position) for name, position in positions_by_name.items()],
    )
    result_df = cluster_points(points_df, "name", 1000, most_comparisons)
    assert_same_rows(result_df.select("name", "cluster"), expected.items())


def test_neighbour_fill_propagates_across_edges_but_not_gaps_or_corners(spark):
    reachable = [
        ("a", 0, 0, 10.0),
        ("b", 1, 0, None),
        ("c", 2, 0, 20.0),
        ("d", 3, 0, None),
        ("e", 4, 0, None),
    ]
    unreachable = [
        ("too far", 5, 0, None),
        ("corner", -1, 1, None),
        ("past a gap", 0, 2, None),
    ]
    cells_df = create_dataframe(
        spark,
        "name string, cell_x bigint, cell_y bigint, value double",
        reachable + unreachable,
    )
    filled_df = fill_from_neighbours(cells_df, "name", 2)
    expected = [
        ("a", 10.0, 0),
        ("b", 15.0, 1),
        ("c", 20.0, 0),
        ("d", 20.0, 1),
        ("e", 20.0, 2),
    ]
    assert_same_rows(filled_df.select("name", "value", "step"), expected)
