"""Simplified zone boundaries, held against the rules that a result has to keep."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from tripstar import jobs
from tripstar.operators.simplify import TOLERANCE, simplify_boundaries
from tripstar.sources import read_zone_shapes

SHAPE = "objectid long, the_geom struct<type: string, coordinates: array<array<array<array<double>>>>>"


def distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    along = ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy) if (dx, dy) != (0, 0) else 0
    along = min(1, max(0, along))
    return math.hypot(p[0] - a[0] - along * dx, p[1] - a[1] - along * dy)


def rings_of(shapes):
    return {(row.objectid, i, j): [tuple(p) for p in ring] for row in shapes.collect()
            for i, polygon in enumerate(row.the_geom.coordinates, 1) for j, ring in enumerate(polygon, 1)}


def check(rings, result):
    """All rules hold, and none of the places left could be dropped alone."""
    kept = defaultdict(set)
    for row in result.collect():
        assert rings[row.objectid, row.polygon, row.ring][row.vertex - 1] == (row.longitude, row.latitude)
        kept[row.objectid, row.polygon, row.ring].add(row.vertex - 1)
    sides, rings_with, fixed = defaultdict(set), defaultdict(set), set()
    for key, ring in rings.items():
        fixed |= {ring[0], ring[-1]} | {p for p in ring[1:-1] if ring.count(p) > 1}
        for before, place, after in zip(ring, ring[1:], ring[2:]):
            sides[place].add(frozenset((before, after)))
        for place in ring:
            rings_with[place].add(key)
    dropped = {p for key, ring in rings.items() for i, p in enumerate(ring) if i not in kept[key]}
    assert not any(ring[i] in dropped for key, ring in rings.items() for i in kept[key])

    def allowed(place, gone):
        if place in fixed or len(sides[place]) > 1:
            return False
        for key in rings_with[place]:
            ring = rings[key]
            if sum(p not in gone for p in ring) < min(4, len(ring)):
                return False
            at = ring.index(place)
            low = next(i for i in range(at - 1, -1, -1) if ring[i] not in gone)
            high = next(i for i in range(at + 1, len(ring)) if ring[i] not in gone)
            if any(distance(p, ring[low], ring[high]) > TOLERANCE for p in ring[low + 1:high]):
                return False
        return True

    assert all(allowed(p, dropped) for p in dropped)
    assert not any(allowed(p, dropped | {p}) for p in rings_with if p not in dropped)
    return dropped


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_given_map_keeps_all_rules(spark, data_root, folder):
    shapes = read_zone_shapes(spark, os.path.join(data_root, folder, "zone_shapes.parquet"))
    result = jobs.simplify_zone_map(spark, os.path.join(data_root, folder))
    assert result.columns == ["objectid", "polygon", "ring", "vertex", "longitude", "latitude"]
    check(rings_of(shapes), result)


def frame(spark, rings):
    return spark.createDataFrame([(i, ("MultiPolygon", [[[list(p) for p in ring]]])) for i, ring in enumerate(rings)], SHAPE)


def test_neighbours_lose_the_same_places_of_a_common_border(spark):
    border = [(1.0, k / 100) for k in range(101)]
    west = [(0.0, 0.0), *border, (0.0, 1.0), (0.0, 0.0)]
    east = [(2.0, 1.0), *border[::-1], (2.0, 0.0), (2.0, 1.0)]
    shapes = frame(spark, [west, east])
    assert check(rings_of(shapes), simplify_boundaries(spark, shapes)) == set(border[1:-1])


def test_tiny_rings_keep_four_vertices_also_where_they_share_pieces(spark):
    a, b = (0.0, 0.0), (0.0004, 0.0)
    ways = [[(0.0001, y), (0.0002, y), (0.0003, y)] for y in (-0.0002, 0.0001, 0.0003)]
    lens = lambda i, j: [a, *ways[i], b, *ways[j][::-1], a]
    from_b = [b, *ways[0][::-1], a, *ways[1], b]
    circle = [(5 + 0.0001 * math.cos(k), 0.0001 * math.sin(k)) for k in range(6)]
    shapes = frame(spark, [lens(1, 2), from_b, lens(0, 2), [*circle, circle[0]]])
    assert check(rings_of(shapes), simplify_boundaries(spark, shapes))


def test_repeated_shapes_missing_coordinates_and_short_rings(spark):
    square = [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    gap = [(3.0, 0.0), (3.5, 0.0), (None, 0.0), (4.0, 0.0), (4.0, 1.0), (3.0, 0.0)]
    shapes = frame(spark, [square, gap, [(9.0, 9.0), (9.1, 9.0), (9.0, 9.0)], []])
    found = sorted((r.objectid, r.vertex) for r in simplify_boundaries(spark, shapes.union(shapes.limit(1))).collect())
    assert found == sorted(2 * [(0, v) for v in (1, 3, 4, 5, 6)] + [(1, v) for v in range(1, 7)] + [(2, v) for v in (1, 2, 3)])
    assert simplify_boundaries(spark, shapes.where("false")).count() == 0
