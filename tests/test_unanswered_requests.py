"""Misspelt addresses, points outside all zones and answers known at request time, against plain comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from tripstar import jobs
from tripstar.operators.address_matching import match_misspelt
from tripstar.operators.as_of import latest_known
from tripstar.operators.nearest import nearest_zones
from tripstar.schemas import ZONE_SHAPES_SCHEMA


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(address, query, known, most):
    digits = lambda text: [c for c in text if c in "0123456789"]
    near = [(edits(query.lower(), q.lower()), q, x, y) for q, x, y in known
            if digits(q) == digits(query) and abs(len(q) - len(query)) <= most]
    distance, *match = min([n for n in near if n[0] <= most], default=(None, None, None, None))
    return address, match[0], distance, *match[1:]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_misspelt_addresses_equal_a_comparison_with_all(spark, most):
    rng = random.Random(most)
    word = lambda: "".join(rng.choice("abA1é🙂+") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 12, 20])))
    known = list({(q, float(i), 0.5) for i, q in enumerate({word() for _ in range(400)})})

    def misspell(text):
        for _ in range(rng.randint(0, most + 1)):
            i = rng.randint(0, len(text))
            text = text[:i] + rng.choice(["", "b", "é"]) + text[i + rng.randint(0, 1):]
        return text

    asked = sorted({misspell(q) for q, _, _ in known} | {word() for _ in range(100)} | {"a" * 5000})
    rows = [(f"address {i}", q) for i, q in enumerate(asked)]
    got = match_misspelt(spark.createDataFrame(rows, "address string, query string"),
                         spark.createDataFrame(known, "query string, longitude double, latitude double"), most)
    assert sorted(map(tuple, got.collect())) == sorted(closest(a, q, known, most) for a, q in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_addresses(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    points = jobs.geocode_addresses(spark, data_dir).collect()
    known = [tuple(r) for r in jobs.refresh_geocode_cache(spark, data_dir).where("longitude IS NOT NULL AND latitude IS NOT NULL")
             .select("query", "longitude", "latitude").collect()]
    want = [closest(r["address"], r["query"], known, 2) for r in points if r["longitude"] is None or r["latitude"] is None]
    got = jobs.match_misspelt_addresses(spark, data_dir)
    assert got.columns == ["address", "matched_query", "distance", "longitude", "latitude"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(r[1] for r in want)


def test_an_address_matches_whatever_its_case(spark):
    known = spark.createDataFrame([("100+Wren+St+Ostry", 1.0, 2.0)], "query string, longitude double, latitude double")
    asked = spark.createDataFrame([(a, a.replace(" ", "+").replace(",", "")) for a in
                                   ("100 wern St, Ostry", "100 WERN ST, OSTRY", "101 Wren St, Ostry")], "address string, query string")
    got = {r["address"]: r["distance"] for r in match_misspelt(asked, known).collect()}
    assert got == {"100 wern St, Ostry": 2, "100 WERN ST, OSTRY": 2, "101 Wren St, Ostry": None}


# ---- nearest zones ----

def km_to_ring(px, py, ring):
    """Distance to a ring, 0 inside it."""
    k, best, inside = math.cos(math.radians(py)), math.inf, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        ax, ay, dx, dy = (x1 - px) * k, y1 - py, (x2 - x1) * k, y2 - y1
        if dx or dy:
            t = max(0, min(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
            best = min(best, math.hypot(ax + t * dx, ay + t * dy))
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return 0.0 if inside else 111.2 * best


def closest_shape(px, py, shapes):
    near = [(min(km_to_ring(px, py, [tuple(v) for v in p[0]]) for p in polygons), oid, lid, zone)
            for oid, lid, zone, polygons in shapes if polygons]
    least = min(near)[0]
    km, oid, lid, zone = min([n for n in near if n[0] <= least + 1e-6], key=lambda n: n[1])
    return oid, int(lid) if lid and lid.isdigit() else None, zone, 0.0 if km < 1e-6 else km


def same_places(got, want):
    assert len(got) == len(want)
    for row in got:
        oid, lid, zone, km = want[row["response_id"]]
        assert (row["objectid"], row["location_id"], row["zone"]) == (oid, lid, zone) and row["distance_km"] == pytest.approx(km, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_points_outside_all_zones(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    shapes = [(r["objectid"], r["location_id"], r["zone"], r["the_geom"]["coordinates"])
              for r in spark.read.parquet(f"{data_dir}/zone_shapes.parquet").collect() if r["the_geom"]]
    got = jobs.nearest_zones(spark, data_dir)
    assert got.columns == ["response_id", "longitude", "latitude", "objectid", "location_id", "zone", "distance_km"]
    rows = got.collect()
    assert rows and len(rows) == jobs.assign_zones(spark, data_dir).where("objectid IS NULL").count()
    same_places(rows, {r["response_id"]: closest_shape(r["longitude"], r["latitude"], shapes) for r in rows})


def test_near_far_and_islands(spark):
    rng = random.Random(4)
    square = lambda x, y, s: [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]
    shapes = [(i, str(i) if i % 5 else "none", f"zone {i}", [[square(rng.uniform(-5, 5), rng.uniform(40, 60), 10 ** rng.uniform(-3, 0))]])
              for i in range(60)]
    shapes[7] = (7, "7", None, shapes[7][3] + [[square(20.0, 50.0, 0.5)]])  # with an island
    shapes += [(60, "60", "empty", []), (61, "61", "twin", shapes[7][3])]
    table = spark.createDataFrame([(o, n, z, "B", ("MultiPolygon", p)) for o, n, z, p in shapes], ZONE_SHAPES_SCHEMA)
    places = [(20.2, 50.2), (20.5, 50.5), (179.0, -89.9), (0.0, 90.0), (1e5, 3.0), (-180.0, 0.0)]
    places += [(rng.uniform(-8, 8), rng.uniform(35, 65)) for _ in range(300)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(places + places)], "response_id long, longitude double, latitude double")
    want = [closest_shape(*p, shapes) for p in places]
    same_places(nearest_zones(spark, points, table).collect(), want + want)
    nothing = nearest_zones(spark, points, table.where("zone = 'empty'")).collect()
    assert len(nothing) == 2 * len(places) and all(r["objectid"] is None and r["distance_km"] is None for r in nothing)


# ---- answers known at request time ----

def test_latest_known_fact_of_each_event(spark):
    rng, start = random.Random(2), dt.datetime(2024, 3, 9, 22)
    moment = lambda: start + dt.timedelta(minutes=rng.randint(0, 600))
    facts = [(rng.choice("aaab") if i else None, moment(), i, i) for i in range(60)]
    events = [(i, rng.choice(["a", "a", "b", "c", None]), moment()) for i in range(200)] + [(200, "a", None)]
    found = latest_known(spark.createDataFrame(events, "id long, k string, at timestamp_ntz"),
                         spark.createDataFrame(facts, "k string, since timestamp_ntz, number long, value long"), "k", "at", "since", "number")
    want = {i: max([(f[1], f[2]) for f in facts if f[0] == k is not None and at and f[1] <= at], default=(None, None))[1] for i, k, at in events}
    rows = found.collect()
    assert len(rows) == len(events) and {r["id"]: r["fact"] and r["fact"]["value"] for r in rows} == want
