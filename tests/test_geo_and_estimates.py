"""Zone shapes, the spatial join, geocoder answers and request estimates."""

from __future__ import annotations

from tripstar.functions.dates import hours_since_midnight
from tripstar.functions.text import normalize_address
from tripstar.schemas import GEOCODE_RESPONSE_SCHEMA, ZONE_SHAPES_SCHEMA


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _shapes(spark, rows):
    """Shapes from (objectid, location_id, zone, polygons as lists of rings)."""
    def floats(polys):
        return [[[[float(v) for v in p] for p in ring] for ring in poly] for poly in polys]
    data = [(oid, lid, zone, "B", ("MultiPolygon", floats(polys))) for oid, lid, zone, polys in rows]
    return spark.createDataFrame(data, ZONE_SHAPES_SCHEMA)


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "response_id long, longitude double, latitude double")


def _responses(spark, rows):
    return spark.createDataFrame(rows, GEOCODE_RESPONSE_SCHEMA)


def _body(lon, lat, more=0):
    cands = [f'{{"latitude": {lat}, "longitude": {lon}}}'] + ['{"latitude": 0, "longitude": 0}'] * more
    return '{"meta": {"code": 200}, "addresses": [' + ", ".join(cands) + "]}"


def test_address_normalisation_and_clock_hours(spark):
    df = spark.createDataFrame([("Central Park, New York", "22:47:11.250400"), ("a  b,", "06:34"),
                                (None, "25:61"), ("x", ""), ("y", "7:05"), ("z", "06:34:5"), ("w", "10:30\n")],
                               "a string, t string")
    got = df.select(normalize_address("a").alias("q"), hours_since_midnight("t").alias("h")).collect()
    assert got[0]["q"] == "Central+Park+New+York" and abs(got[0]["h"] - 22.783333333) < 1e-6
    assert got[1]["q"] == "a++b" and abs(got[1]["h"] - (6 + 34 / 60)) < 1e-12
    assert [r["h"] for r in got[2:]] == [None] * 5
