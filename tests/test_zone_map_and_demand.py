"""Zone maps, demand forecasts and the small zone and route reports, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from tripstar.functions.keys import route_key
from tripstar.operators import routes
from tripstar.plans.demand import forecast_zone_demand
from tripstar.plans.zone_map import boundary_points
from tripstar.sources.zones import read_zone_shapes, scan_zone_lookup
from tests.helpers import ZONE_SCHEMA


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_map_reads_published_forms_and_keeps_positions(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1,Élan,"The ""Old"" Dock, east",N/A\n')
    shapes = [{"objectid": "7", "location_id": "1", "the_geom": {"type": "MultiPolygon", "coordinates": [
                  [], [[[1.5, 2.5], [3, "NaN"]], None, [[5.0], []]]]}},
              {"objectid": "8", "location_id": "x", "the_geom": {"coordinates": [[[[0, 1]]]]}},
              {"objectid": "9", "location_id": "1"}]
    (tmp_path / "shapes.json").write_text(json.dumps(shapes))
    points = boundary_points(read_zone_shapes(spark, str(tmp_path / "shapes.json")),
                             scan_zone_lookup(spark, str(tmp_path / "zones.csv")))
    label = (1, 'The "Old" Dock, east', "Élan", None)
    assert _rows(points) == [(7, 2, 1, 1, 1.5, 2.5, *label), (7, 2, 1, 2, 3.0, None, *label),
                             (7, 2, 3, 1, 5.0, None, *label), (8, 1, 1, 1, 0.0, 1.0, None, None, None, None)]


def _fact(spark, trips):
    """Facts of (month, pickup zone, number of trips)."""
    rows = [(m, zone) for m, zone, n in trips for _ in range(n)]
    return spark.createDataFrame(rows, "source_month date, zone int") \
        .select("source_month", route_key("zone", "zone").alias("location_id"))


def test_forecasts_follow_earlier_months_only(spark):
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]
    # made-up demand: zone 1 alternates around 6, zone 2 has none, zone 9 is not in the lookup
    trips = [(m, 1, 4 + 4 * (i // 12 % 2 == i % 2)) for i, m in enumerate(months)] + [(m, 9, 3) for m in months]
    zones = spark.createDataFrame([(1, "A", "a", "s"), (2, "B", "b", "s")], ZONE_SCHEMA)
    whole = forecast_zone_demand(_fact(spark, trips), zones, "2023-01", "2023-12").collect()
    known = [r for r in whole if r["actual_trips"] is not None]
    assert len(whole) == 26 and len(known) == 24
    assert {r["source_month"] for r in whole if r["actual_trips"] is None} == {dt.date(2024, 1, 1)}
    assert all(r["actual_trips"] == r["forecast_trips"] == 0 for r in known if r["pickup_location_id"] == 2)
    error = lambda c: sum(abs(r[c] - r["actual_trips"]) for r in known)
    assert error("forecast_trips") < error("last_year_trips")
    until_june = forecast_zone_demand(_fact(spark, [t for t in trips if t[0] < dt.date(2023, 6, 1)]), zones,
                                      "2023-01", "2023-12").collect()
    forecast = lambda rows: {(r["source_month"], r["pickup_location_id"]): r["forecast_trips"]
                             for r in rows if r["source_month"] <= dt.date(2023, 6, 1)}
    assert forecast(until_june) == forecast(whole)


def test_route_quantiles_pool_both_directions(spark):
    fact = spark.createDataFrame([(a, b, float(d)) for d in range(1, 11) for a, b in [(1, 2) if d % 2 else (2, 1)]]
                                 + [(1, 2, None)], "a int, b int, trip_duration_minutes double") \
        .select(route_key("a", "b").alias("location_id"), "trip_duration_minutes")
    assert _rows(routes.approx_route_duration_quantiles(fact)) == [(1, 2, 10, 5.0, 9.0)]
