"""Estimates of new routes, and answers for requests that the plain estimate gives up on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import trips_alone
from tripstar import jobs
from tripstar.plans.new_routes import estimate_new_routes


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def estimated(spark, data_dir):
    return jobs.estimate_new_routes(spark, data_dir).cache()


def test_new_routes_are_estimated_better_than_by_the_mean(spark, data_dir, estimated):
    rows = estimated.collect()
    ids = {r[0] for r in jobs.scan_zone_lookup(spark, data_dir).select("LocationID").collect()}
    assert sorted((r["zone_a"], r["zone_b"]) for r in rows) == sorted((a, b) for a in ids for b in ids if a <= b)
    history = {(r["zone_a"], r["zone_b"]): tuple(r[2:]) for r in jobs.route_history_stats(spark, data_dir).collect()}
    assert all(tuple(r[2:5]) == history.get((r["zone_a"], r["zone_b"]), (0, None, None)) for r in rows)
    for average, estimate in (("avg_duration_minutes", "estimated_duration_minutes"), ("avg_price", "estimated_price")):
        known = [r for r in rows if r[average] is not None]
        off = plain = 0.0
        for fold in range(5):
            own = [r for r in known if (r["zone_a"] + r["zone_b"]) % 5 == fold]
            rest = [r for r in known if (r["zone_a"] + r["zone_b"]) % 5 != fold]
            mean = sum(r[average] * r["trips"] for r in rest) / sum(r["trips"] for r in rest)
            off += sum(abs(r[average] - r[estimate]) * r["trips"] for r in own)
            plain += sum(abs(r[average] - mean) * r["trips"] for r in own)
        assert off <= 0.8 * plain


def test_a_route_does_not_estimate_itself(spark, data_dir, estimated):
    s = jobs.star(spark, data_dir)
    on_route = F.col("location_id").isin("74-75", "75-74")
    dearer = s.fact.withColumn("total_amount", F.when(on_route, F.lit(9999)).otherwise(F.col("total_amount")).cast("decimal(18,4)"))
    changed = estimate_new_routes(dearer, s.zones, jobs.scan_zone_shapes(spark, data_dir))
    same_part = "zone_a = 74 AND zone_b = 75"
    assert changed.where(same_part).first()["estimated_price"] == estimated.where(same_part).first()["estimated_price"]
    nothing = estimate_new_routes(s.fact.limit(0), s.zones, jobs.scan_zone_shapes(spark, data_dir))
    assert nothing.where("estimated_price IS NULL OR trips > 0").isEmpty()


def test_every_request_gets_its_answer(spark, data_dir, estimated):
    """Every answer put together, request by request, from the results of the single jobs."""
    row_of = lambda df, key: {r[key]: r.asDict() for r in df.collect()}
    points = row_of(jobs.geocode_addresses(spark, data_dir), "address")
    respelt = row_of(jobs.match_misspelt_addresses(spark, data_dir), "address")
    place = lambda df: {(r["longitude"], r["latitude"]): r.asDict() for r in df.collect()}
    inside, near = place(jobs.assign_zones(spark, data_dir)), place(jobs.nearest_zones(spark, data_dir))
    ids = {r["zone"]: r["location_id"] for r in jobs.zone_ids_by_name(spark, data_dir).collect() if r["zone"] is not None}
    routes = {(r["zone_a"], r["zone_b"]): r for r in estimated.collect()}
    plain = row_of(jobs.estimate_trips(spark, data_dir), "request_id")

    def end(address):
        """Whether there is a point, the zone's id, and whether either was repaired."""
        found, repaired = points.get(address), False
        if found and found["longitude"] is None:
            found, repaired = respelt[address], True
        if not found or found["longitude"] is None:
            return False, None, False
        at = found["longitude"], found["latitude"]
        if inside[at]["objectid"] is not None:
            return True, ids.get(inside[at]["zone"]), repaired
        reached = near[at]["distance_km"] <= 5
        return True, ids.get(near[at]["zone"]) if reached else None, repaired or reached

    got = row_of(jobs.answer_all_requests(spark, data_dir), "request_id")
    asked = row_of(spark.read.parquet(f"{data_dir}/trip_requests.parquet"), "request_id")
    assert got.keys() == asked.keys() and len({r["basis"] for r in got.values()}) >= 3
    for key, request in asked.items():
        (p, a, fixed_a), (d, b, fixed_b) = end(request["pickup_address"]), end(request["dropoff_address"])
        route = routes.get((min(a, b), max(a, b))) if a is not None and b is not None else None
        basis = "no_address" if not (p and d) else "no_zone" if a is None or b is None else "history" if route["trips"] else "other_routes"
        figures = {"history": lambda: (route["avg_duration_minutes"], route["avg_price"]),
                   "other_routes": lambda: (route["estimated_duration_minutes"], route["estimated_price"])}.get(basis, lambda: (None, None))()
        assert tuple(got[key].values()) == (key, a, b, basis, fixed_a or fixed_b, *figures), request
        if plain[key]["status"] == "ok" and a is not None and b is not None:
            assert (a, b, "history", False) == (plain[key]["pickup_location_id"], plain[key]["dropoff_location_id"], basis, fixed_a or fixed_b)


def test_trip_files_are_read_once_for_averages_and_estimates(spark, tmp_path):
    folder = trips_alone(spark, str(tmp_path))
    for answers in (jobs.answer_all_requests(spark, folder), jobs.estimate_new_routes(spark, folder)):
        assert not any("green_trips" in file for file in answers.inputFiles())  # their routes, durations and prices are stored
