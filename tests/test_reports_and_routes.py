"""Reports, integrity checks and route history on hand-built tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import ZONE_SCHEMA
from tripstar import jobs
from tripstar.operators import quality, routes
from tripstar.operators.star import build_code_dims, build_location_dim
from tripstar.plans import reports
from tripstar.plans.warehouse import load_position
from tripstar.schemas import DATETIME_DIM_SCHEMA, TRIP_FACT_SCHEMA
from tripstar.sources.zones import scan_zone_lookup, scan_zone_shapes, zone_lookup_from


def _fact(spark, rows):
    """Fact rows from (datetime_id, location_id, payment_type, total, tip, minutes)."""
    names = TRIP_FACT_SCHEMA.fieldNames()
    out = []
    for dt_id, loc, pay, total, tip, minutes in rows:
        rec = dict.fromkeys(names)
        rec.update(datetime_id=dt_id, location_id=loc, vendor_id=1, payment_type=pay,
                   ratecode_id=1, trip_type=1, store_and_fwd_flag="N",
                   total_amount=None if total is None else Decimal(str(total)),
                   tip_amount=None if tip is None else Decimal(str(tip)),
                   trip_duration_minutes=None if minutes is None else Decimal(str(minutes)),
                   source_month=dt.date(int(dt_id[:4]), int(dt_id[5:7]), 1))
        out.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(out, TRIP_FACT_SCHEMA)


def _dates(spark, ids):
    rows = []
    for i in ids:
        d = dt.datetime(int(i[:4]), int(i[5:7]), int(i[8:10]))
        rows.append((i, d, d.year, d.month, d, d.year, d.month, d.date().replace(day=1)))
    return spark.createDataFrame(rows, DATETIME_DIM_SCHEMA)


def test_revenue_cube_by_month_example_in_order(spark):
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 10, 0, 1),
                         ("2022-02-05-2022-02-05", "1-2", 1, 20, 0, 1),
                         ("2023-01-05-2023-01-05", "1-2", 1, 5, 0, 1)])
    dims = _dates(spark, ["2022-01-05-2022-01-05", "2022-02-05-2022-02-05", "2023-01-05-2023-01-05"])
    got = [(r[0], r[1], float(r[2])) for r in reports.revenue_cube_by_month(fact, dims).collect()]
    assert got == [(2022, 1, 10), (2022, 2, 20), (2022, None, 30), (2023, 1, 5), (2023, None, 5),
                   (None, 1, 15), (None, 2, 20), (None, None, 35)]


def test_revenue_cube_of_empty_input_is_one_null_row(spark):
    got = reports.revenue_cube_by_month(_fact(spark, []), _dates(spark, [])).collect()
    assert [tuple(r) for r in got] == [(None, None, None)]


def test_zone_cube_with_null_labels_repeats_null_keys(spark):
    zones = zone_lookup_from(spark.createDataFrame(
        [(1, "NA", "N/A", "x"), (2, "East", "Dock", "y")], ZONE_SCHEMA))
    loc = build_location_dim(zones)
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 10, 0, 1),
                         ("2022-01-05-2022-01-05", "2-1", 1, 7, 0, 1)])
    got = [tuple(r) for r in reports.revenue_cube_by_zone(fact, loc).collect()]
    assert sum(1 for r in got if r[0] is None and r[1] is None) == 4
    assert ("East", "Dock", Decimal("7.0000")) in got


def test_tips_count_all_rows_and_average_non_null(spark):
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 1, 2, 1),
                         ("2022-01-05-2022-01-05", "1-2", 1, 1, 4, 1),
                         ("2022-01-05-2022-01-05", "1-2", 1, 1, None, 1),
                         ("2022-01-05-2022-01-05", "1-2", 2, 1, None, 1)])
    got = {r["payment_type"]: (r["num_trips"], r["avg_tip_amount"])
           for r in reports.tips_by_payment_type(fact).collect()}
    assert got == {1: (3, 3.0), 2: (1, None)}
    labelled = reports.tips_by_payment_label(fact, build_code_dims(spark)["payment_dim"]).collect()
    assert len(labelled) == 7 and labelled[0]["payment_type"] == 1
    assert [r["num_trips"] for r in labelled if r["payment_type"] == 99] == [0]


def test_location_dim_pairs_every_zone(spark):
    zones = spark.createDataFrame([(1, "A", "a", "s"), (2, "B", "b", "s"), (3, "C", "c", "s")],
                                  ZONE_SCHEMA)
    keys = sorted(r["location_id"] for r in build_location_dim(zones).collect())
    assert len(keys) == 9 and {"1-1", "1-2", "2-1"} <= set(keys)


def test_key_and_orphan_checks_report_planted_violations(spark):
    loc = spark.createDataFrame([("1-2",), ("1-2",), (None,)], "location_id string")
    keys = quality.key_violations({"location_dim": loc}).collect()
    assert sorted((r["key_value"] or "", r["occurrences"]) for r in keys) == [("", 1), ("1-2", 2)]
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-999", 1, 1, 1, 1)])
    dims = {"location_dim": spark.createDataFrame([("1-2",)], "location_id string"),
            "datetime_dim": _dates(spark, ["2022-01-05-2022-01-05"]), **build_code_dims(spark)}
    orphans = quality.orphan_keys(fact, dims).collect()
    assert [(r["key_column"], r["key_value"], r["fact_rows"]) for r in orphans] == \
        [("location_id", "1-999", 1)]



def test_orphan_check_counts_null_keys_and_every_key_column(spark):
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 1, 1, 1),
                         ("2022-01-05-2022-01-05", None, 1, 1, 1, 1),
                         ("2022-01-05-2022-01-05", None, 42, 1, 1, 1),
                         ("2022-01-06-2022-01-06", "1-2", 1, 1, 1, 1)])
    dims = {"location_dim": spark.createDataFrame([("1-2",)], "location_id string"),
            "datetime_dim": _dates(spark, ["2022-01-05-2022-01-05"]), **build_code_dims(spark)}
    got = sorted((r["key_column"], r["key_value"] or "", r["fact_rows"])
                 for r in quality.orphan_keys(fact, dims).collect())
    assert got == [("datetime_id", "2022-01-06-2022-01-06", 1), ("location_id", "", 2),
                   ("payment_type", "42", 1)]


def test_length_check_counts_characters(spark):
    ok, bad = "é" * 255, "é" * 256
    loc = spark.createDataFrame([(ok, None, "x", "y"), (bad, None, "x", "y")],
                                "pickup_zone string, pickup_borough string, "
                                "dropoff_zone string, dropoff_borough string")
    got = quality.length_violations({"location_dim": loc}).collect()
    assert [(r["column_name"], r["chars"], r["occurrences"]) for r in got] == [("pickup_zone", 256, 1)]


def test_route_averages_pool_both_directions(spark):
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 10, 0, 10),
                         ("2022-01-05-2022-01-05", "1-2", 1, 20, 0, 20),
                         ("2022-01-05-2022-01-05", "2-1", 1, 30, 0, 60),
                         ("2022-01-05-2022-01-05", "3-3", 1, 5, 0, 7)])
    stats = {(r["zone_a"], r["zone_b"]): r for r in routes.route_history_stats(fact).collect()}
    assert stats[(1, 2)]["avg_duration_minutes"] == 30.0 and stats[(1, 2)]["trips"] == 3
    assert stats[(3, 3)]["trips"] == 1
    one = routes.route_estimate(fact, 2, 1).collect()[0]
    assert (one["zone_a"], one["zone_b"], one["avg_price"]) == (1, 2, 20.0)
    none = routes.route_estimate(fact, 4, 9).collect()[0]
    assert (none["trips"], none["avg_duration_minutes"]) == (0, None)
    assert routes.trips_on_route(fact, 2, 1).count() == 3
    top = routes.top_routes_by_trips(fact, 1).collect()
    assert [(r["rank"], r["zone_a"], r["zone_b"], r["trips"]) for r in top] == [(1, 1, 2, 3)]


def test_load_position_takes_the_latest_pair(spark):
    one = _dates(spark, ["2023-12-05-2023-12-05"])
    assert load_position(one).first()["next_month"] == dt.date(2024, 1, 1)
    two = _dates(spark, ["2023-12-05-2023-12-05", "2024-01-05-2024-01-05"])
    assert load_position(two).first()["next_month"] == dt.date(2024, 2, 1)
    empty = _dates(spark, [])
    assert load_position(empty, "2015-01").first()["next_month"] == dt.date(2015, 1, 1)


def test_duration_anomalies_and_demand_share(spark):
    fact = _fact(spark, [("2022-01-05-2022-01-05", "1-2", 1, 10, 0, -1),
                         ("2022-01-05-2022-01-05", "1-3", 1, 10, 0, 0),
                         ("2022-01-05-2022-01-05", "2-3", 1, 10, 0, None)])
    row = reports.duration_anomalies(fact).collect()[0]
    assert (row["trips"], row["negative_duration"], row["zero_duration"],
            row["missing_duration"]) == (3, 1, 1, 1)
    shares = reports.pickup_zone_demand(fact).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12


def test_estimates_are_judged_by_earlier_months_only(spark):
    fact = _fact(spark, [("2020-01-05-2020-01-05", "1-2", 1, 5, 0, 10), ("2020-01-06-2020-01-06", "2-1", 1, 7, 0, 20),
                         ("2020-02-05-2020-02-05", "1-2", 1, 10, 0, 21), ("2020-02-05-2020-02-05", "3-3", 1, 10, 0, 5),
                         ("2020-03-05-2020-03-05", "1-2", 1, None, 0, None)])
    got = routes.estimate_accuracy_by_month(fact).orderBy("source_month").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 0, None, None), (2, 1, 6.0, 4.0), (1, 1, None, None)]


def test_trips_end_on_the_day_and_hour_of_their_drop_off(spark):
    fact = _fact(spark, [("2020-01-31-2020-02-01", "1-2", 1, 5, 0, 30), ("2020-01-31-NaT", "2-2", 1, 5, 0, None)])
    fact = fact.withColumn("pickup_time", F.lit("23:50:00")) \
        .withColumn("dropoff_time", F.when(F.col("trip_duration_minutes").isNotNull(), "00:20:00"))
    zones = spark.createDataFrame([(1, "North", "Quay", "Z")], ZONE_SCHEMA)
    got = {tuple(r) for r in reports.zone_fleet_balance(fact, zones).collect()}
    assert got == {(1, 5, 23, "Quay", "North", 1, 0, -1), (2, 5, 23, None, None, 1, 0, -1),
                   (2, 6, 0, None, None, 0, 1, 1)}


def test_zone_files_as_published(spark, tmp_path):
    """A JSON array whose ids are text or numbers, and a CSV lookup with missing-value tokens."""
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    geometry = {"type": "MultiPolygon", "coordinates": [[ring]]}
    shapes = [{"objectid": "7", "location_id": "3", "zone": "Quay", "borough": "North", "the_geom": geometry, "shape_area": "1"},
              {"objectid": 8, "location_id": 4, "the_geom": geometry}]
    (tmp_path / "shapes.json").write_text(json.dumps(shapes, indent=1))
    got = scan_zone_shapes(spark, str(tmp_path / "shapes.json")).orderBy("objectid").collect()
    assert [tuple(r)[:4] for r in got] == [(7, 3, "Quay", "North"), (8, 4, None, None)]
    assert all([[p.x, p.y] for p in r.ring] == ring for r in got)
    (tmp_path / "lookup.csv").write_text('"LocationID","Borough","Zone","service_zone"\n1,"North","Quay, East","N/A"\n2,NULL,"",Z\n')
    assert [tuple(r) for r in scan_zone_lookup(spark, str(tmp_path / "lookup.csv")).orderBy("LocationID").collect()] == [
        (1, "North", "Quay, East", None), (2, None, None, "Z")]


def test_the_wide_view_joins_dimensions_without_shuffling_facts(spark, sf0001):
    plan = jobs.denormalized_trip_view(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 6 and "SortMergeJoin" not in plan
