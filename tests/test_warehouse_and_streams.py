"""Warehouse loads and file streams on small generated months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import ZONE_SCHEMA, trip, write_trips
from tripstar import jobs
from tripstar.operators.star import build_location_dim
from tripstar.plans.reports import month_contents, monthly_trip_kpis
from tripstar.plans.route_history import RouteHistory
from tripstar.plans.star_build import StarFromFiles
from tripstar.plans.warehouse import LoadRejected, Warehouse
from tripstar.operators import routes
from tripstar.session import fresh_folder
from tripstar.sources.zones import zone_lookup_from

MONTHS = ["2021-11", "2021-12", "2022-01", "2022-02"]


def _records(months=MONTHS, zones=(1, 2, 3)):
    out, key = [], 0
    for m in months:
        for i in range(9):
            key += 1
            day = dt.datetime(int(m[:4]), int(m[5:7]), 1 + i, 7, i)
            out.append(trip(key, m, pickup=day, PULocationID=zones[i % len(zones)],
                            DOLocationID=zones[(i + 1) % len(zones)],
                            total_amount=10.0 + i, fare_amount=-1.0 if i == 4 else 9.0))
    # made-up late record filed under the last month
    out.append(trip(key + 1, months[-1], pickup=dt.datetime(2020, 5, 5)))
    return out


@pytest.fixture()
def setup(spark, tmp_path):
    trips = write_trips(spark, _records(), str(tmp_path / "trips"))
    zones = spark.createDataFrame([(1, "A", "a", "s"), (2, "B", "b", "s"), (3, "C", "c", "s")],
                                  ZONE_SCHEMA)
    zones_path = str(tmp_path / "zones")
    zones.write.parquet(zones_path)
    return trips, zones_path


def _warehouse(spark, trips, zones_path):
    wh = Warehouse(spark, fresh_folder(spark, "wh"), trips, zones_path)
    wh.create_star_schema()
    wh.write_static_dimensions(build_location_dim(zone_lookup_from(spark.read.parquet(zones_path))))
    return wh


def _table(wh, name):
    return sorted(tuple(r) for r in wh.read(name).collect())


def test_backfill_is_idempotent_and_matches_the_transform(spark, setup):
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    first = sorted(tuple(r) for r in wh.backfill("2021-11", "2022-02").collect())
    facts = _table(wh, "trip_fact")
    wh.backfill("2021-12", "2022-01")
    assert _table(wh, "trip_fact") == facts
    expected = StarFromFiles(spark, trips).fact
    assert facts == sorted(tuple(r) for r in expected.select(*wh.read("trip_fact").columns).collect())
    assert [r[0] for r in first] == [dt.date(2021, 11, 1), dt.date(2021, 12, 1),
                                     dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    assert all(r[2] == (r[1] + 1) // 2 for r in first)


def test_resume_after_a_stop_between_writes_equals_one_run(spark, setup):
    trips, zones = setup
    whole = _warehouse(spark, trips, zones)
    whole.backfill("2021-11", "2022-02")
    wh = _warehouse(spark, trips, zones)
    wh.load_months("2021-11", "2021-12")
    wh.load_months("2022-01", "2022-02", stop_after_fact=True)
    assert wh.committed_months() == {dt.date(2021, 11, 1), dt.date(2021, 12, 1)}
    wh.resume("2021-11", "2022-02")
    for table in ["trip_fact", "datetime_dim"]:
        assert _table(wh, table) == _table(whole, table)


def test_increments_and_catch_up_equal_a_backfill(spark, setup):
    trips, zones = setup
    whole = _warehouse(spark, trips, zones)
    whole.backfill("2021-11", "2022-02")
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2021-11")
    inc = wh.load_increment(start="2021-11").collect()
    assert [r["source_month"] for r in inc] == [dt.date(2021, 12, 1)]
    rounds = wh.catch_up().collect()
    assert sorted(r["source_month"] for r in rounds) == [dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    assert _table(wh, "trip_fact") == _table(whole, "trip_fact")
    assert wh.next_load_month().first()["next_month"] == dt.date(2022, 3, 1)


def test_catching_up_lays_the_records_out_by_month_and_reads_one_month_a_round(spark, setup, monkeypatch):
    wh = Warehouse(spark, fresh_folder(spark, "wh"), *setup)
    wh.create_star_schema()
    wh._mark([dt.date(2021, 11, 1)], True)
    rounds = []

    def watched(start, end, **options):
        folders = {f.rsplit("/", 2)[-2] for f in spark.read.parquet(options.get("trips_path", wh.trips_path)).inputFiles()}
        rounds.append((start, end, sorted(folders)))

    monkeypatch.setattr(wh, "load_months", watched)
    wh.catch_up()
    months = [dt.date(2021, 12, 1), dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    folders = [f"source_file=green_tripdata_{m:%Y-%m}.parquet" for m in months]
    assert rounds == [(m, m, folders) for m in months]


def test_reload_of_an_emptied_month_leaves_empty_partitions(spark, setup, tmp_path):
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    before = wh.read("trip_fact").where(F.col("source_month") == dt.date(2021, 12, 1)).count()
    assert wh.reload_month("2021-12").count() == before
    shrunk = write_trips(spark, _records(["2021-11", "2022-01", "2022-02"]), str(tmp_path / "t2"))
    wh.trips_path = shrunk
    assert wh.reload_month("2021-12").count() == 0
    assert dt.date(2021, 12, 1) in wh.committed_months()
    assert wh.read("datetime_dim").where(F.col("source_month") == dt.date(2021, 12, 1)).count() == 0


def test_a_failed_gate_writes_nothing(spark, setup, tmp_path):
    trips, zones = setup
    bad = write_trips(spark, _records(zones=(1, 2, 999)), str(tmp_path / "bad"))
    wh = _warehouse(spark, bad, zones)
    with pytest.raises(LoadRejected, match="orphan"):
        wh.backfill("2021-11", "2022-02")
    assert wh.read("trip_fact").count() == 0 and wh.committed_months() == set()


def test_route_history_merges_replace_a_month(spark, setup):
    trips, _ = setup
    fact = StarFromFiles(spark, trips).fact
    history = RouteHistory(spark, fresh_folder(spark, "rh"))
    months = [dt.date(2022, 2, 1), dt.date(2021, 11, 1), dt.date(2021, 12, 1), dt.date(2022, 1, 1)]
    for batch in [months[:2], months[2:], months[:1]]:
        history.merge(fact, batch)
    got = sorted((r["zone_a"], r["zone_b"], r["trips"], r["avg_price"])
                 for r in history.current().collect())
    want = sorted((r["zone_a"], r["zone_b"], r["trips"], r["avg_price"])
                  for r in routes.route_history_stats(fact).collect())
    assert got == want


def _land(spark, trips, path, months):
    raw = spark.read.parquet(trips).where(F.substring("source_file", 16, 7).isin(*months))
    raw.write.mode("append").partitionBy("source_file").parquet(path)


def test_a_stopped_reload_is_loaded_whole_by_resume(spark, setup, tmp_path):
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    corrected = [dict(r, lpep_dropoff_datetime=r["lpep_dropoff_datetime"] + dt.timedelta(days=1)) for r in _records()]
    wh.trips_path = write_trips(spark, corrected, str(tmp_path / "corrected"))
    wh.load_months("2022-01", "2022-01", stop_after_fact=True)
    assert dt.date(2022, 1, 1) not in wh.committed_months()
    wh.resume("2021-11", "2022-02")
    january = F.col("source_month") == dt.date(2022, 1, 1)
    expected = StarFromFiles(spark, wh.trips_path).datetime_dim.where(january)
    got = wh.read("datetime_dim").where(january)
    assert {r["datetime_id"] for r in got.collect()} == {r["datetime_id"] for r in expected.collect()}


def test_a_corrected_delivery_replaces_reopened_months_however_often_it_stops(spark, setup, tmp_path):
    trips, zones = setup
    wh, clean = _warehouse(spark, trips, zones), _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    # made-up correction: all drop-offs a day later, and no trips in December any more
    corrected = [dict(r, lpep_dropoff_datetime=r["lpep_dropoff_datetime"] + dt.timedelta(days=1))
                 for r in _records([m for m in MONTHS if m != "2021-12"])]
    clean.backfill("2021-11", "2021-11")
    wh.trips_path = clean.trips_path = write_trips(spark, corrected, str(tmp_path / "corrected"))
    wh.reopen("2021-12", "2022-02")
    wh.load_months("2022-01", "2022-01", stop_after_fact=True)
    wh.resume("2021-11", "2022-02")
    clean.load_months("2022-01", "2022-02")
    for table in ["trip_fact", "datetime_dim"]:
        assert _table(wh, table) == _table(clean, table)
    months = spark.createDataFrame([(dt.date(2021, 12, 1),), (dt.date(2022, 1, 1),)], "source_month date")
    held = {r["source_month"].month: r for r in month_contents(months, wh.read("trip_fact"), wh.read("datetime_dim")).collect()}
    assert tuple(held[12])[1:] == (0, 0, None, None, None)
    assert held[1]["fact_rows"] == len([r for r in _table(clean, "trip_fact") if r[-1] == dt.date(2022, 1, 1)])


def test_a_reload_replaces_the_months_quarantine(spark, setup, tmp_path):
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    first = wh.write_quarantine()
    assert first.count() == StarFromFiles(spark, trips).rejected.count() > 0
    clean = [dict(r, fare_amount=9.0) for r in _records()]
    wh.trips_path = write_trips(spark, clean, str(tmp_path / "clean"))
    wh.reload_month("2021-12")
    left = wh.write_quarantine("2021-12", "2021-12")
    assert left.where(F.col("source_month") == dt.date(2021, 12, 1)).count() == 0


CUBE_BY_MONTH_SQL = """
SELECT d.pickup_year AS trip_year, d.pickup_month AS trip_month,
       SUM(f.total_amount) AS total_transaction_amount
FROM TRIP_FACT f JOIN datetime_dim d ON f.datetime_id = d.datetime_id
GROUP BY CUBE (d.pickup_year, d.pickup_month)
ORDER BY trip_year NULLS LAST, trip_month NULLS LAST
"""

TIPS_SQL = """
SELECT payment_type, COUNT(*) AS num_trips, AVG(tip_amount) AS avg_tip_amount
FROM trip_fact GROUP BY payment_type ORDER BY num_trips DESC, payment_type
"""

ROUTE_SQL = """
SELECT COUNT(*) AS trips, AVG(trip_duration_minutes) AS avg_duration_minutes,
       AVG(total_amount) AS avg_price
FROM trip_fact f JOIN location_dim l ON f.location_id = l.location_id
WHERE (l.pickup_zone = :a AND l.dropoff_zone = :b) OR (l.pickup_zone = :b AND l.dropoff_zone = :a)
"""


def test_sql_over_the_warehouse_matches_the_reports(spark, setup):
    from tripstar.plans import reports
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    cube_sql = [tuple(r) for r in wh.query(CUBE_BY_MONTH_SQL).collect()]
    cube_df = [tuple(r) for r in reports.revenue_cube_by_month(
        wh.read("trip_fact"), wh.read("datetime_dim")).collect()]
    assert [r[:2] for r in cube_sql] == [r[:2] for r in cube_df]
    assert all(abs(float(a[2]) - float(b[2])) < 1e-6 for a, b in zip(cube_sql, cube_df))

    tips_sql = wh.query(TIPS_SQL).collect()
    tips_df = reports.tips_by_payment_type(wh.read("trip_fact")).collect()
    assert [(r[0], r[1]) for r in tips_sql] == [(r[0], r[1]) for r in tips_df]

    by_name = wh.query(ROUTE_SQL, {"a": "a", "b": "b"}).first()
    by_key = routes.route_estimate(wh.read("trip_fact"), 1, 2).first()
    assert by_name["trips"] == by_key["trips"] > 0
    assert float(by_name["avg_price"]) == pytest.approx(by_key["avg_price"])
    # A value holding SQL text stays a value: it matches no zone.
    assert wh.query(ROUTE_SQL, {"a": "a' OR '1'='1", "b": "b"}).first()["trips"] == 0


def test_relational_copy_writes_dimensions_first_with_text_limits(spark, setup, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    calls, options = [], []
    real_option = DataFrameWriter.option

    def record_option(self, key, value):
        options.append((key, value))
        return real_option(self, key, value)

    def record_jdbc(self, url, table, mode=None, properties=None):
        calls.append((url, table, list(self._df.columns)))

    # Stands in for a database: records what would be written, in order.
    monkeypatch.setattr(DataFrameWriter, "option", record_option)
    monkeypatch.setattr(DataFrameWriter, "jdbc", record_jdbc)
    order = wh.export_jdbc("jdbc:postgresql://db/warehouse", {"user": "u"}, connections=4)
    assert [t for _, t, _ in calls] == order
    columns = {t: cols for _, t, cols in calls}
    assert len(columns["trip_fact"]) == 19 and len(columns["datetime_dim"]) == 7
    assert not any("source_month" in cols for cols in columns.values())
    assert order[-1] == "trip_fact" and set(order) == set(wh.register_views())
    assert ("createTableColumnTypes", "pickup_zone VARCHAR(255), pickup_borough VARCHAR(255), "
            "dropoff_zone VARCHAR(255), dropoff_borough VARCHAR(255)") in options
    assert ("createTableColumnTypes", "store_and_fwd_flag VARCHAR(255)") in options
    assert options.count(("numPartitions", 4)) == 7


def test_a_month_filter_in_warehouse_sql_prunes_partitions(spark, setup, capsys):
    trips, zones = setup
    wh = _warehouse(spark, trips, zones)
    wh.backfill("2021-11", "2022-02")
    df = wh.query("SELECT COUNT(*) AS n FROM trip_fact WHERE source_month = :m",
                  {"m": dt.date(2022, 1, 1)})
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(source_month" in plan and "2022-01-01" in plan
    assert df.first()["n"] == wh.read("trip_fact").where(F.col("source_month") == dt.date(2022, 1, 1)).count()


def test_first_load_of_a_data_folder(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_initial_load(spark, sf0001).collect()}
    s = jobs.star(spark, sf0001)
    assert counts == {"trip_fact": s.fact.count(), "datetime_dim": s.datetime_dim.count(), "location_dim": 265 ** 2,
                      "vendor_dim": 3, "ratecode_dim": 7, "payment_dim": 7, "trip_dim": 3}
