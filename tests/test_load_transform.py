"""The load transform: sampling, cleaning, keys and derived columns."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_frame, trip, write_trips
from tripstar.operators.cleaning import clean_trips, code_conformance, rejected_trips
from tripstar.operators.sampling import exact_downsample, sample_cuts, sample_digest
from tripstar.operators.star import build_datetime_dim, build_trip_fact
from tripstar.sources.trips import month_of_file, scan_trip_months


def _with_month(df):
    return df.withColumn("source_month", month_of_file("source_file"))


def _months_of(sizes):
    records, key = [], 0
    for i, n in enumerate(sizes):
        for _ in range(n):
            key += 1
            records.append(trip(key, f"2020-{i + 1:02d}"))
    return records


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_sample_keeps_ceil_half_per_month_under_any_partitioning(spark, partitions):
    raw = _with_month(raw_frame(spark, _months_of([0, 1, 5, 6]))).repartition(partitions)
    kept = exact_downsample(raw).groupBy("source_month").count().collect()
    assert sorted(r["count"] for r in kept) == [1, 3, 3]


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_sample_equals_ordering_every_month(spark, digits):
    records = _months_of([37, 1, 64, 200])
    # made-up copies: a record delivered three times keeps one identity
    records += [dict(records[5]), dict(records[5]), dict(records[70])]
    raw = _with_month(raw_frame(spark, records))
    months = {}
    for r in raw.select("source_month", "row_key", sample_digest("row_key").alias("d")).collect():
        months.setdefault(r["source_month"], []).append((r["d"], r["row_key"]))
    expected = sorted(k for keys in months.values() for _, k in sorted(keys)[len(keys) // 2:])
    sampled = exact_downsample(raw, bucket_digits=digits)
    assert sorted(r["row_key"] for r in sampled.collect()) == expected
    sizes = {r["source_month"].month: r["count"] for r in sampled.groupBy("source_month").count().collect()}
    assert sizes == {1: 20, 2: 1, 3: 33, 4: 100}


@pytest.mark.parametrize("copies", [2, 3, 5])
def test_a_cut_among_copies_keeps_the_right_number(spark, copies):
    records = _months_of([1]) * copies
    assert exact_downsample(_with_month(raw_frame(spark, records))).count() == (copies + 1) // 2


def test_cuts_compute_each_digest_once_a_scan(spark):
    cuts = sample_cuts(_with_month(raw_frame(spark, _months_of([5, 6]))), "source_month", "row_key", 42, 0.5)
    assert cuts._jdf.queryExecution().optimizedPlan().toString().count("md5(") == 2  # one scan finds buckets, one keys


def test_a_range_of_months_looks_file_names_up(spark, tmp_path):
    records = [trip(i, m) for i, m in enumerate(["2020-01", "2020-02", "2020-12", "2021-01"])]
    records.append(dict(trip(9, "2020-03"), source_file="green_tripdata_2020-1x.parquet"))  # made up: names no month
    path = write_trips(spark, records, str(tmp_path / "trips"))
    months = scan_trip_months(spark, path, "2020-02", "2021-01")
    assert sorted((r["row_key"], r["source_month"]) for r in months.collect()) == [
        (1, dt.date(2020, 2, 1)), (2, dt.date(2020, 12, 1)), (3, dt.date(2021, 1, 1))]
    assert "try_cast" not in months._jdf.queryExecution().optimizedPlan().toString()
    assert scan_trip_months(spark, path, "2021-01", "2020-02").count() == 0


def test_sampling_shuffles_no_records(spark, capsys):
    exact_downsample(_with_month(raw_frame(spark, _months_of([40])))).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_a_broken_file_outside_the_range_is_not_opened(spark, tmp_path):
    raw = raw_frame(spark, _months_of([6])).drop("row_key", "source_file").toPandas().drop(columns=["ehail_fee"])
    raw.to_parquet(tmp_path / "green_tripdata_2021-01.parquet", coerce_timestamps="us")
    (tmp_path / "green_tripdata_2021-02.parquet").write_text("made-up damage")
    assert scan_trip_months(spark, str(tmp_path), "2021-01", "2021-01").count() == 6


def test_sample_drops_the_smallest_digests(spark):
    raw = _with_month(raw_frame(spark, _months_of([6])))
    kept = {r["row_key"] for r in exact_downsample(raw).collect()}
    digests = sorted((r["d"], r["row_key"]) for r in
                     raw.select(sample_digest("row_key").alias("d"), "row_key").collect())
    assert kept == {k for _, k in digests[3:]}


AMOUNTS = ["total_amount", "fare_amount", "extra", "mta_tax", "improvement_surcharge",
           "tip_amount", "tolls_amount"]


def _clean(spark, records):
    return clean_trips(_with_month(raw_frame(spark, records)))


@pytest.mark.parametrize("column", AMOUNTS)
def test_a_negative_amount_drops_the_record(spark, column):
    assert _clean(spark, [trip(1, "2023-01", **{column: -0.01})]).count() == 0


def test_zero_null_and_nan_amounts_are_kept(spark):
    records = [trip(1, "2023-01", tip_amount=0.0), trip(2, "2023-01", tip_amount=None),
               trip(3, "2023-01", extra=float("nan")),
               trip(4, "2023-01", **{c: None for c in AMOUNTS}),
               trip(5, "2023-01", trip_distance=-3.0),
               trip(6, "2023-01", dropoff=dt.datetime(2023, 1, 10, 7, 0))]
    assert _clean(spark, records).count() == 6


def test_records_outside_the_file_month_are_dropped(spark):
    records = [trip(1, "2023-01", pickup=dt.datetime(2022, 12, 31, 23, 0)),
               trip(2, "2023-01", pickup=dt.datetime(2023, 2, 1, 0, 0)),
               trip(3, "2023-01", no_pickup=True),
               trip(4, "2023-01", pickup=dt.datetime(2023, 1, 31, 23, 50),
                    dropoff=dt.datetime(2023, 2, 1, 0, 10))]
    clean = _clean(spark, records)
    assert [r["row_key"] for r in clean.collect()] == [4]
    fact = build_trip_fact(clean).collect()[0]
    assert fact["datetime_id"] == "2023-01-31-2023-02-01"
    assert fact["pickup_time"] == "23:50:00.000000"
    reasons = rejected_trips(_with_month(raw_frame(spark, records))).collect()
    assert sorted(r["reason"] for r in reasons) == ["outside_file_month"] * 3


def test_negative_money_is_the_first_reason(spark):
    records = [trip(1, "2023-01", pickup=dt.datetime(2022, 5, 1), fare_amount=-1.0)]
    reasons = rejected_trips(_with_month(raw_frame(spark, records))).collect()
    assert [r["reason"] for r in reasons] == ["negative_amount"]


def test_codes_are_conformed(spark):
    values = [1.0, 6.0, 99.0, 0.0, 7.0, 1.5, None, float("nan")]
    records = [trip(i, "2023-01", payment_type=v) for i, v in enumerate(values)]
    got = {r["row_key"]: r["payment_type"] for r in _clean(spark, records).collect()}
    assert [got[i] for i in range(len(values))] == [1, 6, 99, 99, 99, 99, 99, 99]
    report = code_conformance(_with_month(raw_frame(spark, records)))
    rows = report.where(F.col("code_column") == "payment_type").collect()
    assert sum(r["trips"] for r in rows) == len(values)
    assert len(rows) == len(values)


def test_duration_is_by_wall_clock_across_a_clock_change(spark):
    records = [trip(1, "2023-03", pickup=dt.datetime(2023, 3, 12, 1, 50, 0),
                    dropoff=dt.datetime(2023, 3, 12, 3, 10, 30))]
    clean = _clean(spark, records)
    assert clean.collect()[0]["trip_duration_minutes"] == 80.5
    fact = build_trip_fact(clean).collect()[0]
    assert float(fact["trip_duration_minutes"]) == 80.5
    assert fact["dropoff_time"] == "03:10:30.000000"


def test_missing_dropoff_gives_nat_key_and_null_dimension_fields(spark):
    records = [trip(1, "2023-01", pickup=dt.datetime(2023, 1, 5, 9, 0), no_dropoff=True)]
    fact = build_trip_fact(_clean(spark, records))
    row = fact.collect()[0]
    assert row["datetime_id"] == "2023-01-05-NaT"
    assert row["trip_duration_minutes"] is None and row["dropoff_time"] is None
    dim = build_datetime_dim(fact).collect()[0]
    assert dim["pickup_date"] == dt.datetime(2023, 1, 5)
    assert dim["dropoff_date"] is None and dim["dropoff_year"] is None


def test_fact_rounding(spark):
    records = [trip(1, "2023-01", passenger_count=2.5, trip_distance=1.23456,
                    pickup=dt.datetime(2023, 1, 5, 9, 0, 0),
                    dropoff=dt.datetime(2023, 1, 5, 9, 0, 1, 30)),
               trip(2, "2023-01", passenger_count=3.5, fare_amount=float("nan"))]
    rows = {r["passenger_count"]: r for r in build_trip_fact(_clean(spark, records)).collect()}
    assert set(rows) == {2, 4}
    assert float(rows[2]["trip_distance"]) == 1.2346
    # 1,000,030 microseconds = 0.0166671666... minutes
    assert float(rows[2]["trip_duration_minutes"]) == 0.016667
    assert rows[4]["fare_amount"] is None
    assert not math.isnan(float(rows[4]["total_amount"]))


def test_audit_counts_records_of_a_file_that_names_no_month(spark, tmp_path):
    from tests.helpers import write_trips
    from tripstar.plans.star_build import StarFromFiles
    from tripstar.plans.warehouse import load_audit
    good = [trip(k, "2022-03") for k in range(1, 5)]
    # made-up file name that names no month
    bad = [dict(trip(k, "2022-03"), source_file="green_tripdata_misc.parquet") for k in range(5, 10)]
    path = write_trips(spark, good + bad, str(tmp_path / "trips"))
    rows = {r["source_month"]: r for r in load_audit(StarFromFiles(spark, path, None)).collect()}
    assert rows[None]["raw_rows"] == 5
    assert rows[None]["sampled_rows"] == 3 == rows[None]["dropped_outside_month"]
    assert rows[None]["fact_rows"] == 0
    march = rows[dt.date(2022, 3, 1)]
    assert (march["raw_rows"], march["sampled_rows"], march["fact_rows"]) == (4, 2, 2)
    assert sum(r["raw_rows"] for r in rows.values()) == 9


def test_monthly_files_with_drifting_types_are_read_and_cleaned(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tripstar.operators.cleaning import clean_trips as clean
    from tripstar.sources.trips import scan_trip_months

    def month(m, codes, extra_columns):
        pickup = dt.datetime(2020, m, 5, 8)
        cols = dict(lpep_pickup_datetime=[pickup, pickup],
                    lpep_dropoff_datetime=[pickup + dt.timedelta(minutes=30)] * 2,
                    store_and_fwd_flag=["N", "Y"], PULocationID=pa.array([7, 8], pa.int64()),
                    DOLocationID=[8, 7], trip_distance=[1.5, 2.0], fare_amount=[5.0, 6.0],
                    extra=[0.0, 0.0], mta_tax=[0.5, 0.5], tip_amount=[1.0, 0.0],
                    tolls_amount=[0.0, 0.0], improvement_surcharge=[0.3, 0.3],
                    total_amount=[7.0, 6.8], **codes, **extra_columns)
        pq.write_table(pa.table(cols), str(tmp_path / f"green_tripdata_2020-{m:02d}.parquet"))

    # January stores codes as integers and has no congestion column.
    month(1, dict(VendorID=pa.array([2, 1], pa.int64()), RatecodeID=pa.array([1, 5], pa.int64()),
                  passenger_count=pa.array([1, 3], pa.int64()),
                  payment_type=pa.array([1, 2], pa.int64()), trip_type=pa.array([1, 2], pa.int64())),
          {})
    # February stores them as doubles, one vendor code is fractional.
    month(2, dict(VendorID=[2.0, 1.5], RatecodeID=[1.0, 5.0], passenger_count=[1.0, 3.0],
                  payment_type=[1.0, 2.0], trip_type=[1.0, 2.0]),
          dict(congestion_surcharge=[2.5, 0.0]))
    raw = scan_trip_months(spark, str(tmp_path))
    rows = sorted((r["source_file"], r["row_key"], r["VendorID"], r["RatecodeID"],
                   r["passenger_count"], r["PULocationID"], r["congestion_surcharge"])
                  for r in raw.collect())
    assert rows == [
        ("green_tripdata_2020-01.parquet", 0, 2, 1.0, 1.0, 7, None),
        ("green_tripdata_2020-01.parquet", 1, 1, 5.0, 3.0, 8, None),
        ("green_tripdata_2020-02.parquet", 0, 2, 1.0, 1.0, 7, 2.5),
        ("green_tripdata_2020-02.parquet", 1, None, 5.0, 3.0, 8, 0.0),
    ]
    vendors = sorted((r["source_month"].month, r["row_key"], r["vendor_id"])
                     for r in clean(raw).collect())
    assert vendors == [(1, 0, 2), (1, 1, 1), (2, 0, 2), (2, 1, 99)]


def test_monthly_files_with_nanosecond_timestamps(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tripstar.sources.trips import scan_trip_months

    pickup = dt.datetime(2021, 3, 14, 1, 59, 30, 123456)
    cols = dict(VendorID=pa.array([2], pa.int32()),
                lpep_pickup_datetime=pa.array([pickup], pa.timestamp("ns")),
                lpep_dropoff_datetime=pa.array([pickup + dt.timedelta(minutes=20)], pa.timestamp("ns")),
                PULocationID=pa.array([7], pa.int32()), DOLocationID=pa.array([8], pa.int32()),
                total_amount=[9.5])
    pq.write_table(pa.table(cols), str(tmp_path / "green_tripdata_2021-03.parquet"))
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        rows = scan_trip_months(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
    assert [(r["lpep_pickup_datetime"], r["lpep_dropoff_datetime"], r["total_amount"]) for r in rows] \
        == [(pickup, pickup + dt.timedelta(minutes=20), 9.5)]


def test_repeated_records_match_across_signed_zero_nan_and_null(spark):
    from tripstar.operators.quality import repeated_raw_trips
    nan = float("nan")
    rows = [trip(1, "2022-03", tip_amount=0.0, ehail_fee=nan, store_and_fwd_flag=None),
            trip(2, "2022-03", tip_amount=-0.0, ehail_fee=nan, store_and_fwd_flag=None),
            trip(2, "2022-03", tip_amount=-0.0, ehail_fee=nan, store_and_fwd_flag=None),
            trip(3, "2022-03", tip_amount=0.5, ehail_fee=nan, store_and_fwd_flag=None),
            trip(4, "2022-03", tip_amount=0.0, ehail_fee=nan, store_and_fwd_flag="N"),
            trip(5, "2022-04"), trip(5, "2022-04"), trip(6, "2022-05")]
    got = sorted((r["first_row_key"], r["records"], r["row_keys"])
                 for r in repeated_raw_trips(raw_frame(spark, rows)).collect())
    # 1 and 2 differ only by the sign of a zero tip: one group of 3 records, 2 row keys.
    assert got == [(1, 3, 2), (5, 2, 1)]
