"""Builders of small raw trip tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.schemas import GEOCODE_RESPONSE_SCHEMA, RAW_TRIP_SCHEMA, TRIP_REQUEST_SCHEMA, ZONE_SHAPES_SCHEMA

DEFAULTS = dict(
    VendorID=1, store_and_fwd_flag="N", RatecodeID=1.0, PULocationID=1, DOLocationID=2,
    passenger_count=1.0, trip_distance=1.0, fare_amount=10.0, extra=0.5, mta_tax=0.5,
    tip_amount=1.0, tolls_amount=0.0, ehail_fee=None, improvement_surcharge=0.3,
    total_amount=12.3, payment_type=1.0, trip_type=1.0, congestion_surcharge=None)


def trip(row_key: int, month: str, pickup: dt.datetime | None = None,
         dropoff: dt.datetime | None = None, **values) -> dict:
    """One raw record of the monthly file of `month` ('YYYY-MM')."""
    year, mon = int(month[:4]), int(month[5:7])
    if pickup is None and "no_pickup" not in values:
        pickup = dt.datetime(year, mon, 10, 8, 0, 0)
    if dropoff is None and "no_dropoff" not in values:
        dropoff = (pickup or dt.datetime(year, mon, 10, 8)) + dt.timedelta(minutes=15)
    values.pop("no_pickup", None)
    values.pop("no_dropoff", None)
    rec = dict(DEFAULTS, row_key=row_key, source_file=f"green_tripdata_{month}.parquet",
               lpep_pickup_datetime=pickup, lpep_dropoff_datetime=dropoff)
    rec.update(values)
    return rec


def raw_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    names = RAW_TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records],
                                 RAW_TRIP_SCHEMA)


def write_trips(spark: SparkSession, records: list[dict], path: str) -> str:
    raw_frame(spark, records).coalesce(1).write.mode("overwrite").parquet(path)
    return path


ZONE_SCHEMA = T.StructType([T.StructField("LocationID", T.IntegerType()),
                            T.StructField("Borough", T.StringType()),
                            T.StructField("Zone", T.StringType()),
                            T.StructField("service_zone", T.StringType())])


def trips_alone(spark: SparkSession, folder: str) -> str:
    """A data folder with a few trips and two zones; its other tables are empty."""
    write_trips(spark, [trip(i, "2020-03") for i in range(8)], f"{folder}/green_trips.parquet")
    tables = {"zone_lookup": ([(1, "B", "One", None), (2, "B", "Two", None)], ZONE_SCHEMA), "zone_shapes": ([], ZONE_SHAPES_SCHEMA),
              "geocode_responses": ([], GEOCODE_RESPONSE_SCHEMA), "trip_requests": ([], TRIP_REQUEST_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
