"""Declared schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
DURATION = T.DecimalType(18, 6)
MONEY_SUM = T.DecimalType(28, 4)
DURATION_SUM = T.DecimalType(28, 6)

# Raw trip records as delivered in the monthly files.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(
        T.ArrayType(T.DoubleType()))))),
])

ZONE_SHAPES_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("the_geom", GEOMETRY_TYPE),
])

GEOCODE_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TRIP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("pickup_address", T.StringType()),
    T.StructField("dropoff_address", T.StringType()),
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pickup_time", T.StringType()),
])

# Warehouse tables, columns in declaration order.
TRIP_FACT_SCHEMA = T.StructType([
    T.StructField("datetime_id", T.StringType()),
    T.StructField("location_id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("extra", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("improvement_surcharge", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("fare_amount", MONEY),
    T.StructField("trip_duration_minutes", DURATION),
    T.StructField("trip_distance", MONEY),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_time", T.StringType()),
    T.StructField("dropoff_time", T.StringType()),
    T.StructField("source_month", T.DateType()),
])
TRIP_FACT_COLUMNS = [f.name for f in TRIP_FACT_SCHEMA.fields]

DATETIME_DIM_SCHEMA = T.StructType([
    T.StructField("datetime_id", T.StringType()),
    T.StructField("pickup_date", T.TimestampNTZType()),
    T.StructField("pickup_year", T.IntegerType()),
    T.StructField("pickup_month", T.IntegerType()),
    T.StructField("dropoff_date", T.TimestampNTZType()),
    T.StructField("dropoff_year", T.IntegerType()),
    T.StructField("dropoff_month", T.IntegerType()),
    T.StructField("source_month", T.DateType()),
])
DATETIME_DIM_COLUMNS = [f.name for f in DATETIME_DIM_SCHEMA.fields]

LOCATION_DIM_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("pickup_borough", T.StringType()),
    T.StructField("dropoff_zone", T.StringType()),
    T.StructField("dropoff_borough", T.StringType()),
])
LOCATION_DIM_COLUMNS = [f.name for f in LOCATION_DIM_SCHEMA.fields]

LOAD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("source_month", T.DateType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("sampled_rows", T.LongType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("datetime_rows", T.LongType()),
    T.StructField("total_amount", MONEY_SUM),
])
LOAD_SUMMARY_COLUMNS = [f.name for f in LOAD_SUMMARY_SCHEMA.fields]
