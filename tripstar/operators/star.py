"""Star-schema tables built from clean trips and the zone lookup.

trip_fact keeps one row per clean trip (repeats included) with text keys
into datetime_dim (pickup and drop-off date pair) and location_dim (ordered
zone pair). Money is stored as decimal(18,4), duration as decimal(18,6).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.codes import CODE_DIMENSIONS
from tripstar.functions.dates import duration_minutes_exact, time_of_day
from tripstar.functions.keys import datetime_key, nan_to_null, route_key, to_money
from tripstar.schemas import DATETIME_DIM_COLUMNS, LOCATION_DIM_COLUMNS, TRIP_FACT_COLUMNS

MONEY_COLUMNS = ["total_amount", "extra", "mta_tax", "improvement_surcharge",
                 "tip_amount", "tolls_amount", "fare_amount", "trip_distance"]

# Zone lookups up to this many rows are sent to every task that pairs them.
MAX_BROADCAST_ZONES = 20_000


def build_trip_fact(clean: DataFrame) -> DataFrame:
    """The nineteen fact columns plus source_month, one row per clean trip."""
    derived = {c: to_money(c).alias(c) for c in MONEY_COLUMNS}
    derived.update({
        # Of the timestamps, whose text also gives the clock times: each is formatted once.
        "datetime_id": datetime_key("pickup_datetime", "dropoff_datetime").alias("datetime_id"),
        "location_id": route_key("PULocationID", "DOLocationID").alias("location_id"),
        "trip_duration_minutes": duration_minutes_exact(
            "pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
        "passenger_count": F.bround(nan_to_null("passenger_count"), 0)
        .try_cast("int").alias("passenger_count"),
        "pickup_time": time_of_day("pickup_datetime").alias("pickup_time"),
        "dropoff_time": time_of_day("dropoff_datetime").alias("dropoff_time"),
    })
    return clean.select(*[derived.get(c, F.col(c)) for c in TRIP_FACT_COLUMNS])


def datetime_dim_from_keys(keys: DataFrame) -> DataFrame:
    """datetime_dim rows from distinct (datetime_id, source_month) pairs.

    The dates are read back from the key text, so the dimension needs only
    the two key columns of the fact table.
    """
    pickup = F.to_date(F.substring("datetime_id", 1, 10), "yyyy-MM-dd")
    drop_text = F.substring("datetime_id", 12, 10)
    dropoff = F.when(drop_text != "NaT", F.to_date(drop_text, "yyyy-MM-dd"))
    return keys.select(
        "datetime_id",
        pickup.cast("timestamp_ntz").alias("pickup_date"),
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
        dropoff.cast("timestamp_ntz").alias("dropoff_date"),
        F.year(dropoff).alias("dropoff_year"),
        F.month(dropoff).alias("dropoff_month"),
        "source_month",
    ).select(*DATETIME_DIM_COLUMNS)


def build_datetime_dim(fact: DataFrame) -> DataFrame:
    """One row per distinct date pair of the fact rows (partial distinct, then shuffle)."""
    return datetime_dim_from_keys(fact.select("datetime_id", "source_month").distinct())


def zone_roles(zones: DataFrame, role: str) -> DataFrame:
    """Zone id, name and borough under `<role>_` names."""
    return zones.select(F.col("LocationID").alias(f"{role}_location_id"),
                        F.col("Zone").alias(f"{role}_zone"),
                        F.col("Borough").alias(f"{role}_borough"))


def build_location_dim(zones: DataFrame, zone_count: int | None = None) -> DataFrame:
    """Every ordered pair of lookup zones, travelled or not, with names and boroughs.

    The zone lookup is a reference table of a few hundred rows, of which one
    copy is broadcast to pair with the other. A lookup counted larger than
    MAX_BROADCAST_ZONES is paired partition by partition instead.
    """
    n = zones.count() if zone_count is None else zone_count
    pickup = zone_roles(zones, "pickup")
    dropoff = zone_roles(zones, "dropoff")
    pairs = pickup.crossJoin(F.broadcast(dropoff) if n <= MAX_BROADCAST_ZONES else dropoff)
    return pairs.withColumn(
        "location_id", route_key("pickup_location_id", "dropoff_location_id")
    ).select(*LOCATION_DIM_COLUMNS)


def code_dimension(spark: SparkSession, key: str, label: str, rows) -> DataFrame:
    """One code dimension from its constant rows."""
    schema = T.StructType([T.StructField(key, T.IntegerType(), False),
                           T.StructField(label, T.StringType())])
    return spark.createDataFrame(rows, schema)


def build_code_dims(spark: SparkSession) -> dict[str, DataFrame]:
    """vendor_dim, ratecode_dim, payment_dim and trip_dim by table name."""
    return {table: code_dimension(spark, key, label, rows)
            for table, key, label, rows in CODE_DIMENSIONS}
