"""Cleaning sampled trip records.

In order: drop records with negative money, drop records whose pickup is
missing or lies outside their file's month, conform the four codes (invalid
or missing codes become 99) and derive the signed trip duration. Negative
durations and distances are kept. Records removed here can be kept with
their reason in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.codes import PAYMENT_TYPES, RATECODES, TRIP_TYPES, VENDORS, valid_codes
from tripstar.functions.dates import duration_minutes
from tripstar.functions.keys import conform_code

CHECKED_AMOUNTS = ["total_amount", "fare_amount", "extra", "mta_tax",
                   "improvement_surcharge", "tip_amount", "tolls_amount"]

REASON_NEGATIVE = "negative_amount"
REASON_OUTSIDE_MONTH = "outside_file_month"

CLEAN_COLUMNS = [
    "row_key", "source_month", "vendor_id", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "ratecode_id", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "payment_type", "trip_type", "trip_duration_minutes",
]

# (raw column, clean column, valid codes) of the four conformed codes.
CODE_COLUMNS = [
    ("VendorID", "vendor_id", valid_codes(VENDORS)),
    ("RatecodeID", "ratecode_id", valid_codes(RATECODES)),
    ("payment_type", "payment_type", valid_codes(PAYMENT_TYPES)),
    ("trip_type", "trip_type", valid_codes(TRIP_TYPES)),
]


def has_negative_amount(cols=CHECKED_AMOUNTS) -> Column:
    """True when any amount is below 0; NULL and NaN amounts are not negative."""
    return F.coalesce(F.least(*[F.col(c) for c in cols]) < 0, F.lit(False))


def in_file_month(pickup: str = "lpep_pickup_datetime", month: str = "source_month") -> Column:
    """True when the pickup is present and falls in the file's month."""
    p = F.col(pickup)
    return F.coalesce(p.isNotNull() & (F.trunc(p.cast("date"), "month") == F.col(month)),
                      F.lit(False))


def reject_reason() -> Column:
    """Why cleaning removes a sampled record, or NULL if it is kept."""
    return (F.when(has_negative_amount(), F.lit(REASON_NEGATIVE))
             .when(~in_file_month(), F.lit(REASON_OUTSIDE_MONTH)))


def clean_kept(sampled: DataFrame) -> DataFrame:
    """Shape sampled records that passed both filters into clean trips."""
    codes = {clean: conform_code(raw, valid) for raw, clean, valid in CODE_COLUMNS}
    return sampled.select(
        "row_key", "source_month",
        codes["vendor_id"].alias("vendor_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "store_and_fwd_flag",
        codes["ratecode_id"].alias("ratecode_id"),
        "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount",
        codes["payment_type"].alias("payment_type"),
        codes["trip_type"].alias("trip_type"),
        duration_minutes("lpep_pickup_datetime", "lpep_dropoff_datetime")
        .alias("trip_duration_minutes"),
    )


def clean_trips(sampled: DataFrame) -> DataFrame:
    """Clean trips from sampled raw records, repeats kept."""
    return clean_kept(sampled.where(reject_reason().isNull()))


def rejected_trips(sampled: DataFrame) -> DataFrame:
    """Sampled records that cleaning removes, with the first failing reason."""
    return (sampled.withColumn("reason", reject_reason())
                   .where(F.col("reason").isNotNull())
                   .select("row_key", "source_month", "lpep_pickup_datetime", "reason"))


def code_conformance(sampled: DataFrame) -> DataFrame:
    """Per code column and raw value of the kept records: its conformed code and trips.

    NULL and NaN raw values are their own groups; the counts of each column
    sum to the number of clean trips.
    """
    kept = sampled.where(reject_reason().isNull())
    stacked = kept.select(F.explode(F.array(*[
        F.struct(F.lit(raw).alias("code_column"),
                 F.col(raw).cast("double").alias("raw_value"),
                 conform_code(raw, valid).alias("conformed"))
        for raw, _, valid in CODE_COLUMNS])).alias("c")).select("c.*")
    return (stacked.groupBy("code_column", "raw_value", "conformed")
                   .agg(F.count(F.lit(1)).alias("trips"))
                   .select("code_column", "raw_value", "conformed", "trips"))
