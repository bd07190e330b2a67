"""What a new delivery of the monthly files changed.

Each delivery gets a tree of digests: records are dealt over buckets by their
number, each bucket of a month has the sums of its records' hashes, and a month
the sums of its buckets. Sums don't depend on the order of records or on the
layout of files, and count copies. Months are compared first, then the buckets
of the months that differ; only records in buckets that differ are read again
and compared column by column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import stored, stored_together

BUCKETS = 4096  # for each month
_SUMS = ["records", "sum0", "sum1", "sum2", "sum3"]


def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def bucket_digests(trips: DataFrame, month: str = "source_month", key: str = "row_key") -> DataFrame:
    """Per month and bucket, the number of records and the sums of both 64-bit hashes of each, in halves."""
    columns = [c for c in trips.columns if c != month]
    hashes = F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return trips.groupBy(F.col(month).alias("month"), _bucket(key).alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(half).alias(f"sum{i}") for i, half in enumerate(halves)])


def _differing(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose sums aren't the same in both."""
    signed = old.select(*keys, *_SUMS).unionByName(new.select(*keys, *[(-F.col(c)).alias(c) for c in _SUMS]))
    totals = signed.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS])
    return totals.where(F.greatest(*[F.abs(c) for c in _SUMS]) > 0).select(*keys)


def changed_records(spark: SparkSession, old: DataFrame, new: DataFrame, month: str = "source_month",
                    key: str = "row_key", in_months: Callable[[list], Column] | None = None) -> DataFrame:
    """One row per record number that differs between two deliveries with the same columns.

    Returns key, month, old_records and new_records (how often it occurs in
    each) and changed_columns, the names of columns with other values, empty if
    one delivery lacks the record. NULL equals NULL and NaN equals NaN. Records
    with the same number are copies of each other.

    in_months gives a condition that all records of the listed months meet. One
    on a stored column lets the second reading skip the files of other months.
    """
    before, after = stored_together(spark, [bucket_digests(t, month, key) for t in (old, new)], "delivery-digests")
    months = _differing(before, after, ["month"]).select(F.col("month").alias("_of"))
    opened = [d.join(F.broadcast(months), F.col("month").eqNullSafe(F.col("_of")), "left_semi") for d in (before, after)]
    buckets = stored(spark, _differing(*opened, ["month", "bucket"]).select(F.col("month").alias("_of"), F.col("bucket").alias("_opened")),
                     "delivery-buckets")
    differing = [r["_of"] for r in buckets.select("_of").distinct().collect()]
    if in_months is not None and None not in differing:
        old, new = (t.where(in_months(differing)) for t in (old, new))

    columns = [c for c in old.columns if c not in (month, key)]
    record = F.struct(*columns)

    def side(trips: DataFrame, name: str) -> DataFrame:
        return trips.withColumn("_bucket", _bucket(key)) \
            .join(buckets, F.col(month).eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_opened")), "left_semi") \
            .groupBy(key, month).agg(F.count(F.lit(1)).alias(f"{name}_records"), F.first(record).alias(name))

    was, now = side(old, "old"), side(new, "new").withColumnsRenamed({key: "_key", month: "_month"})
    both = was.join(now, (F.col(key) == F.col("_key")) & F.col(month).eqNullSafe(F.col("_month")), "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    in_both = F.col("old_records").isNotNull() & F.col("new_records").isNotNull()
    compared = both.select(
        F.coalesce(key, "_key").alias(key), F.coalesce(month, "_month").alias(month),
        *[F.coalesce(f"{name}_records", F.lit(0)).cast("long").alias(f"{name}_records") for name in ("old", "new")],
        F.when(in_both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return compared.where((F.col("old_records") != F.col("new_records")) | (F.size("changed_columns") > 0))
