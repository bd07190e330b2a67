"""Integrity checks that stand in for the warehouse database's constraints.

Parquet tables cannot declare primary or foreign keys, so a load runs these
checks as jobs and refuses to write when any finds a violation:

* key_violations: NULL or repeated primary keys of the dimensions;
* orphan_keys: fact keys with no dimension row (NULL counts as an orphan);
* length_violations: text longer than the warehouse's 255-character columns.

Every check aggregates by the checked value first (partial aggregation), so
the fact table is reduced to one row per distinct key before any join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TEXT_LENGTH = 255

# (fact column, dimension table, dimension key) of the six foreign keys.
FOREIGN_KEYS = [
    ("datetime_id", "datetime_dim", "datetime_id"),
    ("location_id", "location_dim", "location_id"),
    ("vendor_id", "vendor_dim", "vendor_id"),
    ("payment_type", "payment_dim", "payment_type"),
    ("ratecode_id", "ratecode_dim", "ratecode_id"),
    ("trip_type", "trip_dim", "trip_type"),
]

# Primary key of each dimension.
DIMENSION_KEYS = {"location_dim": "location_id", "datetime_dim": "datetime_id",
                  "vendor_dim": "vendor_id", "ratecode_dim": "ratecode_id",
                  "payment_dim": "payment_type", "trip_dim": "trip_type"}

# (table, column) pairs bounded to 255 characters.
LENGTH_LIMITED = [("location_dim", "pickup_zone"), ("location_dim", "pickup_borough"),
                  ("location_dim", "dropoff_zone"), ("location_dim", "dropoff_borough"),
                  ("trip_fact", "store_and_fwd_flag")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary keys: table_name, key_value, occurrences."""
    frames = []
    for table, df in dims.items():
        key = DIMENSION_KEYS[table]
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")) \
            .agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counted.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
                      .select(F.lit(table).alias("table_name"), "key_value", "occurrences"))
    return _union(frames)


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no equal dimension key: key_column, key_value, fact_rows.

    One pass over the fact table: each row yields its six (column, value)
    pairs, which are counted map-side, so the shuffle carries one row per
    distinct key and task instead of the fact table six times over. The
    anti join then meets the dimensions' keys, which are few.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(column).alias("key_column"),
                 F.col(column).cast("string").alias("key_value"))
        for column, _, _ in FOREIGN_KEYS]))
    used = (fact.select(pairs.alias("_p")).select("_p.*")
                .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("fact_rows")))
    known = _union([dims[table].select(F.lit(column).alias("key_column"),
                                       F.col(key).cast("string").alias("key_value"))
                    for column, table, key in FOREIGN_KEYS]).distinct()
    return used.join(known, ["key_column", "key_value"], "left_anti") \
        .select("key_column", "key_value", "fact_rows")


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values over 255 characters: table, column, value, chars, occurrences."""
    frames = []
    for table, column in LENGTH_LIMITED:
        if table not in tables:
            continue
        c = F.col(column)
        too_long = tables[table].where(F.char_length(c) > MAX_TEXT_LENGTH)
        frames.append(too_long.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              "value", F.char_length("value").alias("chars"), "occurrences"))
    return _union(frames)


def load_gate_checks(keys: DataFrame, orphans: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per check and table (9 rows), zero counts included, with passed."""
    spark = keys.sparkSession
    expected = ([("key", t) for t in ["location_dim", "datetime_dim", "vendor_dim",
                                      "ratecode_dim", "payment_dim", "trip_dim"]]
                + [("orphan", "trip_fact"), ("length", "location_dim"), ("length", "trip_fact")])
    frame = spark.createDataFrame(expected, "check_name string, table_name string")
    found = _union([
        keys.groupBy("table_name").agg(F.sum("occurrences").alias("v"))
            .withColumn("check_name", F.lit("key")),
        orphans.agg(F.sum("fact_rows").alias("v")).withColumn("table_name", F.lit("trip_fact"))
               .withColumn("check_name", F.lit("orphan")),
        lengths.groupBy("table_name").agg(F.sum("occurrences").alias("v"))
               .withColumn("check_name", F.lit("length")),
    ]).select("check_name", "table_name", "v")
    joined = frame.join(found, ["check_name", "table_name"], "left")
    v = F.coalesce(F.col("v"), F.lit(0)).cast("long")
    return joined.select("check_name", "table_name", v.alias("violations"),
                         (v == 0).alias("passed"))


def _written(df: DataFrame, column: str):
    """A column as text that differs whenever grouping tells values apart.

    -0.0 is written as 0.0, NaN in one way, and NULL unlike any value; the
    length in front keeps neighbouring columns apart.
    """
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def repeated_raw_trips(raw: DataFrame) -> DataFrame:
    """Groups of raw records equal in every column but row_key, of more than one record.

    Records are compared by a 256-bit digest of their content, so the shuffle
    carries the digest, the record number and the file name but no other
    column. The grouping runs in two partial aggregations: first per record
    number (collapsing copies), then per content, so a group of copies holding
    a large share of all rows never lands in one task whole.
    """
    content = [c for c in raw.columns if c not in ("row_key", "source_month")]
    digest = F.unhex(F.sha2(F.concat(*[_written(raw, c) for c in content]), 256))
    per_key = raw.select(digest.alias("_digest"), "source_file", "row_key") \
        .groupBy("_digest", "source_file", "row_key").agg(F.count(F.lit(1)).alias("_copies"))
    groups = per_key.groupBy("_digest", "source_file").agg(
        F.min("row_key").alias("first_row_key"),
        F.sum("_copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("row_keys"))
    return groups.where(F.col("records") > 1) \
        .select("first_row_key", "source_file", "records", "row_keys")
