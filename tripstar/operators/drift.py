"""Columns whose values shifted from one monthly file to the next.

Each month's values of a column are reduced to a quantile sketch, which tasks
build apart and merge, so one pass over the records serves all months and
columns, however many values they have. Two sketches are then compared by the
greatest difference between their shares of records up to any number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTILES = 400  # with the sketch's own error, shares are off by less than 0.002 on either side
ACCURACY = 10_000
NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)


def month_sketches(trips: DataFrame, columns: list[str], month: str = "source_month") -> DataFrame:
    """(month, column_name, records, known, values): values are evenly spaced quantiles of the numbers known."""
    shares = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in columns}
    sketches = trips.groupBy(month).agg(F.count(F.lit(1)).alias("records"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(number[c]).alias("known"),
                 F.percentile_approx(number[c], shares, ACCURACY).alias("values")).alias(c) for c in columns])
    return sketches.select(F.col(month).alias("source_month"), "records", F.explode(F.array(*columns)).alias("s")) \
        .select("source_month", "records", "s.*")


def month_drift(trips: DataFrame, least: float = 0.05, month: str = "source_month", without: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """Per month but the first, and numeric column: how far its values are from those of the month present before.

    distance is the greatest difference between the shares of records with a
    value of at most x, over all x. Shares are of all records; NULL and NaN are
    above every number. drifted tells distances above least plus what chance
    explains for so many records.
    """
    columns = [f.name for f in trips.schema if isinstance(f.dataType, NUMERIC) and f.name not in without]
    sketches = month_sketches(trips.where(F.col(month).isNotNull()), columns, month)
    before = Window.partitionBy("column_name").orderBy("source_month")
    pairs = sketches.withColumn("earlier", F.lag(F.struct("records", "known", "values")).over(before)).where("earlier IS NOT NULL") \
        .withColumn("earlier_records", F.col("earlier.records"))

    def steps(values, known, records, sign):
        share = sign * known / records / QUANTILES
        return F.transform(F.coalesce(values, F.array().cast("array<double>")), lambda v: F.struct(v.alias("x"), share.alias("share")))

    keys = ["source_month", "column_name", "records", "earlier_records"]
    moved = pairs.select(*keys, F.explode(F.concat(
        steps(F.col("values"), F.col("known"), F.col("records"), 1),
        steps(F.col("earlier.values"), F.col("earlier.known"), F.col("earlier.records"), -1))).alias("s")) \
        .groupBy(*keys, "s.x").agg(F.sum("s.share").alias("share"))
    up_to = F.sum("share").over(Window.partitionBy("source_month", "column_name").orderBy("x"))
    apart = moved.withColumn("apart", F.abs(up_to)).groupBy("source_month", "column_name").agg(F.max("apart").alias("distance"))
    found = pairs.select(*keys).join(apart, ["source_month", "column_name"], "left") \
        .withColumn("distance", F.coalesce("distance", F.lit(0.0)))
    chance = 1.95 * F.sqrt(1 / F.col("records") + 1 / F.col("earlier_records"))
    return found.select("source_month", "column_name", "records", "earlier_records", "distance",
                        (F.col("distance") > least + chance).alias("drifted"))
