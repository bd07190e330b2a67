"""A route history table kept current by monthly merges.

Per-route totals are stored per source month (partitioned by month). A
load merges the totals of the months it loaded by replacing exactly those
month partitions, so a reloaded month replaces its own contribution instead
of adding to it, whatever the order of loads. The current averages are the
sums over all months divided once, equal to the averages over all trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.routes import route_totals
from tripstar.plans.warehouse import write_month_partitions
from tripstar.schemas import DURATION_SUM, MONEY_SUM
from tripstar.session import stored

MONTHLY_TOTALS_SCHEMA = T.StructType([
    T.StructField("zone_a", T.IntegerType()),
    T.StructField("zone_b", T.IntegerType()),
    T.StructField("trips", T.LongType()),
    T.StructField("duration_trips", T.LongType()),
    T.StructField("sum_duration_minutes", DURATION_SUM),
    T.StructField("price_trips", T.LongType()),
    T.StructField("sum_total_amount", MONEY_SUM),
    T.StructField("source_month", T.DateType()),
])


class RouteHistory:
    """Per (month, route) totals in one folder, merged month by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, fact: DataFrame, months: list[dt.date]) -> None:
        """Replace the contribution of `months` with the totals of their fact rows."""
        totals = stored(self.spark, route_totals(fact.where(F.col("source_month").isin(*months)),
                                                 ["source_month"]), "route-totals")
        present = {r["source_month"] for r in totals.select("source_month").distinct().collect()}
        write_month_partitions(totals.select(*MONTHLY_TOTALS_SCHEMA.fieldNames()), self.path,
                               MONTHLY_TOTALS_SCHEMA, sorted(set(months) - present))

    def monthly_totals(self) -> DataFrame:
        return self.spark.read.schema(MONTHLY_TOTALS_SCHEMA).parquet(self.path)

    def current(self) -> DataFrame:
        """Route table over all merged months: totals and pooled averages."""
        totals = self.monthly_totals().groupBy("zone_a", "zone_b").agg(
            F.sum("trips").cast("long").alias("trips"),
            F.sum("duration_trips").cast("long").alias("duration_trips"),
            F.sum("sum_duration_minutes").cast(DURATION_SUM).alias("sum_duration_minutes"),
            F.sum("price_trips").cast("long").alias("price_trips"),
            F.sum("sum_total_amount").cast(MONEY_SUM).alias("sum_total_amount"))
        return totals.where(F.col("trips") > 0).select(
            "zone_a", "zone_b", "trips", "duration_trips", "sum_duration_minutes",
            "price_trips", "sum_total_amount",
            F.try_divide(F.col("sum_duration_minutes").cast("double"),
                         F.col("duration_trips")).alias("avg_duration_minutes"),
            F.try_divide(F.col("sum_total_amount").cast("double"),
                         F.col("price_trips")).alias("avg_price"))
