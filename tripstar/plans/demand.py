"""Forecasts of the pickups per zone and month.

Several simple forecasts are made for every month, each from earlier months
alone: the zone's demand a year before, and means and medians of its latest
months. A month takes the one that was closest over the twelve months before
it, so the choice follows the data: medians where zones have few trips, short
means where demand drifts, the year before where it is seasonal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.keys import route_ends
from tripstar.sources.trips import month_start


def forecast_zone_demand(fact: DataFrame, zones: DataFrame, start, end) -> DataFrame:
    """Per zone of the lookup and month from start to the month after end: actual and forecast pickups.

    The month after `end` has no actual value yet. Months without trips count as 0.
    """
    first, coming = F.lit(month_start(start)), F.add_months(F.lit(month_start(end)), 1)
    pickup, _ = route_ends("location_id")
    demand = fact.groupBy("source_month", pickup.alias("pickup_location_id")).agg(F.count(F.lit(1)).alias("trips"))
    # 12 months to choose by, each with 12 months to forecast from.
    calendar = F.sequence(F.add_months(first, -24), coming, F.expr("INTERVAL 1 MONTH"))
    months = zones.select(F.col("LocationID").alias("pickup_location_id"), F.explode(calendar).alias("source_month")) \
        .join(demand, ["source_month", "pickup_location_id"], "left").fillna(0, "trips")

    by_month = Window.partitionBy("pickup_location_id").orderBy("source_month")
    latest = lambda n: by_month.rowsBetween(-n, -1)
    last_year = F.coalesce(F.lag("trips", 12).over(by_month), F.lit(0))
    forecasts = [last_year.cast("double"), F.avg("trips").over(latest(3)), F.avg("trips").over(latest(12)),
                 F.percentile("trips", F.lit(0.5)).over(latest(3)), F.percentile("trips", F.lit(0.5)).over(latest(12))]
    months = months.select("*", last_year.alias("last_year_trips"), F.array(*forecasts).alias("forecasts"))

    year_before = Window.orderBy("source_month").rowsBetween(-12, -1)  # over one row per month
    errors = months.groupBy("source_month").agg(*[
        F.round(F.sum(F.abs(F.col("forecasts")[i] - F.col("trips"))), 6).alias(f"error_{i}") for i in range(len(forecasts))])
    closest = errors.select("source_month", F.array_min(F.array(*[
        F.struct(F.sum(f"error_{i}").over(year_before).alias("error"), F.lit(i).alias("forecast"))
        for i in range(len(forecasts))]))["forecast"].alias("closest"))
    return months.where(F.col("source_month") >= first).join(F.broadcast(closest), "source_month").select(
        "source_month", "pickup_location_id",
        F.when(F.col("source_month") < coming, F.col("trips")).alias("actual_trips"), "last_year_trips",
        F.col("forecasts")[F.col("closest")].alias("forecast_trips"))
