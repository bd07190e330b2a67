"""Route history: trips between two zones, both directions pooled.

A route is the unordered pair (zone_a = smaller id, zone_b = larger id) of
a fact row's location_id; a same-zone trip counts once. Averages are pooled
over all trips of the pair, weighted by trip, never averages of the two
directional averages. Sums are exact decimals, divided once at the end.

All aggregates here are partial (map-side) aggregates, so a route holding
a large share of all trips costs one partial row per task, not a hot shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.keys import route_ends, route_key
from tripstar.schemas import DURATION_SUM, MONEY_SUM


def with_route(fact: DataFrame) -> DataFrame:
    """Add zone_a and zone_b, the ordered ends of the unordered route."""
    p, d = route_ends("location_id")
    return fact.withColumn("zone_a", F.least(p, d)).withColumn("zone_b", F.greatest(p, d))


def route_totals(fact: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Additive per-route totals (counts and exact sums), optionally per extra key."""
    keys = ["zone_a", "zone_b"] + list(extra_keys or [])
    return with_route(fact).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("trip_duration_minutes").alias("duration_trips"),
        F.sum("trip_duration_minutes").cast(DURATION_SUM).alias("sum_duration_minutes"),
        F.count("total_amount").alias("price_trips"),
        F.sum("total_amount").cast(MONEY_SUM).alias("sum_total_amount"))


def averages_from_totals(totals: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Route averages from additive totals (NULL when a count is 0), optionally per extra key."""
    return totals.select(
        "zone_a", "zone_b", *(extra_keys or []), "trips",
        F.try_divide(F.col("sum_duration_minutes").cast("double"),
                     F.col("duration_trips")).alias("avg_duration_minutes"),
        F.try_divide(F.col("sum_total_amount").cast("double"),
                     F.col("price_trips")).alias("avg_price"))


def route_history_stats(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean price of every travelled route."""
    return averages_from_totals(route_totals(fact))


def route_hour_history(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean price of every travelled route per pickup hour."""
    hourly = fact.withColumn("pickup_hour", F.substring("pickup_time", 1, 2).try_cast("int"))
    return averages_from_totals(route_totals(hourly, ["pickup_hour"]), ["pickup_hour"])


def estimate_accuracy_by_month(fact: DataFrame) -> DataFrame:
    """Per month, how far the route averages of all earlier months were off from its trips.

    The averages come from running sums over each route's monthly totals, at
    most one row per route and month. Trips whose route has no earlier trip
    have no estimate and count only in `trips`.
    """
    earlier = Window.partitionBy("zone_a", "zone_b").orderBy("source_month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    sums = ["trips", "duration_trips", "sum_duration_minutes", "price_trips", "sum_total_amount"]
    history = route_totals(fact, ["source_month"]).select(
        "zone_a", "zone_b", "source_month", *[F.sum(c).over(earlier).alias(c) for c in sums]).where("trips > 0")
    estimates = averages_from_totals(history, ["source_month"]).withColumnRenamed("trips", "earlier_trips")
    trips = with_route(fact).select("zone_a", "zone_b", "source_month", "trip_duration_minutes", "total_amount")

    def mean_error(estimate: str, actual: str):
        return F.avg(F.abs(F.col(estimate) - F.col(actual).cast("double")))

    return trips.join(estimates, ["zone_a", "zone_b", "source_month"], "left").groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count("earlier_trips").alias("trips_with_history"),
        mean_error("avg_duration_minutes", "trip_duration_minutes").alias("mae_duration_minutes"),
        mean_error("avg_price", "total_amount").alias("mae_price"))


def route_estimate(fact: DataFrame, a: int, b: int) -> DataFrame:
    """Exactly one row for the route {a, b}; trips 0 and NULL averages without history.

    The filter on the two directed keys reaches the fact scan; the global
    aggregate always yields one row.
    """
    za, zb = min(a, b), max(a, b)
    on_route = fact.where(F.col("location_id").isin(f"{a}-{b}", f"{b}-{a}"))
    return on_route.agg(
        F.lit(za).cast("int").alias("zone_a"), F.lit(zb).cast("int").alias("zone_b"),
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(F.sum("trip_duration_minutes").cast("double"),
                     F.count("trip_duration_minutes")).alias("avg_duration_minutes"),
        F.try_divide(F.sum("total_amount").cast("double"),
                     F.count("total_amount")).alias("avg_price"))


def trips_on_route(fact: DataFrame, a: int, b: int) -> DataFrame:
    """All fact rows on a-b or b-a, each once, repeats kept."""
    return fact.where(F.col("location_id").isin(f"{a}-{b}", f"{b}-{a}"))


def route_estimate_matrix(stats: DataFrame, location_dim: DataFrame) -> DataFrame:
    """An estimate for every route of the route dimension, travelled or not."""
    dim = location_dim.select(
        "location_id", "pickup_location_id", "dropoff_location_id",
        F.least("pickup_location_id", "dropoff_location_id").alias("zone_a"),
        F.greatest("pickup_location_id", "dropoff_location_id").alias("zone_b"))
    joined = dim.join(stats, ["zone_a", "zone_b"], "left")
    return joined.select("location_id", "pickup_location_id", "dropoff_location_id",
                         F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                         "avg_duration_minutes", "avg_price")


def top_routes_by_trips(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest unordered routes with trips and revenue.

    Routes are aggregated first (partial aggregation), then a global top-k
    keeps k rows per task before the single final merge.
    """
    per_route = with_route(fact).groupBy("zone_a", "zone_b").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    top = per_route.orderBy(F.desc("trips"), "zone_a", "zone_b").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("trips"), "zone_a", "zone_b")).cast("int"))
    return ranked.select("rank", "zone_a", "zone_b", "trips", "total_amount").orderBy("rank")


def approx_route_duration_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per route.

    percentile_approx keeps a mergeable quantile sketch per route (partial
    aggregation), with rank error about 1/accuracy of the route's rows.
    """
    rows = with_route(fact).where(F.col("trip_duration_minutes").isNotNull()) \
        .withColumn("_d", F.col("trip_duration_minutes").cast("double"))
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return (rows.groupBy("zone_a", "zone_b")
                .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
                .select("zone_a", "zone_b", "trips", F.get("_q", 0).alias("median_minutes"),
                        F.get("_q", 1).alias("p90_minutes")))


def route_location_id(zone_a, zone_b):
    """Directed route key of a zone pair (used to look up dimension rows)."""
    return route_key(zone_a, zone_b)
