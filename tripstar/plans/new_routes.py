"""Estimates for routes without past trips, from what other routes show.

Trips between zones that lie equally far apart take about as long and cost about
as much. So past trips are grouped by the distance between their zones' centres,
and a route is given the median of its group: a few meters that ran all day
don't move it. Routes are dealt into FOLDS parts, and a route's estimate leaves
out all trips of its own part, so comparing it with the route's own history
shows how good the estimates of new routes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.nearest import KM_PER_DEGREE
from tripstar.operators.routes import route_history_stats, with_route
from tripstar.operators.star import MAX_BROADCAST_ZONES
from tripstar.session import stored

FOLDS = 5
FEWEST_TRIPS = 30  # groups with fewer tell less than all trips together
UNKNOWN = -1       # the group of routes with a zone that is not on the map


def zone_centres(rings: DataFrame) -> DataFrame:
    """(zone_id, x, y) of the first shape of each id: the mean corner of its ring."""
    mean = lambda c: F.aggregate("ring", F.lit(0.0), lambda total, p: total + p[c]) / F.size("ring")
    return rings.where("location_id IS NOT NULL AND size(ring) > 0").select("objectid", "location_id", mean("x").alias("x"), mean("y").alias("y")) \
        .groupBy(F.col("location_id").alias("zone_id")).agg(F.min_by(F.struct("x", "y"), "objectid").alias("c")).select("zone_id", "c.*")


def _with_distance_group(routes: DataFrame, centres: DataFrame) -> DataFrame:
    """Routes (zone_a, zone_b) with the group of their length: steps of the square root of two, UNKNOWN if off the map."""
    end = lambda zone: centres.select(F.col("zone_id").alias(zone), F.col("x").alias(f"{zone}_x"), F.col("y").alias(f"{zone}_y"))
    placed = routes.join(end("zone_a"), "zone_a", "left").join(end("zone_b"), "zone_b", "left")
    north, east = F.col("zone_a_y") - F.col("zone_b_y"), F.col("zone_a_x") - F.col("zone_b_x")
    east = east * F.cos(F.radians((F.col("zone_a_y") + F.col("zone_b_y")) / 2))
    km = KM_PER_DEGREE * F.sqrt(north * north + east * east)
    group = F.when(F.isnan(km) | km.isNull(), UNKNOWN).when(F.col("zone_a") == F.col("zone_b"), 0).otherwise(1 + F.floor(2 * F.log2(1 + km)))
    return placed.select(*routes.columns, group.cast("int").alias("distance_group"))


def _fold() -> Column:
    return F.pmod(F.col("zone_a") + F.col("zone_b"), F.lit(FOLDS)).cast("int")


def estimate_new_routes(fact: DataFrame, zones: DataFrame, rings: DataFrame) -> DataFrame:
    """One row per unordered pair of lookup zones: its history, and estimates made without it.

    trips, avg_duration_minutes and avg_price are those of `route_history_stats`,
    0 and NULL without trips. estimated_duration_minutes and estimated_price are
    never NULL: a distance with few trips takes the median of all trips.
    fact is read twice: pass a stored table.
    """
    centres = zone_centres(rings)
    value = lambda c: F.col(c).cast("double").alias(c)
    trips = _with_distance_group(with_route(fact).select("zone_a", "zone_b", value("trip_duration_minutes"), value("total_amount")), centres)
    median = lambda c: F.percentile_approx(c, 0.5, 10_000)
    learned = trips.withColumn("fold", F.explode(F.filter(F.array(*map(F.lit, range(FOLDS))), lambda f: f != _fold()))) \
        .groupingSets([["fold", "distance_group"], ["fold"]], "fold", "distance_group") \
        .agg(F.count(F.lit(1)).alias("seen"), median("trip_duration_minutes").alias("minutes"), median("total_amount").alias("price"))
    learned = stored(fact.sparkSession, learned, "distance-groups")  # a few rows, needed twice
    all_trips = learned.where("distance_group IS NULL").select("fold", F.col("minutes").alias("any_minutes"), F.col("price").alias("any_price"))
    alike = learned.where(F.col("seen") >= FEWEST_TRIPS).select("fold", "distance_group", "minutes", "price")

    ids = zones.select("LocationID").distinct()
    other = ids.select(F.col("LocationID").alias("zone_b"))
    pairs = ids.select(F.col("LocationID").alias("zone_a")).join(
        F.broadcast(other) if ids.count() <= MAX_BROADCAST_ZONES else other, F.col("zone_a") <= F.col("zone_b"))
    estimated = _with_distance_group(pairs, centres).withColumn("fold", _fold()) \
        .join(alike, ["fold", "distance_group"], "left").join(all_trips, "fold", "left") \
        .join(route_history_stats(fact), ["zone_a", "zone_b"], "left")
    return estimated.select(
        "zone_a", "zone_b", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "avg_duration_minutes", "avg_price",
        F.coalesce("minutes", "any_minutes", F.lit(0.0)).alias("estimated_duration_minutes"),
        F.coalesce("price", "any_price", F.lit(0.0)).alias("estimated_price"))
