"""Answers for as many trip requests as possible.

`estimate_trips` gives up on an unknown address, a point outside all zones and a
route without past trips. Here an unknown address takes the point of the known
one that was probably meant, a point near a zone counts as in it, and a new
route takes the estimate learned from other routes. Each repair is worked out
once per address, however many requests name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.address_matching import match_misspelt
from tripstar.operators.geocoding import geocode_addresses, request_addresses
from tripstar.operators.nearest import nearest_zones
from tripstar.operators.spatial import assign_zones, zone_ids_by_name
from tripstar.plans.estimates import distinct_requests
from tripstar.session import stored
from tripstar.sources.zones import zone_rings_from

MOST_KM = 5.0  # from a point to the zone that it is counted to


def address_zones(spark: SparkSession, requests: DataFrame, cache: DataFrame, shapes: DataFrame,
                  most_km: float = MOST_KM) -> DataFrame:
    """(address, zone_id, repaired) for every request address with a point; zone_id is NULL without a named zone."""
    has_point = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    asked = stored(spark, geocode_addresses(request_addresses(requests), cache), "addresses")
    respelt = match_misspelt(asked.where(~has_point).select("address", "query"), cache.where(has_point)).where(has_point)
    placed = asked.where(has_point).select("address", "longitude", "latitude", F.lit(False).alias("respelt")) \
        .unionByName(respelt.select("address", "longitude", "latitude", F.lit(True).alias("respelt")))
    rings = zone_rings_from(shapes)
    zoned = stored(spark, assign_zones(placed, rings).withColumn("moved", F.lit(False)), "placed-addresses")
    outside = zoned.where("objectid IS NULL").select(*placed.columns)
    near = F.coalesce(F.col("distance_km") <= most_km, F.lit(False))
    moved = nearest_zones(spark, outside, shapes).select(*placed.columns, F.when(near, F.col("zone")).alias("zone"), near.alias("moved"))
    named = zoned.where("objectid IS NOT NULL").select(*moved.columns).unionByName(moved)
    ids = zone_ids_by_name(rings).select("zone", F.col("location_id").alias("zone_id"))
    return named.join(ids, "zone", "left").select("address", "zone_id", (F.col("respelt") | F.col("moved")).alias("repaired"))


def answer_all_requests(spark: SparkSession, requests: DataFrame, cache: DataFrame, shapes: DataFrame,
                        routes: DataFrame, history: DataFrame, most_km: float = MOST_KM) -> DataFrame:
    """One row per distinct request: zone ids, basis, repaired, duration_minutes and price.

    basis tells where the figures come from: 'history' (the route's own trips)
    or 'other_routes'; or why there are none: 'no_address' or 'no_zone'.
    routes are those of `estimate_new_routes`, history that of `route_history_stats`.
    """
    zones = stored(spark, address_zones(spark, requests, cache, shapes, most_km), "address-zones")
    end = lambda role: zones.select(F.col("address").alias(f"{role}_address"), F.col("zone_id").alias(f"{role}_location_id"),
                                    F.col("repaired").alias(f"{role}_repaired"))
    located = distinct_requests(requests).select("request_id", "pickup_address", "dropoff_address") \
        .join(end("pickup"), "pickup_address", "left").join(end("dropoff"), "dropoff_address", "left")
    ids = [F.col("pickup_location_id"), F.col("dropoff_location_id")]
    both = ~F.isnull(ids[0]) & ~F.isnull(ids[1])
    # Requests without a route get numbers that no zone has, many of them, so that they don't all meet in one task.
    none = -1 - F.pmod(F.xxhash64("request_id"), F.lit(1000)).cast("int")
    located = located.withColumns({"zone_a": F.when(both, F.least(*ids)).otherwise(none), "zone_b": F.when(both, F.greatest(*ids)).otherwise(none)})
    own = history.select("zone_a", "zone_b", F.struct("avg_duration_minutes", "avg_price").alias("own"))
    learned = routes.select("zone_a", "zone_b", "estimated_duration_minutes", "estimated_price")
    found = located.join(own, ["zone_a", "zone_b"], "left").join(learned, ["zone_a", "zone_b"], "left")
    basis = F.when(F.col("pickup_repaired").isNull() | F.col("dropoff_repaired").isNull(), "no_address") \
        .when(~both, "no_zone").when(F.col("own").isNotNull(), "history").otherwise("other_routes")
    figure = lambda average, estimate: F.when(basis == "history", F.col(f"own.{average}")).when(basis == "other_routes", F.col(estimate))
    return found.select(
        "request_id", *[i.cast("int").alias(n) for i, n in zip(ids, ("pickup_location_id", "dropoff_location_id"))],
        basis.alias("basis"), (F.coalesce("pickup_repaired", F.lit(False)) | F.coalesce("dropoff_repaired", F.lit(False))).alias("repaired"),
        figure("avg_duration_minutes", "estimated_duration_minutes").alias("duration_minutes"),
        figure("avg_price", "estimated_price").alias("price"))
