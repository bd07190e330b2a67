"""Borders that zones share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.nearest import KM_PER_DEGREE


def zone_edges(shapes: DataFrame) -> DataFrame:
    """(zone, a, b) for every distinct edge of a zone's rings, holes and islands included; a is the lesser end.

    Shapes with one integer location_id form a zone, others are left out, and so
    are edges without length or with a missing coordinate.
    """
    rings = F.flatten(F.transform("the_geom.coordinates", lambda polygon: F.coalesce(
        polygon, F.array().cast("array<array<array<double>>>"))))
    corner = lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))
    corners = shapes.select(F.col("location_id").try_cast("int").alias("zone"), F.explode(rings).alias("ring")) \
        .where("zone IS NOT NULL AND size(ring) > 1").select("zone", F.transform("ring", corner).alias("c"))
    ends = corners.select("zone", F.explode(F.arrays_zip(
        F.slice("c", F.lit(1), F.size("c") - 1).alias("a"), F.slice("c", F.lit(2), F.size("c") - 1).alias("b"))).alias("e"))
    known = F.forall(F.array("e.a.x", "e.a.y", "e.b.x", "e.b.y"), lambda v: v.isNotNull() & ~F.isnan(v))
    return ends.where(known & (F.col("e.a") != F.col("e.b"))) \
        .select("zone", F.least("e.a", "e.b").alias("a"), F.greatest("e.a", "e.b").alias("b")).distinct()


def zone_neighbours(shapes: DataFrame) -> DataFrame:
    """(zone_a, zone_b, border_km) for every two zones that share an edge, zone_a the smaller id.

    The zones of an edge are gathered, seldom more than two, so the map is
    shuffled once and not joined with itself.
    """
    a, b = F.col("a"), F.col("b")
    km = KM_PER_DEGREE * F.sqrt(F.pow((a["x"] - b["x"]) * F.cos(F.radians((a["y"] + b["y"]) / 2)), F.lit(2)) + F.pow(a["y"] - b["y"], F.lit(2)))
    shared = zone_edges(shapes).groupBy("a", "b").agg(F.sort_array(F.collect_list("zone")).alias("zones")).where("size(zones) > 1")
    pairs = F.flatten(F.transform("zones", lambda z: F.transform(
        F.filter("zones", lambda other: other > z), lambda other: F.struct(z.alias("zone_a"), other.alias("zone_b")))))
    return shared.select(km.alias("km"), F.explode(pairs).alias("p")) \
        .groupBy("p.zone_a", "p.zone_b").agg(F.sum("km").alias("border_km"))
