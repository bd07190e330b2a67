"""Zone boundaries as points with labels, for drawing maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.keys import nan_to_null


def boundary_points(shapes: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per vertex of every ring of every polygon, labelled from the zone lookup.

    Positions count from 1 within the parent list; missing or empty lists give
    no rows but keep their place. Shapes of ids that the lookup lacks have no labels.
    """
    labels = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"),
                          F.col("Borough").alias("borough"), "service_zone")
    points = shapes.select("objectid", F.col("location_id").try_cast("int").alias("location_id"),
                           F.col("the_geom.coordinates").alias("parts")).join(labels, "location_id", "left")
    for level in ("polygon", "ring", "vertex"):
        points = points.select("*", F.posexplode("parts").alias("place", "part")) \
            .withColumn(level, F.col("place") + 1).drop("parts", "place").withColumnRenamed("part", "parts")
    number = lambda i: nan_to_null(F.get("parts", F.lit(i)))
    return points.where(F.size("parts") > 0).select(
        "objectid", "polygon", "ring", "vertex", number(0).alias("longitude"), number(1).alias("latitude"),
        "location_id", "zone", "borough", "service_zone")
