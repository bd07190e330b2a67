"""The nearest zone of points that no zone contains.

The map is laid out in grids whose cells double in size from level to level, up
to one cell for everything. A zone's part is listed in all cells that its box
comes within one cell of. Each point first takes one corner of a part from its
cell on every level: the nearest of them bounds the distance to the nearest zone.
Its own cell on the first level with cells at least that wide then lists every
part that can be nearer, and only edges of parts whose box is within the bound
are measured. So the search grows with the distance, and no point is compared
with all zones unless it is far from all of them.

Distances are planar: a degree of latitude has KM_PER_DEGREE, a degree of
longitude that times the cosine of the point's latitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.geometry import ring_edges, strictly_inside
from tripstar.session import stored

KM_PER_DEGREE = 111.2
MILLIMETRE = 1e-6  # km
LEVELS = 16        # the last one has a single cell
CELLS_PER_PART = 4  # on the first level, the largest part is so many cells wide


def shape_parts(shapes: DataFrame) -> DataFrame:
    """The first ring of every polygon: objectid, location_id, zone, its edges and its box."""
    point = lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))
    rings = F.transform(F.col("the_geom.coordinates"), lambda polygon: F.transform(F.get(polygon, 0), point))
    parts = shapes.select("objectid", F.col("location_id").try_cast("int").alias("location_id"), "zone", F.explode(rings).alias("ring"))
    known = lambda e: F.forall(F.array(e["x1"], e["y1"], e["x2"], e["y2"]), lambda v: v.isNotNull() & ~F.isnan(v))
    parts = parts.withColumn("edges", F.filter(ring_edges("ring"), known)).where(F.size("edges") > 0).drop("ring")
    least = lambda c: F.least(*[F.array_min(F.transform("edges", lambda e: e[f"{c}{i}"])) for i in (1, 2)])
    most = lambda c: F.greatest(*[F.array_max(F.transform("edges", lambda e: e[f"{c}{i}"])) for i in (1, 2)])
    return parts.withColumns({"x0": least("x"), "x1": most("x"), "y0": least("y"), "y1": most("y")})


def _cell(level: Column, size: float, value: Column) -> Column:
    """The number of a coordinate's cell; 0 for everything on the last level."""
    return F.when(level == LEVELS - 1, F.lit(0).cast("long")).otherwise(F.floor(value / (size * F.pow(F.lit(2.0), level))).cast("long"))


def part_cells(parts: DataFrame, size: float) -> DataFrame:
    """(level, cx, cy) with every part within one cell of it."""
    level, last = F.col("level"), F.col("level") == LEVELS - 1
    span = lambda a, b: F.when(last, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(_cell(level, size, F.col(a)) - 1, _cell(level, size, F.col(b)) + 1))
    return parts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))) \
        .withColumn("cx", F.explode(span("x0", "x1"))).withColumn("cy", F.explode(span("y0", "y1")))


def _km(dx: Column, dy: Column, latitude: Column) -> Column:
    return KM_PER_DEGREE * F.sqrt(F.pow(dx * F.cos(F.radians(latitude)), F.lit(2)) + F.pow(dy, F.lit(2)))


def _km_to_edge(e: Column, x: Column, y: Column) -> Column:
    """Distance from (x, y) to the nearest place of an edge."""
    narrow = F.cos(F.radians(y))
    ax, ay = (e["x1"] - x) * narrow, e["y1"] - y
    dx, dy = (e["x2"] - e["x1"]) * narrow, e["y2"] - e["y1"]
    along = F.coalesce(F.try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return KM_PER_DEGREE * F.sqrt(F.pow(ax + along * dx, F.lit(2)) + F.pow(ay + along * dy, F.lit(2)))


def nearest_zones(spark: SparkSession, points: DataFrame, shapes: DataFrame, x: str = "longitude",
                  y: str = "latitude") -> DataFrame:
    """Every point with objectid, location_id, zone and distance_km of the nearest shape.

    A point in the first ring of any polygon has distance 0. Shapes within a
    millimetre of the least distance are equally near; the lowest objectid wins.
    Shapes without rings don't count; without any other the columns are NULL.
    """
    parts = stored(spark, shape_parts(shapes), "zone-parts")
    widest = parts.agg(F.max(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))).first()[0]
    size = (widest or 1.0) / CELLS_PER_PART
    # Stored, so that their size is known when the joins are planned: small ones are broadcast.
    cells = stored(spark, part_cells(parts, size), "zone-part-cells")
    corners = stored(spark, cells.groupBy("level", "cx", "cy").agg(F.min(F.struct(
        F.get("edges", 0)["x1"].alias("x"), F.get("edges", 0)["y1"].alias("y"))).alias("corner")), "zone-corners")

    px, py, level = F.col("px"), F.col("py"), F.col("level")
    places = points.select(F.col(x).alias("px"), F.col(y).alias("py")).distinct()
    cell = {"cx": _cell(level, size, px), "cy": _cell(level, size, py)}
    bounds = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumns(cell) \
        .join(corners, ["level", "cx", "cy"]) \
        .groupBy("px", "py").agg(F.min(_km(F.col("corner.x") - px, F.col("corner.y") - py, py)).alias("bound"))
    # The bound in degrees of longitude, the shorter ones, in cells of the first level.
    cells_wide = F.try_divide(F.col("bound"), KM_PER_DEGREE * size * F.abs(F.cos(F.radians(py))))
    wide_enough = F.when(cells_wide <= 1, 0).when(cells_wide < 2 ** (LEVELS - 2), F.ceil(F.log2(cells_wide))).otherwise(LEVELS - 1)
    outside = lambda low, high, p: F.greatest(F.col(low) - p, p - F.col(high), F.lit(0.0))
    within = bounds.withColumn("level", wide_enough.cast("int")).withColumns(cell) \
        .join(cells, ["level", "cx", "cy"]) \
        .where(_km(outside("x0", "x1", px), outside("y0", "y1", py), py) <= F.col("bound") + MILLIMETRE)
    km = F.when(strictly_inside("edges", px, py), 0.0).otherwise(
        F.array_min(F.transform("edges", lambda e: _km_to_edge(e, px, py))))
    measured = within.select("px", "py", "objectid", "location_id", "zone", km.alias("km"))
    least = F.min("km").over(Window.partitionBy("px", "py"))
    winners = measured.withColumn("least", least).where(F.col("km") <= F.col("least") + MILLIMETRE) \
        .groupBy("px", "py").agg(F.min_by(F.struct("objectid", "location_id", "zone", "km"), F.struct("objectid", "km")).alias("w"))
    return points.join(winners, (F.col(x) == px) & (F.col(y) == py), "left").select(
        *[points[c] for c in points.columns], "w.objectid", "w.location_id", "w.zone",
        F.when(F.col("w.km") < MILLIMETRE, 0.0).otherwise(F.col("w.km")).alias("distance_km"))
