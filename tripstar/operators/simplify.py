"""Zone boundaries with fewer points, without gaps between neighbours.

Borders are cut where they part, where a ring starts and where it passes a place
twice. Each piece between two such places is the same in all rings that have it,
so it is thinned once for all of them, and neighbours keep a common border.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.session import stored

TOLERANCE = 0.001     # degrees
FEWEST_VERTICES = 4   # of a ring, the repeated first one included


def boundary_vertices(shapes: DataFrame) -> DataFrame:
    """(objectid, polygon, ring, vertex, longitude, latitude) for every vertex, positions from 1."""
    parts = shapes.select("objectid", F.col("the_geom.coordinates").alias("part"))
    for level in ("polygon", "ring", "vertex"):
        parts = parts.select(*[c for c in parts.columns if c != "part"], F.posexplode("part").alias("place", "part")) \
            .withColumn(level, F.col("place") + 1).drop("place")
    return parts.select("objectid", "polygon", "ring", "vertex", F.get("part", F.lit(0)).alias("longitude"),
                        F.get("part", F.lit(1)).alias("latitude"))


def _border_pieces(shapes: DataFrame) -> DataFrame:
    """(ring, needed, ends, xs, ys) for every run of places of a ring that may be dropped, with the place on either side.

    `needed` is how many of all such places of the ring have to stay. Rings with
    the same vertices count as one.
    """
    place = lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))
    rings = shapes.select(F.explode("the_geom.coordinates").alias("rings")).select(F.explode("rings").alias("places")) \
        .select(F.transform("places", place).alias("places")).distinct()
    at = lambda i: F.get("places", i)
    steps = rings.select(F.sha2(F.to_json("places"), 256).alias("ring"), F.explode(F.transform("places", lambda p, i: F.struct(
        i.alias("i"), at(i - 1).alias("before"), p.alias("place"), at(i + 1).alias("after")))).alias("s")).select("ring", "s.*")

    # Free: once in each of its rings, never first or last, and between the same two places in all of them.
    sides = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.sort_array(F.array("before", "after")))
    free = steps.groupBy("place", "ring").agg(F.count("*").alias("n"), F.count(sides).alias("inner"), F.min(sides).alias("sides")) \
        .groupBy("place").agg((F.max("n") == 1) & (F.min("inner") == 1) & (F.min("sides") == F.max("sides"))) \
        .toDF("place", "free").where("free AND place.x IS NOT NULL AND place.y IS NOT NULL")
    marked = steps.join(free, "place", "left").withColumn("fixed", F.col("free").isNull().cast("int"))
    ring = Window.partitionBy("ring")
    needed = F.least(F.count("*").over(ring), F.lit(FEWEST_VERTICES)) - F.sum("fixed").over(ring)
    pieces = marked.withColumns({"piece": F.sum("fixed").over(ring.orderBy("i")), "needed": needed}).where("fixed = 0") \
        .groupBy("ring", "piece", "needed").agg(F.sort_array(F.collect_list(F.struct("i", "before", "place", "after"))).alias("s"))
    first, last = F.get("s", F.lit(0))["before"], F.element_at("s", -1)["after"]
    path = pieces.select("ring", "needed", F.to_json(F.sort_array(F.array(first, last))).alias("ends"),
                         F.concat(F.array(first), F.col("s.place"), F.array(last)).alias("path"))
    return path.select("ring", "needed", "ends", F.col("path.x").alias("xs"), F.col("path.y").alias("ys"))


def _within(path: np.ndarray, tolerance: float) -> bool:
    """Whether all places of a path lie near the straight line between its ends."""
    start, line = path[0], path[-1] - path[0]
    away = path[1:-1] - start
    length = line @ line
    along = np.clip(away @ line / length, 0, 1) if length > 0 else np.zeros(len(away))
    away = away - along[:, None] * line
    return bool((np.hypot(away[:, 0], away[:, 1]) <= tolerance).all())


def thin_paths(paths: list[np.ndarray], rings: list[tuple[list[int], int]], tolerance: float) -> list[list[int]]:
    """The positions that stay in each path, its ends included.

    A ring is a list of paths and the number of places between their ends that
    have to stay. A place that goes is followed by one that stays for that pass,
    so gaps at most double and long straight borders take few passes. The last
    pass has tried every place that is left.
    """
    kept = [list(range(len(path))) for path in paths]
    rings_of = [[r for r, (members, _) in enumerate(rings) if p in members] for p in range(len(paths))]
    spare = [sum(len(paths[p]) - 2 for p in members) - needed for members, needed in rings]
    changed = True
    while changed:
        changed = False
        for p, path in enumerate(paths):
            old, new, i = kept[p], kept[p][:1], 1
            while i < len(old) - 1:
                if all(spare[r] > 0 for r in rings_of[p]) and _within(path[new[-1]:old[i + 1] + 1], tolerance):
                    for r in rings_of[p]:
                        spare[r] -= 1
                    changed = True
                    i += 1
                new.append(old[i])
                i += 1
            kept[p] = new if new[-1] == old[-1] else [*new, old[-1]]
    return kept


def simplify_boundaries(spark: SparkSession, shapes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The vertices of `boundary_vertices` that are needed to draw the zones within the tolerance.

    A place is dropped from all rings or from none. Every dropped one lies within
    the tolerance, in degrees, of the straight line between the vertices kept
    before and after it, and none of those left could be dropped by itself. Rings
    keep FEWEST_VERTICES, or all if they have fewer. Vertices with a missing
    coordinate stay, and so do those beside them. Repeated shapes are all returned.
    """
    def thin(pieces: pd.DataFrame) -> pd.DataFrame:
        """All pieces between the same two places, since rings made of only one or two pieces bind these together."""
        paths, numbers, rings = [], {}, {}
        for ring, needed, xs, ys in zip(pieces["ring"], pieces["needed"], pieces["xs"], pieces["ys"]):
            path = np.column_stack([xs, ys]).astype(float)
            path = min(path, path[::-1], key=lambda p: p[1:-1].tolist())
            number = numbers.setdefault(path[1:-1].tobytes(), len(paths))
            if number == len(paths):
                paths.append(path)
            if needed > 0:
                rings.setdefault(ring, ([], int(needed)))[0].append(number)
        dropped = [np.delete(path, kept, axis=0) for path, kept in zip(paths, thin_paths(paths, list(rings.values()), tolerance))]
        return pd.DataFrame(np.concatenate(dropped), columns=["longitude", "latitude"])

    dropped = _border_pieces(shapes).groupBy("ends").applyInPandas(thin, "longitude double, latitude double")
    return boundary_vertices(shapes).join(stored(spark, dropped, "dropped-vertices"), ["longitude", "latitude"], "left_anti") \
        .select("objectid", "polygon", "ring", "vertex", "longitude", "latitude")
