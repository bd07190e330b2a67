"""Near duplicates: components of documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets form a class; only its first document goes on.
2. Each class has a sketch, its 64 smallest shingle hashes. Two linked sets
   share 48 of these or more on average; fewer than 24 have a chance of 5e-11,
   and none for sets of up to 48 shingles. So a class whose sketch shares fewer
   than 24 hashes with others has no link, and linked classes meet in one of
   their rarest shared hashes. Meeting classes form clusters. On request, whole
   sets take the place of sketches, which loses no link at all.
3. Clusters too large for one task are split by their members' whole sets, so
   texts that only share a common passage part. What stays large is a group of
   copies: its parts are linked each by itself, and only texts outside the
   group's largest component are then compared with all parts.
4. Inside a cluster, shingles are hashed into groups and the counts per group
   are points of an R-tree. The sum of the smaller counts of two points bounds
   the overlap of their sets; where the bound of a box or a point allows a
   link, the sets themselves are compared.

No group is expanded to pairs: classes meet through the first class of a
hash, and sets that are already connected are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.tables import connected_components, measured
from tripstar.llm.text import WordHashes, gram_hashes, lists_of, small_batches, spaced_words
from tripstar.session import stored

SHINGLE = 5
SKETCH = 64          # smallest hashes kept of a set
SHARED = 24          # of these, the fewest that linked sets share
GROUPS = 64          # coordinates of a point
BOX = 32             # points in a box of the tree
CELL_SHINGLES = 500_000  # shingles compared in one task, about; larger clusters are split
PIVOTS = 8           # texts of a large cluster that stand in each of its parts and so connect them


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct hashes of five consecutive words, in order; of fewer words, the hash of all."""
    words = hashes.of(spaced_words(text))
    return np.unique(gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.empty(0, np.uint64)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, n_shingles, mark, sketch) per row; sets with equal size, mark and sketch are equal."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches, "text"):
            sets = [shingle_set(t, hashes) for t in batch.column("text").to_pylist()]
            marks = [int((s * (s | np.uint64(1))).sum(dtype=np.uint64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array(marks, np.uint64).view(np.int64)), lists_of([s[:SKETCH].view(np.int64) for s in sets], np.int64)],
                ["doc_id", "n_shingles", "mark", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, mark long, sketch array<long>")


def meeting_classes(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """Edges (a, b) between classes that share one of their rarest shared hashes.

    classes has class_id, hashes and needed, the fewest of its hashes that a
    class has in common with one that it is linked to. Every class of a hash
    meets the first class of that hash; the first classes that one class meets
    are then joined to the smallest of them, so that a dense group has few edges.
    """
    hashes = classes.select("class_id", F.explode("hashes").alias("hash"))
    common = stored(spark, hashes.groupBy("hash").agg(F.count("*").alias("classes")).where("classes > 1"), "shared-hashes")
    by_rarity = F.array_sort(F.collect_list(F.struct("classes", "hash")))
    rare = hashes.join(common, "hash").groupBy("class_id").agg(by_rarity.alias("shared")) \
        .join(classes.select("class_id", "needed"), "class_id") \
        .where(F.size("shared") >= F.col("needed")) \
        .select("class_id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - F.col("needed") + 1)).alias("s")) \
        .select("class_id", F.col("s.hash").alias("hash"))
    rare = stored(spark, rare, "rare-hashes")
    firsts = stored(spark, rare.groupBy("hash").agg(F.min("class_id").alias("b"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first-classes")
    met = rare.join(firsts, "hash").groupBy("class_id").agg(F.collect_set("b").alias("met"))  # few hashes, so few
    return met.select(F.explode(F.array_union("met", F.array("class_id"))).alias("a"), F.array_min("met").alias("b")) \
        .where("a > b").distinct()


def split_by_whole_sets(spark: SparkSession, docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Smaller clusters (node, component) of the classes that can have links by all shingles that they share.

    clusters has node and component; only classes of one component meet.
    """
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches, "text"):
            sets = [shingle_set(t, hashes) for t in batch.column("text").to_pylist()]
            marks = batch.column("component").to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays(
                [batch.column("class_id"), pa.array([-(-3 * len(s) // 4) for s in sets], pa.int32()),
                 lists_of([(s ^ mark).view(np.int64) for s, mark in zip(sets, marks)], np.int64)],
                ["class_id", "needed", "hashes"])

    texts = docs.join(measured(clusters), docs["doc_id"] == clusters["node"]) \
        .select(F.col("node").alias("class_id"), "component", "text")
    sets = stored(spark, texts.mapInArrow(whole_sets, "class_id long, needed int, hashes array<long>"), "whole-sets")
    return connected_components(spark, meeting_classes(spark, sets))


class CountTree:
    """Boxes of up to BOX points, each split from its neighbours along the coordinate that varies most."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points, self.sizes = points, sizes
        self.boxes, pending = [], [np.argsort(sizes, kind="stable")]
        while pending:
            members = pending.pop()
            if len(members) <= BOX:
                self.boxes.append(members)
                continue
            spread = points[members].std(axis=0)
            order = members[np.argsort(points[members, spread.argmax()], kind="stable")]
            pending += [order[:len(order) // 2], order[len(order) // 2:]]
        self.upper = np.array([points[b].max(axis=0) for b in self.boxes])
        self.least = np.array([sizes[b].min() for b in self.boxes])

    def candidates(self, i: int) -> np.ndarray:
        """Points whose summed coordinate minima with point i leave room for a link, by falling bound."""
        point, size = self.points[i], self.sizes[i]
        near = np.flatnonzero(7 * np.minimum(self.upper, point).sum(axis=1) >= 3 * (self.least + size))
        if not len(near):
            return near
        members = np.concatenate([self.boxes[b] for b in near])
        bound = np.minimum(self.points[members], point).sum(axis=1)
        fits = 7 * bound >= 3 * (self.sizes[members] + size)
        return members[fits][np.argsort(-bound[fits], kind="stable")]


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of 0.75 or more."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 75 * (len(a) + len(b) - common)


def join_sets(sets: list[np.ndarray], root: np.ndarray) -> np.ndarray:
    """For every set, the position of the first set that it reaches by links.

    root has the first position of each set's component as far as known; sets
    of one component are not compared.
    """
    root = root.copy()
    points = np.array([np.bincount((s >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets], np.int32)
    tree = CountTree(points, np.array([len(s) for s in sets]))
    for i in range(len(sets)):
        if (root == root[i]).all():
            break
        others = tree.candidates(i)
        others = others[others > i]  # pairs with earlier sets have been seen from there
        while len(others := others[root[others] != root[i]]):
            j, others = others[0], others[1:]
            if linked(sets[i], sets[j]):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def link_cell(members: pd.DataFrame) -> pd.DataFrame:
    """Edges from the classes of one cell to the first class that each reaches inside it."""
    members = members.sort_values("class_id")
    hashes = WordHashes()
    ids = members["class_id"].to_numpy()
    _, first, known = np.unique(members["known"].to_numpy(), return_index=True, return_inverse=True)
    root = join_sets([shingle_set(t, hashes) for t in members["text"]], first[known])
    return pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]


def link_cells(spark: SparkSession, docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the linked classes of each cell; cells has node, known (its component so far) and cell."""
    cells = stored(spark, cells, "cells")
    texts = docs.join(measured(cells), docs["doc_id"] == cells["node"]) \
        .select("cell", F.col("node").alias("class_id"), "known", "text")
    return stored(spark, texts.groupBy("cell").applyInPandas(link_cell, "a long, b long"), "links")


def link_large_clusters(spark: SparkSession, docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges that connect all linked classes of clusters (node, component, n_shingles, parts) of several parts.

    First every part is linked by itself, together with a few texts that stand
    in all parts. In a group of copies that leaves one large component and few
    other texts. These are dealt into blocks, and each block meets each part.
    """
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pivots = clusters.groupBy("component", "parts", F.pmod(F.xxhash64("node", F.lit("pivot")), F.lit(PIVOTS))) \
        .agg(F.min("node").alias("node"))
    everywhere = pivots.select("node", "component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    own = clusters.select("node", "component", part.alias("part")).union(everywhere).distinct()
    edges = link_cells(spark, docs, own.select("node", F.col("node").alias("known"),
                                               F.struct("component", "part", F.lit(-1).alias("block")).alias("cell")))
    reached = connected_components(spark, edges).select("node", F.col("component").alias("known"))
    known = stored(spark, clusters.join(reached, "node", "left")
                   .withColumn("known", F.coalesce("known", "node")), "known-links")
    largest = known.groupBy("component", "known").agg(F.count("*").alias("n")) \
        .groupBy("component").agg(F.max_by("known", F.struct("n", "known")).alias("largest"))
    outside = stored(spark, known.join(largest, "component").where("known != largest").drop("largest"), "outside")
    blocks = outside.groupBy("component").agg(F.ceil(F.sum("n_shingles") / (CELL_SHINGLES / 2)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    cell = F.struct("component", "part", "block").alias("cell")
    members = known.join(blocks, "component").withColumn("part", part).withColumn("block", every("blocks"))
    guests = outside.join(blocks, "component").withColumn("block", block).withColumn("part", every("parts"))
    again = members.select("node", "known", cell).union(guests.select("node", "known", cell)).distinct()
    return edges.union(link_cells(spark, docs, again))


def link_clusters(spark: SparkSession, docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges that connect all linked classes of each cluster; clusters has node, component and n_shingles."""
    def in_parts(found: DataFrame) -> DataFrame:
        sizes = found.groupBy("component").agg(F.sum("n_shingles").alias("all"))
        parts = F.when(F.col("all") <= CELL_SHINGLES, 1).otherwise(F.ceil(F.col("all") / (CELL_SHINGLES / 2)))
        return stored(spark, found.join(sizes.select("component", parts.cast("int").alias("parts")), "component"), "clusters")

    clusters = in_parts(clusters)
    large, small = clusters.where("parts > 1"), clusters.where("parts = 1")
    linked_large = None
    if not large.isEmpty():
        split = split_by_whole_sets(spark, docs, large.select("node", "component"))
        split = in_parts(split.join(large.select("node", "n_shingles"), "node"))
        small = small.unionByName(split.where("parts = 1"))
        large = split.where("parts > 1")
        linked_large = None if large.isEmpty() else link_large_clusters(spark, docs, large)
    edges = link_cells(spark, docs, small.select("node", F.col("node").alias("known"), F.struct("component").alias("cell")))
    return edges if linked_large is None else edges.union(linked_large)


def near_duplicate_components(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              sketched: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    Words are separated by white space, with A-Z in lower case. component_id is
    the smallest id that a row reaches by links, its own included. Empty and
    NULL texts have no shingles and no links; texts of fewer than five words
    have one shingle. Rows repeated with one id, or without an id, are linked
    like all others; rows without an id never name a component unless they
    are alone. An empty table gives no rows.

    With `sketched`, two linked texts that differ in about a quarter of their
    shingles fail to meet with a chance of 5e-11. Without, texts meet by all
    their shingles and no link is lost; that stores eight bytes for each word.
    """
    rows = stored(spark, sketches(docs, id_col, text_col), "sketches")
    same = ["n_shingles", "mark", "low"]
    rows = rows.withColumn("low", F.get("sketch", F.lit(0)))
    classes = stored(spark, rows.where("n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch")).where("class_id IS NOT NULL"), "classes")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if sketched:
        needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * 0.75)).cast("int").alias("needed")
        clusters = connected_components(spark, meeting_classes(
            spark, classes.select("class_id", F.col("sketch").alias("hashes"), needed)))
    else:
        clusters = split_by_whole_sets(spark, texts, classes.select(
            F.col("class_id").alias("node"), F.lit(0).cast("long").alias("component")))
    clusters = clusters.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node")
    links = connected_components(spark, link_clusters(spark, texts, clusters))
    named = classes.drop("sketch").join(links.withColumnRenamed("node", "class_id"), "class_id", "left") \
        .select(*same, F.coalesce("component", "class_id").alias("component_id"))
    named = stored(spark, named, "components")
    return rows.drop("sketch").join(named, same, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of docs without those that reach a smaller id by links."""
    found = near_duplicate_components(spark, docs, id_col, text_col)
    dropped = stored(spark, found.where("component_id < doc_id").select(F.col("doc_id").alias("_id")).distinct(), "dropped")
    return docs.join(measured(dropped), F.col(id_col) == F.col("_id"), "left_anti")
