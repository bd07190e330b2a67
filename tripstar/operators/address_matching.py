"""Misspelt addresses: for each address, the known query within a few typing errors.

Comparing every address with every query is out of the question, so both go
through an inverted index. It rests on two facts about texts that differ in at
most k characters inserted, deleted or replaced:

* of their runs of three characters, at most 3k are lost on either side. So
  the 3k + 1 rarest runs of both texts, in one common order, have one in common;
* texts too short for that have a common rest after k characters or fewer are
  left out of each.

Ordering by rarity keeps apart the many queries that end in the same street
type and city. The index only proposes pairs; their edit distance decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once for each row even where use needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _grams(text: str) -> Column:
    """All runs of three characters, repeats numbered, so that they form a set."""
    starts = F.sequence(F.lit(0), F.char_length(text) - GRAM)
    runs = _once(F.split(text, ""), lambda letters: F.array_sort(
        F.transform(starts, lambda i: F.concat(*[F.get(letters, i + j) for j in range(GRAM)]))))
    numbered = _once(runs, lambda grams: F.transform(
        grams, lambda g, i: F.concat(g, (i + 1 - F.array_position(grams, g)).cast("string"))))
    return F.when(F.char_length(text) >= GRAM, numbered)


def _with_one_less(texts: Column) -> Column:
    """The texts and all that are left of them when one character is dropped."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(0), F.char_length(t)),
        lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.char_length(t)))))))


def _index_keys(texts: DataFrame, known_grams: DataFrame, errors: int) -> DataFrame:
    """(digits, key, text): where each text is listed in the index."""
    rarest = texts.select("digits", "text", F.explode(_grams("text")).alias("gram")) \
        .join(known_grams, ["digits", "gram"], "left") \
        .groupBy("digits", "text").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("queries", F.lit(0)).alias("queries"), "gram")))
                                       .alias("grams")) \
        .select("digits", F.explode(F.slice("grams", 1, GRAM * errors + 1)).alias("g"), "text") \
        .select("digits", F.concat(F.lit("gram "), "g.gram").alias("key"), "text")
    rests = F.array("text")
    for _ in range(errors):
        rests = _with_one_less(rests)
    short = texts.where(F.char_length("text") < GRAM * errors + GRAM) \
        .select("digits", F.explode(rests).alias("rest"), "text") \
        .select("digits", F.concat(F.lit("rest "), "rest").alias("key"), "text")
    return rarest.unionByName(short)


def _texts(df: DataFrame) -> DataFrame:
    """Distinct lower-cased queries with their digits, which typing errors may not change."""
    return df.select("text", F.regexp_replace("text", "[^0-9]", "").alias("digits")).distinct()


def match_misspelt(addresses: DataFrame, known: DataFrame, max_errors: int = 2) -> DataFrame:
    """Each address (address, query) with the nearest of the known queries (query, longitude, latitude).

    Adds matched_query, distance, longitude and latitude, all NULL if no known
    query is within max_errors single-character edits. Case doesn't count. The
    digits of both have to be the same, in the same order: another house number
    is another place. Among equally near queries the first by code points wins.
    """
    asked = addresses.select("address", F.lower("query").alias("text"))
    # Queries that differ in case only are equally near to everything; the first stands for all.
    best = F.min(F.struct("query", "longitude", "latitude"))
    spelt = known.groupBy(F.lower("query").alias("text")).agg(best.alias("known"))
    offered = _texts(spelt)
    longest = F.broadcast(offered.agg(F.max(F.char_length("text")).alias("longest")))  # one row
    wanted = _texts(asked).join(longest, F.char_length("text") <= F.col("longest") + max_errors).drop("longest")
    known_grams = offered.select("digits", F.explode(_grams("text")).alias("gram")) \
        .groupBy("digits", "gram").agg(F.count(F.lit(1)).alias("queries"))
    pairs = _index_keys(wanted, known_grams, max_errors).join(
        _index_keys(offered, known_grams, max_errors).withColumnRenamed("text", "offered"), ["digits", "key"])
    near = pairs.withColumn("distance", F.levenshtein("text", "offered", max_errors)).where("distance >= 0") \
        .select("text", F.col("offered"), "distance").distinct()
    matches = near.join(spelt.withColumnRenamed("text", "offered"), "offered") \
        .groupBy("text").agg(F.min(F.struct("distance", "known")).alias("m"))
    return asked.join(matches, "text", "left").select(
        "address", F.col("m.known.query").alias("matched_query"), F.col("m.distance").alias("distance"),
        F.col("m.known.longitude").alias("longitude"), F.col("m.known.latitude").alias("latitude"))
