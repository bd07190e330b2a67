"""Spelling variants: words that differ from a far more frequent word in one character.

All words form a trie, and all words read backwards another one. A word with its
character i left out is then a pair of two numbers, the trie node of what stands
before i and the reversed trie's node of what stands after it. Two words differ
in one character exactly if they have such a pair in common, and a word has one
character more than another exactly if such a pair is a place between two
characters of the other. So pairs of integers are joined, and no word is
compared with another.

A node is numbered by the first word, in alphabetical order, that runs through
it. Words are dealt over blocks by ranges of the alphabet. Nodes that reach over
a block's border are those of the border words, which every task knows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.tables import measured
from tripstar.llm.text import small_batches
from tripstar.session import stored

SHORTEST_WORD = 7
FEWEST_USES = 2
RATIO = 10              # a variant's form is at least so many times as frequent
BLOCK_WORDS = 200_000   # words numbered in one task, about
BORDER_SAMPLE = 20      # words sampled for each border between blocks
MOST_BORDERS = 5_000

#: Latin-1 bytes to a lower-cased A-Z, another letter from À to ÿ as it is, or a space.
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()


def latin_words(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and the characters U+00C0 to U+00FF, A-Z lower-cased, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every word of the texts. NULL has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                                    pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in small_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(latin_words(text))
            if len(counts) > BLOCK_WORDS:
                yield table()
                counts.clear()
        yield table()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


# ---- numbering the tries ----

def shared(a: str, b: str) -> int:
    """The characters that two words have in common at their start."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def number_nodes(words: list[str], block: int, borders: list[str]) -> list[list[int]]:
    """The trie nodes of every word of a block, from the root to the word's end.

    words are in order, and all from borders[block - 1] to below borders[block].
    A node on a border word's path is named by the first border that runs
    through it, any other by the first word; the depth is the position in the list.
    """
    def path_of(border: int) -> list[int]:
        if not 0 <= border < len(borders):
            return []
        word, path, depth, at = borders[border], [], len(borders[border]) + 1, border
        while depth:  # nodes that the border before has too are named by an earlier one
            common = shared(borders[at - 1], word) + 1 if at else 0
            path = [-1 - at] * max(0, depth - common) + path
            depth, at = min(depth, common), at - 1
        return path

    edges = [(borders[b], path_of(b)) for b in (block - 1, block) if 0 <= b < len(borders)]
    numbered, last, path = [], "", []
    for i, word in enumerate(words):
        common = shared(last, word) + 1 if path else 0
        path = path[:common] + [(block << 32) + i] * (len(word) + 1 - common)
        for border, known in edges:
            if common <= (reach := shared(border, word) + 1):
                path[:reach] = known[:reach]
        numbered.append(path)
        last = word
    return numbered


def sampled_borders(words: DataFrame, count: int) -> list[str]:
    """Words that cut the alphabet into ranges of about BLOCK_WORDS words, from a bounded sample."""
    blocks = min(MOST_BORDERS, count // BLOCK_WORDS)
    if not blocks:
        return []
    every = max(1, count // (blocks * BORDER_SAMPLE))
    sample = sorted(r["word"] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect())
    return sorted(set(sample[BORDER_SAMPLE::BORDER_SAMPLE]))


def trie_paths(words: DataFrame, borders: list[str]) -> DataFrame:
    """(id, path) for the rows (id, word): the numbers of the trie nodes that the word runs through."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [bisect_right(borders, w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int32())], ["id", "word", "block"])

    def number(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table.column("word").to_pylist(), table.column("id").to_pylist()))
        paths = number_nodes([w for w, _ in rows], table.column("block")[0].as_py(), borders)
        return pa.table({"id": pa.array([i for _, i in rows], pa.int64()), "path": pa.array(paths, pa.list_(pa.int64()))})

    return words.select("id", "word").mapInArrow(deal, "id long, word string, block int") \
        .groupBy("block").applyInArrow(number, "id long, path array<long>")


# ---- near words ----

def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(id, n_near, best_n, best) for every word with near words; words has id, word and n.

    best is the near word of largest n, the first in code-point order among
    equals. Words with one pair in common differ in their character at one
    place, so there are at most as many as the alphabet has letters.
    """
    count = words.count()
    backwards = words.select("id", F.reverse("word").alias("word"))
    forward = trie_paths(words, sampled_borders(words, count)).select("id", F.col("path").alias("before"))
    backward = trie_paths(backwards, sampled_borders(backwards, count)).select("id", F.reverse("path").alias("after"))
    # A node is its number and its depth. before[i] is the node of the first i characters, after[i] that of all but the first i.
    nodes = words.withColumn("letters", F.split("word", "")).join(forward, "id").join(backward, "id")
    letter, length = lambda i: F.get("letters", i), F.char_length("word")
    places = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        i.alias("place"), (length - i).alias("rest"), F.get("before", i).alias("before"), F.get("after", i).alias("after"),
        F.lit(True).alias("whole"), F.lit(False).alias("shorter")))
    # A letter left out of a run of equal ones gives the same word each time; the first stands for all.
    gaps = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        i.alias("place"), (length - i - 1).alias("rest"), F.get("before", i).alias("before"), F.get("after", i + 1).alias("after"),
        F.lit(False).alias("whole"), ((i == 0) | (letter(i) != letter(i - 1))).alias("shorter")))
    pairs = nodes.select("id", "word", "n", F.explode(F.concat(places, gaps)).alias("p")).select("id", "word", "n", "p.*")

    member = F.struct((-F.col("n")).alias("less"), "word", "id", "whole", "shorter")
    groups = pairs.groupBy("place", "rest", "before", "after").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)

    def seen(by, others):
        """How many near words a member has in its group, and the best of them."""
        best = F.get(others, F.lit(0))
        return F.struct(by["id"].alias("id"), F.size(others).alias("near"),
                        F.when(F.size(others) > 0, F.struct(best["less"].alias("less"), best["word"].alias("word"))).alias("best"))

    others = lambda m: F.filter("all", lambda o: (o["id"] != m["id"]) & F.when(m["whole"], o["shorter"])
                                .when(o["whole"], m["shorter"]).otherwise(True))
    found = groups.select(F.explode(F.transform("all", lambda m: seen(m, others(m)))).alias("m")).select("m.*").where("near > 0")
    return found.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")) \
        .select("id", "n_near", (-F.col("best.less")).alias("best_n"), F.col("best.word").alias("best"))


def follow_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from word to form end. Forms grow in frequency, so no steps form a ring.

    Each round doubles the steps taken.
    """
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = measured(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), row_bytes=100)
        longer = stored(spark, roots.join(onward, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                        "word-roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(spark: SparkSession, counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row (word, n) of counts.

    Near words differ in exactly one inserted, deleted or replaced character. A
    word's form is its near word of largest n, the first in code-point order
    among equals, if that n is at least ratio times the word's own; else it is
    NULL, and so is form_n. root is where the forms of forms end, the word
    itself if it has none. Rows without a word or a positive n are left out, and
    repeated words are added up. An empty table gives no rows.
    """
    counts = counts.where("n > 0 AND word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(spark, counts.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = words.join(near_words(spark, words), "id", "left")
    form = F.col("best_n") >= ratio * F.col("n")
    formed = stored(spark, near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(form, F.col("best")).alias("form"), F.when(form, F.col("best_n")).alias("form_n")),
                    "word-forms")
    roots = follow_forms(spark, formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(spark: SparkSession, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The variants among all words of the texts with at least SHORTEST_WORD letters and FEWEST_USES uses."""
    counts = count_words(docs, text_col).where((F.char_length("word") >= SHORTEST_WORD) & (F.col("n") >= FEWEST_USES))
    return group_variants(spark, counts)
