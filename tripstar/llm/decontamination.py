"""Benchmark passages inside training documents.

The runs of 13 consecutive words of all benchmark items form a hash set that
every worker process holds. The words of each document are scanned once; where the
rolling hash of a run is in the set, the words themselves are compared, so a
hash alone never marks a word.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.text import alnum_words, gram_hashes, small_batches
from tripstar.session import stored

WINDOW = 13
#: Characters of benchmark text whose windows are broadcast at once; more text is scanned in several blocks.
BLOCK_CHARS = 8_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class PassageIndex:
    """The windows of benchmark items, found by their hash and compared word by word.

    Words are numbered, so a window takes a few bytes and all are hashed at once.
    """

    def __init__(self, items: list[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}  # from 1; 0 stands for words that no item has
        texts: dict[int, list] = defaultdict(list)
        for item, text in items:
            if words := alnum_words(text):
                ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
                texts[min(WINDOW, len(ids))].append((item, np.array(ids, np.int32)))
        self.windows = [_Windows(size, same) for size, same in texts.items()]

    def scan(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words that lie in a known window; the items whose windows occur."""
        ids = np.fromiter((self.numbers.get(w, 0) for w in words), np.int32, len(words))
        return set().union(*(known.scan(ids, hit) for known in self.windows))


class _Windows:
    """All windows of one size, in the order of their hashes."""

    def __init__(self, size: int, texts: list[tuple[str, np.ndarray]]):
        self.size, self.items = size, [item for item, _ in texts]
        self.ids = np.concatenate([ids for _, ids in texts])
        self.ends = np.cumsum([len(ids) for _, ids in texts])
        starts = np.arange(len(self.ids) - size + 1)
        starts = starts[starts + size <= self.ends[np.searchsorted(self.ends, starts, "right")]]
        hashes = gram_hashes(_spread(self.ids), size)[starts]
        order = np.argsort(hashes)
        self.hashes, self.starts = hashes[order], starts[order].astype(np.int32)
        self.marks = np.zeros(1 << (16 * len(starts)).bit_length(), bool)  # few other hashes fall on a mark
        self.marks[hashes & np.uint64(len(self.marks) - 1)] = True

    def scan(self, ids: np.ndarray, hit: np.ndarray) -> set[str]:
        hashes, found = gram_hashes(_spread(ids), self.size), set()
        at = np.flatnonzero(self.marks[hashes & np.uint64(len(self.marks) - 1)])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        reach, known = np.arange(self.size), last > first
        for i, a, b in zip(at[known].tolist(), first[known].tolist(), last[known].tolist()):
            starts = self.starts[a:b]
            same = starts[(self.ids[starts[:, None] + reach] == ids[i:i + self.size]).all(axis=1)]
            if len(same):
                hit[i:i + self.size] = True
                found.update(np.searchsorted(self.ends, same, "right").tolist())
        return {self.items[k] for k in found}


def _spread(ids: np.ndarray) -> np.ndarray:
    """Word numbers as 64-bit values that differ in all bits."""
    values = ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


_index: dict[str, PassageIndex] = {}


def _index_of(block: str, items: Broadcast) -> PassageIndex:
    """The index of a block, built once by each worker process; it replaces that of the block before."""
    if block not in _index:
        _index.clear()
        _index[block] = PassageIndex(items.value)
    return _index[block]


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every row of docs with n_words, the runs of hit words (hit_spans) and the items found (hit_items).

    Words are runs of ASCII letters, digits and non-ASCII characters with A-Z
    lower-cased; spans count words from 0, ends excluded; hit_items holds item
    ids as text, in order. An item shorter than a window is one window; one
    without words, text or id matches nothing. NULL text has no words. Repeated
    items count once. Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
        .where("item IS NOT NULL AND text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
                          T.StructField("hit_items", T.ArrayType(T.StringType()))])
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    result = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("hit_spans"),
                         F.array().cast("array<string>").alias("hit_items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast([(r.item, r.text) for r in rows])

        def scan(batches: Iterator[pa.RecordBatch], name=uuid.uuid4().hex, index=index) -> Iterator[pa.RecordBatch]:
            passages = _index_of(name, index)
            for batch in small_batches(batches, text_col):
                counts, spans, matched = [], [], []
                before = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
                for text, (old_spans, old_items) in zip(batch.column(text_col).to_pylist(), before):
                    words = alnum_words(text)
                    hit = np.zeros(len(words), bool)
                    for span in old_spans:
                        hit[span["start"]:span["end"]] = True
                    matched.append(sorted(passages.scan(words, hit).union(old_items)))
                    counts.append(len(words))
                    spans.append(_spans(hit))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(counts, pa.int64()), pa.array(spans, spans_type),
                     pa.array(matched, pa.list_(pa.string()))], found.names)

        result = result.mapInArrow(scan, found)
        if block < blocks - 1:  # so that no two blocks are in memory at once
            result = stored(spark, result, "scanned-documents")
    return result


def n_hit() -> Column:
    """Words inside the found passages."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated() -> Column:
    """Whether passages make up at least a twentieth of a document's words."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of docs of which benchmark passages make up less than a twentieth.

    Columns of docs named n_words, hit_spans or hit_items are left out.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    return find_passages(docs, benchmark, text_col).where(~contaminated()).select(*docs.columns)


def without_spans(text: str | None, spans: list) -> str | None:
    """The text without the given runs of words; what stood around them stays."""
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of docs with the benchmark passages removed from its text.

    Columns of docs named n_words, hit_spans or hit_items are left out.
    """
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = [without_spans(t, s) for t, s in
                     zip(batch.column(text_col).to_pylist(), batch.column("hit_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text_col else batch.column(c)
                                              for c in names], names)

    return find_passages(docs, benchmark, text_col).mapInArrow(cut, docs.schema)
