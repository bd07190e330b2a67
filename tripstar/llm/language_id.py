"""Languages of texts by rank-order profiles.

A profile lists the most frequent runs of one to three UTF-8 bytes within
words, most frequent first. The distance of a document to a language sums how
far each of the document's entries is out of place in the language's profile;
entries that it lacks count as the profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.text import small_batches

PROFILE_LENGTH = 300
#: Labelled documents from which a language's profile is learned, about this many at most.
TRAINING_DOCS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
FAR_FROM_PROFILE = 0.002
LOWEST_MARGIN = 0.1

_LETTER = regex.compile(r"\p{L}")
#: ASCII letters and all bytes of other characters stay, the rest separates words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three bytes, as numbers in ascending order, and how often each occurs.

    Words are lower-cased and have a space on both sides; a lone space is not counted.
    """
    words = text.lower().encode().translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    pairs = (data[:-1] << 8) | data[1:]
    grams = np.concatenate([data, pairs, (pairs[:-1] << 8) | data[2:]])
    grams, counts = np.unique(grams, return_counts=True)
    return grams[grams != 32], counts[grams != 32]


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent entries, most frequent first, equals by number."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   id_col: str = "doc_id") -> dict[str, np.ndarray]:
    """The profile of every language of the labelled documents.

    Languages with more than TRAINING_DOCS_PER_LANGUAGE documents are learned
    from an even sample of about that many, drawn by a hash of the id. Rows
    without text or label are left out. Without any row there is no profile.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(sizes), "lang").where(share * F.col("size") < TRAINING_DOCS_PER_LANGUAGE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            table: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                table.setdefault(lang, []).append(text)
            for lang, texts in table.items():
                grams, counts = count_grams("\n".join(texts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()),
                                                  pa.array(grams.astype(np.int32)), pa.array(counts.astype(np.int64))],
                                                 ["lang", "gram", "n"])

    totals = sample.select("lang", "text").mapInArrow(count, "lang string, gram int, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= PROFILE_LENGTH)
    profiles: dict[str, list] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint32) for lang, grams in profiles.items()}


class LanguageProfiles:
    """The learned profiles, with each entry's place found by binary search."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = [(lang, *(lambda o: (grams[o], o))(np.argsort(grams))) for lang, grams in sorted(profiles.items())]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same order)."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        own = ranked(*count_grams(text))
        places, best = np.arange(len(own)), (np.inf, UNDETERMINED)
        for lang, grams, order in self.languages:
            at = np.searchsorted(grams, own)
            at[at == len(grams)] = 0
            away = np.where(grams[at] == own, np.abs(order[at] - places), PROFILE_LENGTH)
            best = min(best, (int(away.sum()), lang))
        return best[1], 1 - best[0] / (PROFILE_LENGTH * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Every row of docs with the language of its whole text and a score from 0 to 1.

    Texts that are NULL or have no letter are 'und' with score 0, and so are
    all without a profile. Between equally near languages the first in
    alphabetical order is taken. Columns named like the new ones are replaced.
    """
    docs = docs.drop(lang_col, score_col)
    schema = T.StructType([*docs.schema, T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageProfiles(profiles)
        for batch in small_batches(batches, text_col):
            found = [known.identify(t) for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                schema.names)

    return docs.mapInArrow(identify, schema)


def lowest_scores(labelled: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                  lang_col: str = "lang") -> dict[str, float]:
    """For each language the score below which a text is taken for one in a language without a profile.

    It lies LOWEST_MARGIN below the score that all but the share FAR_FROM_PROFILE
    of the language's labelled texts reach, so nearly all of these stay above it.
    Languages without a text that gets its own label are left out.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    scores = identify_languages(texts, profiles).where("lang_pred = lang") \
        .groupBy("lang").agg(F.percentile_approx("score", FAR_FROM_PROFILE).alias("lowest"))
    return {row.lang: (1 - LOWEST_MARGIN) * row.lowest for row in scores.collect()}
