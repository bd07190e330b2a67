"""From raw documents to training tokens: five stages over the table documents.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before kept. Run the whole pipeline with `run(spark, data_dir)`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.decontamination import drop_contaminated
from tripstar.llm.exact_copies import drop_exact_copies
from tripstar.llm.language_id import identify_languages, learn_profiles, lowest_scores
from tripstar.llm.near_duplicates import drop_near_duplicates
from tripstar.llm.piece_tokens import encode_texts
from tripstar.llm.queries import piece_vocabulary, read_table
from tripstar.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages, with that language in `lang`.

    Texts that are NULL, without a letter or too far from all labelled languages
    go. If no document has a label, there is no language to compare with, and all
    texts with a letter stay as they are.
    """
    profiles = learn_profiles(docs)
    lowest = lowest_scores(docs, profiles) if profiles else {}
    if not lowest:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, profiles, lang_col="_lang", score_col="_score")
    near = reduce(or_, ((F.col("_lang") == lang) & (F.col("_score") >= score) for lang, score in lowest.items()))
    return judged.where(near).withColumn("lang", F.col("_lang")).select(*docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, that with the largest id."""
    return drop_exact_copies(spark, docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by a similarity of 0.75 or more, that with the smallest id."""
    return drop_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece tokens of every document that is left."""
    encoded = encode_texts(docs.select("doc_id", "source", "lang", "text"), piece_vocabulary())
    return encoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("piece tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each one's result stored as the next one's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
