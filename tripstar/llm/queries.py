"""The corpus operators applied to the tables documents, benchmark and pages of a data folder.

Each function takes a session and the folder and returns one row per document
or page; texts and lists that operators give are reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import decontamination, license_scan, url_filter
from tripstar.llm.exact_copies import mark_exact_copies
from tripstar.llm.fill_in_middle import fill_in_middle, restored_text
from tripstar.llm.language_id import identify_languages, learn_profiles
from tripstar.llm.main_text import extract_main_text
from tripstar.llm.near_duplicates import near_duplicate_components
from tripstar.llm.piece_tokens import decode_ids, encode_texts, read_vocabulary
from tripstar.llm.secret_scan import scan_secrets
from tripstar.llm.text import lower_ascii

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_vocabulary() -> tuple:
    """The piece vocabulary of the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest(lower_ascii(F.col("text"))).alias("text_sha256"))
    return mark_exact_copies(spark, docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece tokens, and the digest of the text they decode to."""
    vocabulary = piece_vocabulary()
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                         digest(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"))
    return decode_ids(ids, vocabulary) \
        .select("doc_id", "n_tokens", "ids_sha256", digest(F.col("decoded")).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles of the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), profiles) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


#: Sections of sites that are taken or left as a whole.
SITE_RULES = tuple(url_filter.host_rule(address, verdict) for address, verdict in (
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules on sites, then by junk words in the host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, SITE_RULES + url_filter.JUNK_HOSTS)
    site_rule = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site_rule.alias("rule"), "verdict", F.col("rule").alias("matched"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        digest(written(base)).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they come from."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        digest(F.concat_ws(",", "hit_items")).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return near_duplicate_components(spark, read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = license_scan.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.filter("licenses", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    starts = F.transform(names, lambda p: p["start"].cast("long"))
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["alike"])), F.lit(0.0)).alias("score"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for learning to fill in its middle, and the text restored from that."""
    made = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("output")).alias("output_sha256"),
                       digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
