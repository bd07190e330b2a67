"""Tokens, languages, secrets, passages and licences on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_known_languages
from tripstar.llm import decontamination as dec
from tripstar.llm import secret_scan
from tripstar.llm.language_id import identify_languages, learn_profiles
from tripstar.llm.license_scan import find_licenses
from tripstar.llm.piece_tokens import PieceDecoder, PieceEncoder, decode_ids, encode_texts, read_vocabulary
from tripstar.llm.queries import PIECE_MODEL


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def test_tokens_equal_the_librarys(model_path):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = read_vocabulary(model_path)
    encoder, decoder = PieceEncoder(vocabulary), PieceDecoder(vocabulary)
    rng = random.Random(3)
    texts = ["", " ", "a" * 500, " " * 77 + "x", "<s> <0x41>", "▁a ▁", "\0\r\n\t"]
    texts += ["".join(rng.choice("  aabetionxyz▁é漢\n\t0.ß🙂thinger ") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == library.encode(text)
        assert decoder.decode(ids) == library.decode(ids)


def test_token_columns_make_a_round_trip(spark, model_path):
    vocabulary = read_vocabulary(model_path)
    docs = spark.createDataFrame([(1, "Thé end.\n", [5]), (2, None, None), (3, "", None)], "doc_id long, text string, token_ids array<int>")
    tokens = encode_texts(docs, vocabulary)
    assert {r["doc_id"]: r["decoded"] for r in decode_ids(tokens, vocabulary).collect()} == {1: "Thé end.\n", 2: "", 3: ""}


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 100")
    profiles = learn_profiles(docs.where("doc_id % 5 > 0"))
    judged = identify_languages(docs.where("doc_id % 5 = 0"), profiles).select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged) > 100
    assert all(0 <= r["score"] <= 1 for r in judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the and of")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(odd, profiles).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert learn_profiles(docs.limit(0)) == {}


def test_documents_without_any_language_label_stay(spark):
    texts = ["Some words.", "\u4e2d\u6587", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [0, 1]


def test_texts_in_an_unlabelled_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND length(text) > 30")
    before = docs.groupBy("lang").count().collect()
    kept = keep_known_languages(spark, docs.withColumn("lang", F.expr("nullif(lang, 'de')")), "")
    assert kept.columns == docs.columns
    rows = kept.select("doc_id", F.col("lang").alias("found")).join(docs, "doc_id").select("lang", "found").collect()
    for lang, count in before:
        share = sum(r["lang"] == lang for r in rows) / count
        assert share < 0.1 if lang == "de" else share >= 0.99
    assert sum(r["found"] == r["lang"] for r in rows) >= 0.95 * len(rows)


def test_the_pipeline_gives_the_tokens_of_every_text_that_is_left(spark, data_root, model_path):
    folder = os.path.join(data_root, "odd")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "source", "lang", "token_ids", "n_tokens"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decoded = decode_ids(result, read_vocabulary(model_path)).select("doc_id", "decoded")
    rows = decoded.join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    texts = {r["decoded"] for r in rows}
    assert len(texts) == result.count() > 0.5 * docs.select("text").distinct().count()
    assert {" ".join(r["decoded"].split()) for r in rows} <= {" ".join(r["text"].split()) for r in rows}


def test_secrets_equal_plain_searches():
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey=", " = ", ": ", '"', "abc123XYZ", "AKIA", "ABCDEFGHIJ123456", "İK ſ",
             "0123456789abcdef", " ", "\n", "secret:", "é"]  # made-up credentials
    keywords = secret_scan.keyword_automaton()
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(12))
        expected = [("assign", *m.span()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in secret_scan.ACCESS.finditer(text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(secret_scan.find_secrets(text, keywords)) == sorted(expected)


def test_tokens_with_a_checksum_must_hold_it():
    body = "A1b2C3d4E5" * 3  # a made-up token
    token = f"ghp_{body}{secret_scan.checksum62(body)}"
    keywords = secret_scan.keyword_automaton()
    assert ("checked", 2, 2 + len(token)) in secret_scan.find_secrets(f"x {token} y", keywords)
    assert secret_scan.find_secrets(f"x {token[:-1]}_ y", keywords) == []


def test_passages_in_one_block_or_several(spark, monkeypatch):
    item = " ".join(f"q{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "Short Item"), (2, "Short Item"), (3, None), (4, "!")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Before, {item.upper()} after", 0), (2, " ".join(f"q{i}" for i in range(12)), 0), (3, "a short item; b", 0),
        (4, None, 0), (5, "short item " + "clean " * 99, 0)], "doc_id long, text string, n_words int")
    expected = {1: (22, [(1, 21)], ["1"], True), 2: (12, [], [], False), 3: (4, [(1, 3)], ["2"], True),
                4: (0, [], [], False), 5: (101, [(0, 2)], ["2"], False)}
    for chars in (dec.BLOCK_CHARS, 20):
        monkeypatch.setattr(dec, "BLOCK_CHARS", chars)
        rows = dec.find_passages(docs, benchmark).withColumn("bad", dec.contaminated()).collect()
        assert {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["hit_spans"]], r["hit_items"], r["bad"]) for r in rows} == expected
    assert {r["doc_id"] for r in dec.drop_contaminated(docs, benchmark).collect()} == {2, 4, 5}
    assert {r["doc_id"]: r["text"] for r in dec.cut_passages(docs, benchmark).collect()}[1] == "Before,  after"


def test_license_names_and_changed_notices(spark):
    notice = "redistribution and use in source and binary forms with or without small modification are permitted provided that " \
             "the following conditions are met"
    docs = spark.createDataFrame([
        (1, "CC BY cc-by, MIT License", "x"), (1, "CC BY cc-by, MIT License", "x"), (2, notice, "x"), (3, None, "x"),
        (4, "apache licenses and gnu general public", "x")], "doc_id long, text string, licenses string")
    found = [(r["doc_id"], r["n_words"], [(p["label"], p["exact"], p["start"]) for p in r["licenses"]]) for r in find_licenses(docs).collect()]
    names = [("cc-by", True, 0), ("cc-by", True, 2), ("mit", True, 4)]
    assert sorted(found) == [(1, 6, names), (1, 6, names), (2, 22, [("bsd", False, 0)]), (3, 0, []), (4, 6, [])]
