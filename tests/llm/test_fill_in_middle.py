"""Fill-in-middle texts against cuts made on decoded characters, and back again."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tripstar.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored_text
from tripstar.llm.queries import middle_last_texts

COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]


def by_characters(doc_id, text):
    """The expected row, from slices of the decoded text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", None, None
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", a, b - a


def test_every_character_is_found():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice("aé漢🙂\0\n<") for _ in range(rng.randint(0, 40)))
        index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
        places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
        assert index.place(np.arange(len(text) + 1)).tolist() == places.tolist()
        assert index.rank(places).tolist() == list(range(len(text) + 1))


def test_rows_equal_slices_of_characters(spark, tmp_path):
    folder, rng = str(tmp_path), random.Random(7)
    texts = [None, "", "x", "<P>", "a <M> b", "<", ">P>", "🙂", "é" * 400_000]
    texts += ["".join(rng.choice("ab <>PSMé漢🙂\n") for _ in range(rng.randint(0, 60))) for _ in range(600)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, "<P>", "extra")]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{folder}/documents.parquet")
    found = middle_last_texts(spark, folder)
    assert found.columns == COLUMNS
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        output, form, prefix, middle = by_characters(doc_id, text)
        expected.append((doc_id, len(text or ""), form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}


def test_own_sentinels_and_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "one (.) two three") for i in range(40)], "doc_id long, text string")
    marks = ("(p)", "[s]", "$m$")
    made = fill_in_middle(docs, plain_percent=0, sentinels=marks)
    back = made.select("text", "form", "output", restored_text(made["output"], made["form"], marks).alias("back")).collect()
    assert all(r["back"] == r["text"] != r["output"] for r in back)
    assert fill_in_middle(docs.limit(0)).collect() == []
