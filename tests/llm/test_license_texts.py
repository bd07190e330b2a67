"""Whole licence texts with changed words, and names against a search with regular expressions."""

from __future__ import annotations

import random
import re

from tripstar.llm.license_scan import NAMES, find_licenses, read_license_texts


def _labels(row):
    return {p["label"] for p in row["licenses"] if not p["exact"] and p["end"] - p["start"] > 60}


def test_texts_with_changed_words_are_told_apart(spark):
    """Made-up variants: one word in forty is replaced, and a copyright line or a comment sign stands between lines."""
    rng = random.Random(4)
    texts = read_license_texts()
    rows = []
    for i, template in enumerate(texts):
        lines = [" ".join("changed" if rng.random() < 1 / 40 else w for w in line.split()) for line in template.text.splitlines()]
        rows.append((i, "Some words before.\n" + "\n# ".join(lines) + "\nand after it"))
    rows += [(100, " ".join(texts[i].text for i in (0, 1, 2))), (101, "the terms and conditions of the license " * 20_000)]
    found = {r["doc_id"]: _labels(r) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i] for i in range(len(texts))} == {i: {t.label} for i, t in enumerate(texts)}
    assert found[100] == {t.label for t in texts[:3]}
    assert found[101] == set()


def test_own_texts_are_read_from_a_folder(spark, tmp_path):
    text = " ".join(f"clause{i}" for i in range(100))
    (tmp_path / "house-rules.txt").write_text(text)
    (tmp_path / "empty.txt").write_text("")
    docs = spark.createDataFrame([(1, text.upper()), (2, text[:400]), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: _labels(r) for r in find_licenses(docs, read_license_texts(tmp_path)).collect()}
    assert found == {1: {"house-rules"}, 2: set(), 3: set()}
    assert find_licenses(docs.limit(0)).count() == 0


def test_names_equal_a_plain_search(spark):
    """Made-up texts of few words, so that names stand next to and inside each other."""
    rng = random.Random(6)
    words = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ", "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    want = {}
    for i, text in enumerate(texts):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        want[i] = sorted((at, t.label) for t in NAMES for at in range(len(tokens))
                         if " ".join(tokens[at:at + len(t.text.split())]) == t.text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: sorted((p["start"], p["label"]) for p in r["licenses"] if p["exact"]) for r in find_licenses(docs).collect()}
    assert got == want
