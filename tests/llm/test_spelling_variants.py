"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from tripstar.llm import spelling_variants as sv


def near(a, b):
    """Whether two different words differ in one inserted, deleted or replaced character."""
    short, long = sorted((a, b), key=len)
    i = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return a != b and (len(long) - len(short) == 1 and short[i:] == long[i + 1:]
                       or len(long) == len(short) and short[i + 1:] == long[i + 1:])


def compare_all(counts):
    forms, rows = {}, []
    for word, n in counts.items():
        others = sorted([(-m, w) for w, m in counts.items() if near(word, w)])
        best = (others[0][1], -others[0][0]) if others and -others[0][0] >= 10 * n else (None, None)
        forms[word] = best[0]
        rows.append([word, best[0], None, n, len(others), best[1]])
    for row in rows:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("block_words", [3, 40, 200_000])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(sv, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(sv, "BORDER_SAMPLE", 2)
    rng = random.Random(block_words)
    words = {"".join(rng.choice("aabé🙂") for _ in range(rng.randint(1, 6))) for _ in range(350)} | {"x" * 3000, "x" * 3001}
    counts = {w: 10 ** rng.randint(0, 4) for w in words}
    rows = list(counts.items()) + [(None, 5), ("zero", 0)]
    found = sv.group_variants(spark, spark.createDataFrame(rows, "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=repr) == compare_all(counts)


def test_nodes_have_one_name_in_all_blocks():
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 7))) for _ in range(500)})
    borders = sorted(rng.sample(words, 12))
    names = {}
    for block in range(len(borders) + 1):
        own = [w for w in words if sv.bisect_right(borders, w) == block]
        for word, path in zip(own, sv.number_nodes(own, block, borders)):
            assert len(path) == len(word) + 1
            for depth, node in enumerate(path):
                assert names.setdefault((depth, node), word[:depth]) == word[:depth]
                assert names.setdefault(word[:depth], node) == node


def test_words_of_texts(spark):
    texts = ["Receive receive, RECEIVE; " * 10 + "recieve receve receve", None, "", "Été×÷ÿ naïveté漢naïveté", "short short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r["word"]: r["n"] for r in sv.count_words(docs).collect()} == {
        "receive": 30, "recieve": 1, "receve": 2, "Été×÷ÿ": 1, "naïveté": 2, "short": 2}
    assert [tuple(r) for r in sv.text_variants(spark, docs).orderBy("word").collect()] == [
        ("naïveté", None, "naïveté", 2, 0, None), ("receive", None, "receive", 30, 0, None)]
    assert sv.text_variants(spark, docs.limit(0)).collect() == []
