"""Exact and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import random

import pytest

from tripstar.llm import near_duplicates
from tripstar.llm.exact_copies import drop_exact_copies, mark_exact_copies
from tripstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_components

DOCS = "doc_id long, text string, kept string, source string"


def _docs(spark, texts):
    """Documents with a column whose name clashes with a new one."""
    return spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], DOCS)


def test_equal_texts_are_found_at_every_depth(spark):
    long = "é" * 40 + "x" * 3000
    texts = ["Aa", "aA", "aÀ", "aà", "", None, long, long.upper().replace("É", "é"), long + "y", long[:-1] + "y",
             long, "alone", "x" * 70, "x" * 69 + "y"]
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(fold(text), []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in mark_exact_copies(spark, _docs(spark, texts)).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_repeated_rows_without_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(None, "same"), (None, "same"), (7, "b"), (7, "b"), (7, "c")], "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_copies(spark, docs).collect()), key=str) == [(7, "b"), (7, "c"), (None, "same")]
    assert drop_exact_copies(spark, docs.limit(0)).count() == 0


def _components(texts):
    """Smallest reachable position by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    found = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    found[i] = found[j] = min(found[i], found[j])
    return found, [len(s) for s in sets]


@pytest.fixture(scope="module")
def edited_texts():
    """Made-up texts: chains of edits, a passage that all share, short, empty and repeated ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(30)]
    texts = ["", None, "one two", "One  two", "one two three"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(20, 150))] + passage
        for _ in range(4):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = "edited"
    return texts


def test_components_equal_all_pairs(spark, edited_texts, monkeypatch):
    found, sizes = _components(edited_texts)
    docs = _docs(spark, edited_texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(spark, docs).collect()}
    assert got == {i: (sizes[i], c) for i, c in enumerate(found)}
    assert len(set(found)) < len(found) - 10
    whole = near_duplicate_components(spark, docs, sketched=False).collect()
    assert {r["doc_id"]: r["component_id"] for r in whole} == dict(enumerate(found))
    monkeypatch.setattr("tripstar.llm.near_duplicates.CELL_SHINGLES", 150)  # clusters are compared in parts
    kept = {r["doc_id"] for r in drop_near_duplicates(spark, docs).collect()}
    assert kept == {i for i, c in enumerate(found) if i == c}


def test_large_groups_of_copies_and_shared_passages(spark, monkeypatch):
    """Made-up texts: copies of one text with up to a fifth of it replaced, and texts half of which is one passage."""
    rng = random.Random(8)
    fresh = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    base, passage = fresh(100), fresh(60)
    texts = []
    for _ in range(60):
        cut = rng.randrange(0, 22)
        texts.append(" ".join(fresh(cut) + base[cut:]))
        texts.append(" ".join(passage + fresh(55)))
    found, _ = _components(texts)
    monkeypatch.setattr("tripstar.llm.near_duplicates.CELL_SHINGLES", 1500)
    compared = []
    real = near_duplicates.link_cells
    monkeypatch.setattr(near_duplicates, "link_cells",
                        lambda spark, docs, cells: compared.append(cells) or real(spark, docs, cells))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_components(spark, _docs(spark, texts)).collect()}
    assert got == dict(enumerate(found))
    assert found.count(0) > 30
    met = {r["node"] for cells in compared for r in cells.collect()}
    assert not any(node % 2 for node in met)  # texts that only share the passage are never compared


def test_no_documents_have_no_components(spark):
    assert near_duplicate_components(spark, _docs(spark, ["a"]).limit(0)).count() == 0
