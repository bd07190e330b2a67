"""Licence names, notices and whole licence texts in documents, found by diagonal voting.

The hash of every pair of consecutive words (for whole licence texts, of every
four) is joined with its positions in the templates. A match votes for a diagonal: the document
position minus the template position, which is where the template would
begin. Neighbouring diagonals are merged, so notices with a few words more or
less stay whole, and the words of each span with enough votes are compared
with the template. Where several licence texts fit the same words, such as two
versions of one licence, the one that explains most of them counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.tables import measured
from tripstar.llm.text import WordHashes, alnum_words, gram_hashes, lists_of, small_batches
from tripstar.session import stored

SHIFT = 4          # diagonals of one notice are at most so far from the next; in a text, a twentieth of its words
LEAST_VOTES = 8    # of a diagonal of a whole text; other licences share shorter phrases with it
LEAST_ALIKE = 0.7  # of a notice's words, to count as found


@dataclass(frozen=True)
class Template:
    """A licence's name, which must stand word for word, or a notice or whole text, which may differ a little."""

    label: str
    text: str
    exact: bool
    gram: int = 2  # consecutive words that are looked up together

    @cached_property
    def words(self) -> list[bytes]:
        return alnum_words(self.text)

    @property
    def whole(self) -> bool:
        return self.gram > 2

    def alike(self, words: list[bytes]) -> float:
        """How much of the template the words repeat, from 0 to 1."""
        if self.exact:
            return float(words == self.words)
        if not self.whole:
            return SequenceMatcher(None, self.words, words, autojunk=False).ratio()
        grams = {tuple(words[i:i + self.gram]) for i in range(len(words) - self.gram + 1)}
        found = np.zeros(len(self.words), bool)
        for i in range(len(self.words) - self.gram + 1):
            if tuple(self.words[i:i + self.gram]) in grams:
                found[i:i + self.gram] = True
        return float(found.mean())


def read_license_texts(folder: str | Path = Path(__file__).parent / "license_texts") -> tuple[Template, ...]:
    """A template for every .txt file of a folder, labelled with the file's name; by default, common licences."""
    texts = (Template(path.stem, path.read_text(encoding="utf-8"), False, gram=4) for path in sorted(Path(folder).glob("*.txt")))
    return tuple(t for t in texts if len(t.words) >= t.gram)


NAMES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
#: Opening or characteristic sentences of well-known licences.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction", False),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met", False),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU General Public License as published by the Free Software Foundation", False),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
             "except in compliance with the License", False),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", False),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
             "fee is hereby granted", False),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", False),
)
PLACES = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("exact", T.BooleanType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("alike", T.DoubleType())]))


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(gram, template, place) for every run of words that is looked up, of every template."""
    hashes = WordHashes()
    rows = [(int(g), t, i) for t, template in enumerate(templates)
            for i, g in enumerate(gram_hashes(hashes.of(template.words), template.gram).view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, place int")


def vote(spark: SparkSession, texts: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """(_key, spans) of the texts in which a template has enough votes; texts has _key and text."""
    def gram_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches, "text"):
            words = [hashes.of(alnum_words(t)) for t in batch.column("text").to_pylist()]
            for gram in lengths:
                grams = lists_of([gram_hashes(w, gram).view(np.int64) for w in words], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("_key"), grams], ["_key", "grams"])

    lengths = sorted({t.gram for t in templates})
    of_template = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("template") + 1)
    size = of_template([len(t.words) - t.gram + 1 for t in templates])
    exact = of_template([t.exact for t in templates])
    shift = of_template([max(SHIFT, len(t.words) // 20) if t.whole else SHIFT for t in templates])
    diagonals = texts.mapInArrow(gram_lists, "_key long, grams array<long>") \
        .withColumn("_row", F.monotonically_increasing_id()) \
        .select("_key", "_row", F.posexplode("grams").alias("at", "gram")) \
        .join(F.broadcast(template_grams(spark, templates)), "gram") \
        .groupBy("_key", "_row", "template", (F.col("at") - F.col("place")).alias("diagonal")) \
        .agg(F.count("*").alias("votes"), F.min("at").alias("start"), (F.max("at") + of_template([t.gram for t in templates])).alias("end"))
    of_text = Window.partitionBy("_key", "_row", "template").orderBy("diagonal")
    least = of_template([min(LEAST_VOTES, len(t.words) - t.gram + 1) if t.whole else 1 for t in templates])
    before = F.lag("diagonal").over(of_text)
    apart = exact | before.isNull() | (F.col("diagonal") - before > shift)
    return diagonals.where(F.col("votes") >= least).withColumn("group", F.sum(apart.cast("int")).over(of_text)) \
        .groupBy("_key", "_row", "template", "group") \
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end")) \
        .where(F.col("votes") >= F.when(exact, size).otherwise(size * LEAST_ALIKE / 2)) \
        .groupBy("_key").agg(F.collect_set(F.struct("template", "start", "end")).alias("spans"))


def best_texts(places: list[tuple[Template, dict]]) -> list[dict]:
    """The places without those of whole texts that overlap by half with a text which explains more words."""
    explained = lambda p: (p[1]["alike"] * len(p[0].words), p[1]["alike"])
    shared = lambda a, b: min(a["end"], b["end"]) - max(a["start"], b["start"])
    shorter = lambda a, b: min(a["end"] - a["start"], b["end"] - b["start"])
    kept = [place for template, place in places if not template.whole]
    texts = []
    for _, place in sorted((p for p in places if p[0].whole), key=explained, reverse=True):
        if all(2 * shared(place, t) < shorter(place, t) for t in texts):
            texts.append(place)
    return kept + texts


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", places_col: str = "licenses") -> DataFrame:
    """Every row of docs with n_words and the places of licence templates, in place of the text.

    Without templates, these are the names and notices above and the common licence texts.
    A place has the template's label, whether it is exact, its first word and
    the word after its last, and how alike the words are (1 for exact ones).
    NULL texts have no words. Repeated rows have the same places each. Columns
    named like the new ones are replaced; others pass through.
    """
    spark = docs.sparkSession
    templates = NAMES + NOTICES + read_license_texts() if templates is None else templates
    docs = docs.drop(*({"n_words", places_col} - {text_col}))
    keyed = docs.withColumn("_key", F.xxhash64(id_col, text_col))
    spans = stored(spark, vote(spark, keyed.select("_key", F.col(text_col).alias("text")), templates), "license-spans")
    kept = [f for f in docs.schema if f.name != text_col]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField(places_col, PLACES)])
    places_type = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int32()),
                                      ("end", pa.int32()), ("alike", pa.float64())]))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            counts, found = [], []
            for text, marked in zip(batch.column(text_col).to_pylist(), batch.column("spans").to_pylist()):
                words, places = alnum_words(text), []
                for span in marked or ():
                    template = templates[span["template"]]
                    alike = template.alike(words[span["start"]:span["end"]])
                    if alike >= LEAST_ALIKE:
                        places.append((template, {"label": template.label, "exact": template.exact, "start": span["start"],
                                                  "end": span["end"], "alike": alike}))
                counts.append(len(words))
                found.append(sorted(best_texts(places), key=lambda p: (p["start"], p["end"], p["label"])))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(counts, pa.int64()),
                                              pa.array(found, places_type)], schema.names)

    return keyed.join(measured(spans), "_key", "left").drop("_key").mapInArrow(verify, schema)
