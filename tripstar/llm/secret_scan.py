"""Secrets in texts: passwords and tokens in assignments, access keys, long hexadecimal strings, checked tokens.

One Aho-Corasick pass over a text finds the keywords that secrets begin with.
A regular expression runs only at those places, anchored there. Kinds of
token that carry a checksum are reported only if it is right. Hexadecimal
strings have no keyword; their runs are searched for directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripstar.llm.text import LOWER, UPPER, small_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens of code and package hosts: a prefix, 30 random characters and 6 of checksum.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
KINDS = ("assign", "access", "hex", "checked")
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
#: Digits, then upper-case, then lower-case letters, as the checksums are written.
BASE62 = "0123456789" + UPPER + LOWER
_TO_LOWER = str.maketrans(UPPER, LOWER)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def checksum62(text: str) -> str:
    """The CRC-32 of ASCII text in six digits of base 62."""
    value, digits = crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _holds(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum62(match[1]) == match[2]


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points; matches of one kind do not overlap."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms; places must stay as they are
        lower = text.translate(_TO_LOWER)
    found, free = [("hex", *m.span()) for m in HEX.finditer(text)], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords.iter(lower):
        start = last - length + 1
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _holds(kind, match):
                found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """Every row of docs with the spans of secrets in its whole text, in place of the text.

    NULL and empty texts have none. Other columns pass through; one named like
    the new column is replaced.
    """
    kept = [f for f in docs.schema if f.name not in (text_col, spans_col)]
    schema = T.StructType([*kept, T.StructField(spans_col, SPANS)])
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        for batch in small_batches(batches, text_col):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, keywords)]
                     for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(spans, spans_type)],
                                             schema.names)

    return docs.mapInArrow(scan, schema)
