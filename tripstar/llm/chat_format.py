"""Conversations as training texts, with the places of their turns and of the text to learn.

A template is any function from a list of turns, each (role, text), to a string.
It is not looked into. Successive prefixes of a conversation are rendered, and
what each turn adds to the output before it is that turn's span. A template that
changes earlier output when a turn is added is found in the same way. Where the
text lies within a span is found by rendering the turn with two other texts:
what stays the same before and after them belongs to the template.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_PLACES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_NEW = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("turn_spans", _PLACES),
                     T.StructField("loss_spans", _PLACES), T.StructField("rewritten_at", T.LongType())])
_BATCH_CHARS = 4_000_000


# ---- the template of this library ----

_CONTROL = re.compile(r"\\*(?:### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
_MARKED_TURN = re.compile(r"### (.*)\n((?s:.*?))\n</turn>\n")


def escape(text: str) -> str:
    """The text with one backslash more before every control string, so that none stands alone."""
    return _CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=4096)
def marked_turn(role: str, text: str) -> str:
    """A turn between its header line and its end line."""
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"### {role}\n{escape(text)}\n</turn>\n"


def marked_turns(turns: list[Turn]) -> str:
    """The template: all turns, each marked."""
    return "".join([marked_turn(role, text) for role, text in turns])


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that a text made by `marked_turns` holds."""
    role = lambda written: re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], written)
    return [(role(found[1]), unescape(found[2])) for found in _MARKED_TURN.finditer(formatted)]


# ---- any template ----

def text_place(template: Template, before: list[Turn], role: str, output: str, longer: str) -> tuple[int, int]:
    """Where the text of the last turn lies in longer, which goes on from output."""
    a, b = template([*before, (role, "a")]), template([*before, (role, "b")])
    known = len(output) if a.startswith(output) and b.startswith(output) else 0
    a, b = a[known:], b[known:]
    return known + len(commonprefix([a, b])), len(longer) - len(commonprefix([a[::-1], b[::-1]]))


def render(template: Template, turns: list[Turn], learned_roles: tuple[str, ...]) -> tuple:
    """The whole text, the span of each turn, the spans of learned texts, and the first turn that changes earlier output."""
    output, spans, learned = template([]), [], []
    for i, turn in enumerate(turns):
        longer = template(turns[:i + 1])
        if not longer.startswith(output):
            return template(turns), None, None, i
        spans.append((len(output), len(longer)))
        if turn[0] in learned_roles:
            learned.append(text_place(template, turns[:i], turn[0], output, longer))
        output = longer
    return output, spans, learned, None


def format_conversations(turns: DataFrame, template: Template = marked_turns, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its id, formatted, turn_spans, loss_spans and rewritten_at.

    Turns are ordered by number, then role, then text, NULL first; repeated
    rows are turns of their own. NULL roles and texts count as empty. Spans are
    character positions in formatted, ends excluded; loss_spans holds the texts
    of the learned roles without what the template puts around them. If adding
    a turn changes earlier output, rewritten_at is that turn's place from 0 and
    both spans are NULL: such a text can't be learned from turn by turn. Turns
    without an id form one conversation. Other columns are left out. An empty
    table gives no rows.

    A conversation becomes one text, so it has to fit in a row; its rendering
    takes time in proportion to its length times its number of turns.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = turns.groupBy(F.col(conv_col)).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text")))).alias("turns"))
    schema = T.StructType([ordered.schema[conv_col], *_NEW])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            places = lambda k: pa.array([None if r[k] is None else [{"start": a, "end": b} for a, b in r[k]] for r in rows], spans)
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], key_type), pa.array([r[1] for r in rows], pa.string()),
                                               places(2), places(3), pa.array([r[4] for r in rows], pa.int64())], schema.names)

        for batch in batches:
            key_type, rows, size = batch.column(0).type, [], 0
            for key, said in zip(batch.column(0), batch.column(1)):
                rows.append((key.as_py(), *render(template, [(t["role"], t["text"]) for t in said.as_py()], learned_roles)))
                size += len(rows[-1][1])
                if size > _BATCH_CHARS:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return ordered.mapInArrow(write, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Every row of formatted conversations with the turns read back and the learned text.

    turns holds role and text of each turn, loss_text the texts at loss_spans
    without escapes, one after another. It reads the output of `marked_turns`.
    """
    formatted = formatted.drop("turns", "loss_text")
    said = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType([*formatted.schema, T.StructField("turns", said), T.StructField("loss_text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_marked_turns(text)] for text in texts]
            learned = ["".join([unescape(text[s["start"]:s["end"]]) for s in spans or ()])
                       for text, spans in zip(texts, batch.column("loss_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind), pa.array(learned, pa.string())], schema.names)

    return formatted.mapInArrow(read, schema)


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Numbers and digests of what formatted conversations hold, read back from their texts."""
    found = read_conversations(formatted)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(conv_col, F.size("turns").cast("long").alias("n_turns"), digest(written).alias("turns_sha256"),
                        F.char_length("loss_text").cast("long").alias("loss_chars"), digest(F.col("loss_text")).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
