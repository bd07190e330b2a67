"""Fill-in-middle training texts: a text is cut in three, and its middle is moved to the end.

Cuts are drawn in characters, but texts are UTF-8. All texts of a batch are
viewed as one array of 64-bit words. In every word, the bytes that end a
character are marked by arithmetic on the whole word and counted; a search in
the running counts finds the word that holds a cut, and the counts of its eight
bytes, again in one word, give the byte. No text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from re import escape
from struct import unpack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.text import small_batches

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_LOW, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_NEW = T.StructType([T.StructField("n_chars", T.LongType()), T.StructField("form", T.StringType()),
                     T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                     T.StructField("output", T.StringType())])


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, NULL as empty, and the places where each starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]], places - places[0]


class CharacterIndex:
    """Ranks and places of characters in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, np.uint64)
        words.view(np.uint8)[:len(data)] = data
        continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & _LOW
        after = continues >> np.uint64(8)
        after[:-1] |= continues[1:] << np.uint64(56)
        self.ends = after ^ _LOW  # a byte ends a character unless the next one continues it
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many characters end before each byte place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        earlier = self.ends[word] & ((np.uint64(1) << (np.uint64(8) * byte)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(earlier)

    def place(self, ranks: np.ndarray) -> np.ndarray:
        """The byte place right after the character of each rank, counted from 1; 0 for rank 0."""
        word = np.maximum(np.searchsorted(self.before, ranks, side="left") - 1, 0)
        wanted = (ranks - self.before[word]).astype(np.uint64)
        up_to = self.ends[word] * _LOW  # each byte: the characters that end in the word up to it
        reached = ((up_to | _HIGH) - wanted * _LOW) & _HIGH
        return np.where(ranks > 0, 8 * word + 9 - np.bitwise_count(reached), 0)


def draws(seed: int, key) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on the seed and the row's id alone."""
    return unpack(">4I", sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Every row of docs with n_chars, form, prefix_chars, middle_chars and output.

    Both cuts are drawn evenly from all places between characters, the ends
    included, so parts may be empty. form is 'psm' (prefix, suffix, middle),
    'spm' (suffix first) or 'plain', where output is the text itself and the two
    lengths are NULL: for about plain_percent of the rows, for empty and NULL
    texts and for texts that contain a sentinel. The choices depend on seed and
    id only, so repeated rows give the same output. Columns named like the new
    ones are replaced. An empty table gives no rows.
    """
    docs = docs.drop(*_NEW.names)
    schema = T.StructType([*docs.schema, *_NEW])
    marks = [s.encode() for s in sentinels]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            data, offsets = utf8_buffer(batch.column(text_col))
            index, raw = CharacterIndex(data), data.tobytes()
            first = index.rank(offsets[:-1])
            lengths = index.rank(offsets[1:]) - first
            drawn = np.array([draws(seed, key) for key in batch.column(id_col).to_pylist()], np.int64).reshape(-1, 4)
            cuts = np.sort(drawn[:, :2] % (lengths[:, None] + 1), axis=1)
            places = np.where(cuts > 0, index.place(first[:, None] + cuts), offsets[:-1, None])
            forms, outputs = [], []
            for i, (low, high) in enumerate(places.tolist()):
                start, end = int(offsets[i]), int(offsets[i + 1])
                text = raw[start:end]
                prefix, middle, suffix = raw[start:low], raw[low:high], raw[high:end]
                if not text or drawn[i, 2] % 100 >= 100 - plain_percent or any(mark in text for mark in marks):
                    forms.append(PLAIN)
                    outputs.append(text)
                elif drawn[i, 3] % 100 < suffix_first_percent:
                    forms.append(SUFFIX_FIRST)
                    outputs.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
                else:
                    forms.append(PREFIX_FIRST)
                    outputs.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
            plain = np.array([form == PLAIN for form in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(cuts[:, 0], pa.int64(), mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
                 pa.array(outputs, pa.binary()).cast(pa.string())], schema.names)

    return docs.mapInArrow(arrange, schema)


def restored_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original text of an arranged one."""
    parts = F.split(output, "|".join(escape(s) for s in sentinels), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2))) \
        .when(form == SUFFIX_FIRST, F.concat(part(2), part(3), part(1))).otherwise(output)
