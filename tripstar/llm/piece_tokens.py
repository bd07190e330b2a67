"""Encoding texts with a merge-type piece vocabulary, and decoding token ids.

The merge rule (join the best-ranked adjacent pair until none is left) is
followed without merging: one Aho-Corasick pass finds every piece that starts
at each position, the longest is tried first, and it is taken if it stays
apart from the token before it when the two are merged anew. A position from
which no continuation works is marked in a bit field and never tried again.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripstar.llm.text import lists_of, small_batches

SPACE = "▁"  # stands for a space inside pieces
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_LETTER = "A-Za-zÀ-ɏ"
_WORD_OR_SIGNS = re.compile(f"{SPACE}*[{_LETTER}]+|{SPACE}*[^{_LETTER}{SPACE}\n]+|{SPACE}+|\n")
_LETTER_BY_SIGN = re.compile(f"[{_LETTER}][^{_LETTER}{SPACE}]|[^{_LETTER}{SPACE}][{_LETTER}]")
_MAX_CACHED = 200_000  # about 50 MB
_MAX_CACHED_CHARS = 64
_SHORT = 64  # characters that are merged without a queue
_NO_PIECE = float("-inf")
_MAX_CACHED_PAIRS = 300_000  # about 70 MB

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def read_vocabulary(model_path: str) -> tuple[tuple[str, float, str], ...]:
    """(piece, score, kind) by id, of a model without text normalisation; kind is piece, byte or other."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    kind = lambda i: "byte" if model.is_byte(i) else \
        "other" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "piece"
    return tuple((model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size()))


class PairsApart(dict):
    """Whether merging the joined text of two pieces gives these two again, by pair."""

    def __init__(self, encoder: "PieceEncoder"):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[str, str]) -> bool:
        apart = self[pair] = self.encoder.merge("".join(pair)) == list(pair)
        return apart


class PieceEncoder(dict):
    """Token ids of chunks of text; a dict of the chunks seen before, up to a bound."""

    def __init__(self, vocabulary: tuple[tuple[str, float, str], ...]):
        super().__init__()
        self.ids = {p: i for i, (p, _, kind) in enumerate(vocabulary) if kind == "piece"}
        self.scores = {p: s for p, s, kind in vocabulary if kind == "piece"}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(vocabulary) if kind == "byte"}
        self.unknown = next(i for i, (_, _, kind) in enumerate(vocabulary) if kind == "other")
        # Texts fall into chunks before runs of spaces and around line ends, unless a piece spans such a place.
        self.whole = any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids)
        # Words fall apart from the signs around them too, unless a piece has both.
        self.chunks = (_CHUNK if any(map(_LETTER_BY_SIGN.search, self.ids)) else _WORD_OR_SIGNS).findall
        self.apart = PairsApart(self)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None)
                        for p in self.ids}
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, len(piece))
        self.pieces.make_automaton()

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text with a leading space added; none for NULL or empty text."""
        if not text:
            return []
        if len(self) > _MAX_CACHED:
            self.clear()
        if len(self.apart) > _MAX_CACHED_PAIRS:
            self.apart.clear()
        text = SPACE + text.replace(" ", SPACE)
        if self.whole:
            return list(self._encode(text))
        return list(chain.from_iterable(map(self.__getitem__, self.chunks(text))))

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = self._encode(chunk)
        if len(chunk) <= _MAX_CACHED_CHARS:
            self[chunk] = ids
        return ids

    def _encode(self, chunk: str) -> tuple[int, ...]:
        # Runs of spaces have pieces of equal rank, so their merges depend on the order and are replayed.
        pieces = self.merge(chunk) if SPACE * 2 in chunk else self.backtrack(chunk)
        try:
            return tuple(map(self.ids.__getitem__, pieces))
        except KeyError:  # characters outside the vocabulary
            return tuple(i for p in pieces for i in ([self.ids[p]] if p in self.ids else
                                                     [self.byte_ids.get(b, self.unknown) for b in p.encode()]))

    def backtrack(self, chunk: str) -> list[str]:
        """The pieces into which merging would turn the chunk, found from left to right."""
        longest = [1] * len(chunk)                  # an unknown character stands alone
        for last, length in self.pieces.iter(chunk):
            longest[last - length + 1] = length     # ends come in order, so the longest remains
        failed = 0                                  # bit i: nothing that fits starts at i
        taken: list[str] = []
        apart, at, piece = self.apart, 0, chunk[:longest[0]]
        while True:
            while piece and (failed and failed >> at + len(piece) & 1 or taken and not apart[taken[-1], piece]):
                piece = self.shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == len(chunk):
                    return taken
                piece = chunk[at:at + longest[at]]
            else:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)

    def merge(self, text: str) -> list[str]:
        """The merge rule itself: join the best-ranked pair, the leftmost of equals, until none is a piece."""
        return self._merge_short(text) if len(text) <= _SHORT else self._merge_long(text)

    def _merge_short(self, text: str) -> list[str]:
        """By looking through the scores of all pairs each time, which is quickest for few."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NO_PIECE:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NO_PIECE)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NO_PIECE)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """By a queue of pairs, for runs of any length."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (joined := parts[i] + parts[j]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], i, j, joined))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, joined = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]


@lru_cache(maxsize=1)
def _encoder(vocabulary: tuple) -> PieceEncoder:
    """One encoder for all tasks of a worker process, with what it remembers."""
    return PieceEncoder(vocabulary)


class PieceDecoder:
    """Texts of token ids: pieces with spaces restored, bytes joined to characters.

    The space that encoding puts before a text is removed again if a piece brings it.
    """

    def __init__(self, vocabulary: tuple[tuple[str, float, str], ...]):
        self.surface = [bytes([int(p[3:5], 16)]) if kind == "byte" else
                        p.replace(SPACE, " ").encode() if kind == "piece" else
                        " ⁇ ".encode() if p == "<unk>" else b"" for p, _, kind in vocabulary]
        self.spaced = {i for i, (p, _, kind) in enumerate(vocabulary) if kind == "piece" and p[0] == SPACE}
        self.silent = {i for i, text in enumerate(self.surface) if not text}

    def decode(self, ids: list[int]) -> str:
        if self.silent.isdisjoint(ids):
            runs = [ids]
        else:  # bytes on two sides of a silent token form no character
            runs = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        texts = [b"".join(map(self.surface.__getitem__, run)) for run in runs]
        if runs and runs[0] and runs[0][0] in self.spaced:
            texts[0] = texts[0][1:]
        return "".join(text.decode("utf-8", "each_byte") for text in texts)


def encode_texts(docs: DataFrame, vocabulary: tuple[tuple[str, float, str], ...], text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Every row of docs with the token ids of its whole text, without begin or end ids.

    NULL and empty texts have no ids. Characters outside the vocabulary
    become their UTF-8 byte tokens. Other columns pass through; a column named
    like the new one is replaced.
    """
    docs = docs.drop(ids_col) if ids_col != text_col else docs
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in small_batches(batches, text_col):
            ids = [np.array(encoder.encode(t), np.int32) for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, lists_of(ids, np.int32)],
                                             [*batch.schema.names, ids_col])

    return docs.mapInArrow(encode, T.StructType([*docs.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_ids(tokens: DataFrame, vocabulary: tuple[tuple[str, float, str], ...], ids_col: str = "token_ids",
               text_col: str = "decoded") -> DataFrame:
    """Every row of tokens with the text of its ids; NULL or no ids give empty text.

    Bytes that form no character become U+FFFD each. A column named like the
    new one is replaced.
    """
    tokens = tokens.drop(text_col)
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(shared.value)
        for batch in small_batches(batches, ids_col):
            lists = batch.column(ids_col)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
            texts = [decoder.decode(ids[start:end].tolist()) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text_col])

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema, T.StructField(text_col, T.StringType())]))
