"""Words, rolling word hashes and case folding shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of UTF-8 text to a lower-cased letter, a digit or a byte of a non-ASCII character; all others to a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_MAX_CACHED_WORDS = 300_000


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it is; NULL as empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, LOWER))


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, A-Z lower-cased, in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but space and the controls 9 to 13, A-Z lower-cased, in UTF-8."""
    return (text or "").encode().lower().split()


class WordHashes(dict):
    """64-bit hashes of words, remembered between documents up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def gram_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """The 64-bit hash of every run of k words, by the position of its first word."""
    n = len(word_hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    grams = word_hashes[:n].copy()
    for j in range(1, k):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += word_hashes[j:j + n]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    return grams


def lists_of(arrays: list[np.ndarray], dtype) -> pa.LargeListArray | pa.ListArray:
    """An Arrow list column with one array per row."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays).astype(dtype, copy=False) if arrays else np.empty(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text column stays near `most_bytes`, so long texts fit in memory."""
    for batch in batches:
        parts = max(1, -(-batch.column(column).nbytes // most_bytes))
        step = max(1, -(-batch.num_rows // parts))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
