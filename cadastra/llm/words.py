"""Words of texts: as SQL expressions, and as numpy arrays inside tasks.

A word is a run of ASCII letters, digits or any non-ASCII characters, after
lower-casing A to Z only.  In UTF-8 every byte of a non-ASCII character is
0x80 or more, so the array version finds the same words from bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Texts are tokenised in blocks of about so many bytes; one longer text is
#: a block of its own.
BLOCK_BYTES = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_TO_SPACES = np.where(_IS_WORD[_LOWER], _LOWER, ord(" ")).astype(np.uint8).tobytes()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: Column) -> Column:
    """The words of a text as an array of strings; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def split_words(text: str | None) -> list[bytes]:
    """The words of one text, in UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_SPACES).split()


@dataclass
class Words:
    """Every word of a block of texts, in order: the index of its text and a
    64-bit hash; ``first[i]:first[i + 1]`` are the words of text ``i``."""

    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def only(self, texts: np.ndarray) -> Words:
        """The words of some texts, numbered anew; ``texts`` is a mask."""
        kept = texts[self.text]
        first = np.concatenate([[0], np.cumsum(np.diff(self.first)[texts])])
        return Words((np.cumsum(texts) - 1)[self.text[kept]], self.hash[kept], first)

    def shingles(self, n: int) -> Words:
        """Hashes of every run of ``n`` words; a text of fewer words, but not
        none, has one shingle of all its words."""
        counts = np.diff(self.first)
        sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(sizes)])
        text = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(first[-1]) - first[text] + self.first[text]
        end = self.first[text + 1]
        h = np.zeros(len(start), dtype=np.uint64)
        padded = np.concatenate([self.hash, np.zeros(n, dtype=np.uint64)])
        for k in range(n):
            word = np.where(start + k < end, padded[start + k], np.uint64(k))
            h = mix(h * _BASE + word)
        return Words(text, h, first)


def tokenise(texts: list[str | None]) -> Words:
    """The words of ``texts``; NULL has none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)]
    ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, dtype=np.int64)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(ends, start, side="right")
    first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(parts)))]).astype(np.int64)
    if not len(start):
        return Words(text, np.zeros(0, dtype=np.uint64), first)
    length = end - start
    letters = data[inside].astype(np.uint64)
    begins = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(len(letters)) - np.repeat(begins, length)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length.max(), _BASE)]))
    return Words(text, mix(np.add.reduceat((letters + np.uint64(1)) * powers[place], begins)), first)


def blocks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Record batches cut so that each holds about ``BLOCK_BYTES`` of text at
    most, each with its texts; a longer text comes alone."""
    for batch in batches:
        texts = batch.column(text).to_pylist()
        begin = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t or "") > BLOCK_BYTES:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(t or "") + 1
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
