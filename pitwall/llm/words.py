"""Words of whole texts as arrays of hashes, computed for many texts at once.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return. Every function takes texts as they arrive in Arrow batches and works
through them in slices of bounded size, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64


def word_count(text: Column) -> Column:
    """Number of words as a Spark expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


IDENTITY = ["id", "no_id", "text_key"]


def identity(text_key: Column) -> list[Column]:
    """Columns that rows share if they repeat both doc_id, null included, and text."""
    doc_id = F.col("doc_id")
    return [F.coalesce(doc_id, F.lit(-1)).alias("id"), doc_id.isNull().alias("no_id"), text_key.alias("text_key")]


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(starts) - 1`` of a batch.

    Text i holds the words ``starts[i]`` to ``starts[i] + counts[i] - 1``.
    """

    first: int
    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of rows of about a megabyte; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


class WordHasher:
    """64-bit hashes of all words of a batch; ``fold_case`` treats A-Z as a-z."""

    def __init__(self, fold_case: bool = False, blanks: str = BLANKS):
        values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            values[65:91] = values[97:123]
        self.values = values
        self.blank = np.zeros(256, bool)
        self.blank[list(blanks.encode())] = True
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * SLICE_BYTES)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.powers, self.inverses = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, inverse)
            )

    def __call__(self, texts: pa.Array) -> Iterator[Words]:
        for first, offsets, data in text_slices(texts):
            begin, end = self.spans(offsets, data)
            self._grow(len(data) + 1)
            # A word's hash is the polynomial of its bytes: a difference of running sums, shifted to power 0.
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
            hashes = mix((sums[end] - sums[begin]) * self.inverses[begin] + (end - begin).astype(np.uint64))
            starts = np.searchsorted(begin, offsets)
            yield Words(first, starts[:-1], np.diff(starts), hashes)

    def spans(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end byte of every word of the slice; words never cross texts."""
        inside = ~self.blank[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.r_[False, inside]
        after = np.r_[inside, False]
        return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and where each text's runs start and how many it has."""
    h, counts = words.hashes, np.maximum(words.counts - n + 1, 0)
    size = max(len(h) - n + 1, 0)
    joined = np.zeros(size, np.uint64)
    for i in range(n):
        joined = joined * _BASE + h[i : i + size]
    starts = np.cumsum(counts) - counts
    keep = np.repeat(words.starts - starts, counts) + np.arange(counts.sum())
    return mix(joined)[keep], starts, counts
