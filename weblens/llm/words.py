"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every function works on the UTF-8 bytes of many
texts at once, so tasks never loop over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Odd multipliers with well-spread bits; any odd values would do.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xC2B2AE3D27D4EB4F
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=8)
def _powers(step: int, size: int) -> np.ndarray:
    out = np.full(size, step, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(step: int, n: int) -> np.ndarray:
    """``step ** 0 .. step ** (n - 1)`` modulo 2^64."""
    return _powers(step, 1 << max(16, int(n).bit_length()))[:n]


def inverse(step: int) -> int:
    """The number that undoes a multiplication by an odd ``step`` modulo 2^64."""
    return pow(step, -1, 1 << 64)


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    """A random-looking code per byte, 0 for white space; A-Z share the codes of a-z if ``lower``."""
    codes = mix(np.arange(1, 257, dtype=U64))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """Hashes of all words of a text column, in order.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``;
    ``starts`` are their first bytes in ``data``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.text_bounds = text_bytes(texts)
        codes = _byte_codes(lower)[self.data]
        inside = codes != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        opening = self.text_bounds[:-1][self.text_bounds[:-1] < self.text_bounds[1:]]
        first[opening] = inside[opening]
        self.starts = np.flatnonzero(first)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        if len(self.starts):
            codes *= powers(BYTE_STEP, len(codes))
            sums = np.add.reduceat(codes, self.starts)
            self.hashes = mix(sums * powers(inverse(BYTE_STEP), len(codes))[self.starts])
        else:
            self.hashes = np.zeros(0, U64)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.bounds)

    def ends(self) -> np.ndarray:
        """The byte after each word."""
        space = np.flatnonzero(_byte_codes(False)[self.data] == 0)
        stops = np.union1d(space, self.text_bounds[1:])
        return stops[np.searchsorted(stops, self.starts, side="right")]

    def windows(self, size: int, step: int = WORD_STEP) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and their first words."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, U64), np.zeros(0, np.int64)
        sums = np.zeros(n + 1, U64)
        np.cumsum(self.hashes * powers(step, n), out=sums[1:])
        runs = mix((sums[size:] - sums[:-size]) * powers(inverse(step), n)[: n - size + 1])
        owner_end = np.repeat(self.bounds[1:], self.counts())[: n - size + 1]
        at = np.flatnonzero(np.arange(n - size + 1) + size <= owner_end)
        return runs[at], at

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingles of each text, and each text's bounds in them.

        A text of fewer than ``size`` words has its whole word sequence as its
        one shingle; a text without words has none.
        """
        values, at = self.windows(size)
        owners = np.searchsorted(self.bounds, at, side="right") - 1
        counts = self.counts()
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            weighted = self.hashes * powers(WORD_STEP, len(self.hashes))
            sums = np.concatenate([np.zeros(1, U64), np.cumsum(weighted)])
            begin, end = self.bounds[short], self.bounds[short + 1]
            whole = (sums[end] - sums[begin]) * powers(inverse(WORD_STEP), len(self.hashes) + 1)[begin]
            values = np.concatenate([values, mix(whole + counts[short].astype(U64))])
            owners = np.concatenate([owners, short])
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        if len(values):
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
            values, owners = values[new], owners[new]
        return values, np.searchsorted(owners, np.arange(len(counts) + 1))


def in_chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
