"""Vectorised text helpers used inside Arrow batches: words, their hashes, and document slices.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D. Texts are UTF-8; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes hashed at a time. Small temporaries are reused by the allocator; large ones cost page faults.
CHUNK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
#: One random 64-bit value per byte, and the same with A-Z as a-z.
EXACT = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
FOLDED = EXACT[LOWER]


class Texts(NamedTuple):
    """Texts laid end to end: document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, limit: int = 1 << 18) -> Iterator[tuple[int, Texts]]:
        """Runs of whole documents of about `limit` bytes, with the index of their first document."""
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.offsets, self.offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(self))
            lo, hi = self.offsets[first], self.offsets[last]
            yield first, Texts(self.data[lo:hi], self.offsets[first : last + 1] - lo)
            first = last


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of an Arrow string column; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


class Words(NamedTuple):
    """Words by their first byte, the byte after their last, and their document."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray


def words_of(texts: Texts, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes for which the table `between` is false."""
    inside = ~between[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    docs = np.repeat(np.arange(len(texts)), counts)
    return Words(starts, ends, docs)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes, the same in every task.

    Words are differences of running sums; multiplying by the inverse power of
    their first place makes the hash independent of where a word stands.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, side="right")))
        lo, hi = int(starts[first]), int(ends[last - 1])
        size = max(CHUNK, 1 << (hi - lo).bit_length())
        running = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[data[lo:hi]] * _powers(_BASE, size)[: hi - lo], out=running[1:])
        back = _powers(pow(_BASE, -1, 1 << 64), size)
        begins = starts[first:last] - lo
        out[first:last] = (running[ends[first:last] - lo] - running[begins]) * back[begins]
        first = last
    return mix(out)


def window_starts(docs: np.ndarray, size: int) -> np.ndarray:
    """First words of all windows of `size` consecutive words of one document."""
    return np.flatnonzero(docs[: max(0, len(docs) - size + 1)] == docs[size - 1 :])


def window_hashes(words: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every `size` consecutive words of one document.

    Returns each window's first word and its hash.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolling = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolling *= np.uint64(_BASE)
        rolling += words[k : k + n]
    starts = window_starts(docs, size)
    return starts, mix(rolling[starts])
