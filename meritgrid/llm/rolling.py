"""Vectorised hashing of words, shingles and byte windows with numpy.

A batch of texts is laid out as one byte buffer. A running polynomial sum over
the buffer gives the 64-bit hash of any byte range in constant time, so words,
word shingles and fixed-length byte windows of every text are hashed without a
Python loop. Equal byte ranges always hash alike; unequal ones collide with a
chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: White space that separates words: tab to carriage return, and the blank.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, all other bytes as they are.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES * 3 // 2)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


class RangeHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:-1], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n]) if n else np.zeros(0, np.uint64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts or bytes into runs of about ``limit`` bytes.

    Yields the first row, the bytes of the run, and where each of its texts
    begins (with the end of the last one). A null counts as an empty text.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer, and each text's first word (with the count at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(white[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][inside[bounds[:-1]]]
    begins[edges] = True
    start = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    ends[bounds[1:][bounds[1:] > bounds[:-1]] - 1] &= inside[bounds[1:][bounds[1:] > bounds[:-1]] - 1]
    end = np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``length`` words; a shorter text has itself as the only one."""
    n = len(hashes) - length + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        rolled = mix(rolled + hashes[k : k + n] + np.uint64(k + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= length:
            yield rolled[a : b - length + 1]
        elif b > a:
            own = np.uint64(b - a) * _BASE
            for h in hashes[a:b]:
                own = mix(np.array([own + h + np.uint64(1)], np.uint64))[0]
            yield np.array([own], np.uint64)
        else:
            yield hashes[:0]
