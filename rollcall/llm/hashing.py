"""Vectorised hashes of words, windows and paragraphs over a whole slice of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """BASE and its inverse to the powers 0 to n, modulo 2^64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.empty((2, n + 1), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column in one array and each row's first position, with the end; null is empty."""
    values = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


class Spans:
    """Hashes of any byte range of ``data`` in constant time; ``values`` gives a number for each byte."""

    def __init__(self, data: np.ndarray, values: np.ndarray = np.arange(1, 257, dtype=np.uint64)):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(len(data))[0, :len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * powers(len(self.sums))[1, start])


def words(data: np.ndarray, starts: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position of each run of ``letter`` bytes, and the row it lies in.

    ``letter`` is a table of 256 booleans; runs end where a row ends.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = letter[data]
    step = np.diff(inside)
    first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    inner = starts[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    split = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    if len(split):
        first, last = np.sort(np.r_[first, split]), np.sort(np.r_[last, split])
    return first, last, np.searchsorted(starts, first, "right") - 1


def grams(hashes: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``k`` consecutive words, and whether all of them lie in one row."""
    n = max(len(hashes) - k + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * BASE + hashes[i:i + n]
    return mixed(total), row[:n] == row[k - 1:k - 1 + n]
