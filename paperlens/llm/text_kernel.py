"""Numpy code that runs inside tasks: words, word hashes and n-grams of Arrow text columns.

A word is a maximal run of bytes other than space and the control characters 0x09-0x0D. All
functions work on the UTF-8 bytes of many rows at once, in slices of a few megabytes, so memory does
not depend on the batch size. Hashes have 64 bits; equal words have equal hashes on every machine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

SEPARATORS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SequenceHasher:
    """Hashes of ranges of a number sequence from one running sum of ``value * BASE**position``."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            size = 1 << int(n - 1).bit_length()
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            steps = np.full(size, BASE)
            steps[0] = 1
            self._up = np.cumprod(steps, dtype=np.uint64)
            steps = np.full(size, inverse)
            steps[0] = 1
            self._down = np.cumprod(steps, dtype=np.uint64)

    def ranges(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair of bounds."""
        n = len(values)
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._up[:n], dtype=np.uint64, out=sums[1:])
        return mix((sums[end] - sums[start]) * self._down[start] + (end - start).astype(np.uint64))


@dataclass
class TextSlice:
    """Some rows of a text column: their bytes and the bounds of each row in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``limit`` bytes; a longer row is a slice of its own.

    Null counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """The words of a slice in order: byte bounds, row and hash of each; words before each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class WordReader:
    """Finds and hashes words. ``fold_case`` treats A-Z as a-z."""

    def __init__(self, fold_case: bool = False):
        self._solid = np.ones(256, bool)
        self._solid[SEPARATORS] = False
        self._codes = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self._codes[ord("A") : ord("Z") + 1] = self._codes[ord("a") : ord("z") + 1]
        self.hasher = SequenceHasher()

    def read(self, text: TextSlice) -> Words:
        data, offsets = text.data, text.offsets
        solid = self._solid[data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        filled = offsets[:-1] < offsets[1:]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[first], ends[last] = solid[first], solid[last]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        bounds = np.searchsorted(start, offsets)
        return Words(start, end, np.repeat(np.arange(text.rows), np.diff(bounds)),
                     self.hasher.ranges(self._codes[data], start, end), bounds)


def shingles(words: Words, hasher: SequenceHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` words; a row with fewer words gives them all as one."""
    n = len(words.start)
    start = np.arange(n)
    end = np.minimum(start + width, words.bounds[1:][words.row])
    full = (end - start == width) | (start == words.bounds[:-1][words.row])
    start, end = start[full], end[full]
    return words.row[start], hasher.ranges(words.hash, start, end)


def row_sets(row: np.ndarray, values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, ascending within the row, and the bounds of each row."""
    bounds = np.searchsorted(row, np.arange(rows + 1))
    values = values.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


# Tasks run this code from its pickled form, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
