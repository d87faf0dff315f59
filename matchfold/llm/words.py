"""Words and their hashes in whole batches of texts, on NumPy arrays.

A word is a run of bytes other than ASCII white space, so the functions work on the UTF-8
bytes of an Arrow column without building a Python string per word.  Hashes are 64 bits
wide and depend on the content alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000
SLICE_BYTES = 3_000_000
BASE = 0x9E3779B97F4A7C15
"""Odd multiplier of the rolling hash (the golden ratio in 64 bits)."""

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice ``values[start:end]``, the same wherever the slice stands."""
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of consecutive texts: where each one lies in ``data``, and each text's first word.

    ``first`` has one more entry than there are texts; text i has the words from
    ``first[i]`` up to ``first[i + 1]``.  ``begin`` gives the texts' own bounds in ``data``.
    """

    data: np.ndarray
    begin: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def texts_in_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``CHUNK_BYTES``: first row, their bytes, and each text's bounds.

    A longer text comes alone and whole; a null counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def in_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with a few megabytes of text.

    Spark sizes its batches by rows; working on a slice at a time bounds the memory that a
    Python worker needs besides the batch itself.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        row = 0
        while row < len(batch):
            held = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, held + SLICE_BYTES, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_groups(texts: list[str], size: int) -> Iterator[list[str]]:
    """Runs of texts of about ``size`` characters together; a longer text comes alone."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > size:
            yield texts[start:i]
            start, held = i, 0
        held += len(text)
    if texts:
        yield texts[start:]


def find_words(data: np.ndarray, begin: np.ndarray) -> Words:
    """The words of the texts that lie in ``data`` between consecutive ``begin`` bounds."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = begin[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = solid[edges + 1]
    ends[edges - 1] = solid[edges]
    starts = np.flatnonzero(starts)
    return Words(data, begin, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, begin))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on; shorter by ``size - 1`` entries."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + hashes[i : i + n]
    return mix(out)


def rows_of(first: np.ndarray) -> np.ndarray:
    """For every word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
