"""Vectorised hashing of token ranges inside Arrow batches.

Texts of a batch are viewed as one byte array. Prefix sums of position-weighted
byte codes give the polynomial (Rabin-Karp) hash of any range in constant time,
so words, shingles and long windows of a whole batch are hashed without a
Python loop over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)

# Space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

# A slice of a batch is processed at a time so that the 8-byte arrays stay small.
SLICE_BYTES = 2_000_000

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalising permutation)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


class RangeHash:
    """Hashes of ranges ``[start, end)`` over an array of 64-bit token codes."""

    def __init__(self, codes: np.ndarray):
        forward, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.empty(len(codes) + 1, dtype=np.uint64)
        self._sums[0] = 0
        np.cumsum(codes * forward[:len(codes)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each range of one length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def byte_hash(data: np.ndarray) -> RangeHash:
    return RangeHash(_CODES[data])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of at most ``limit`` bytes.

    Null texts count as empty. One text longer than the limit makes a slice alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SEPARATORS[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    finishes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Mask over tokens: a window of ``length`` tokens that starts here stays in its text."""
    n = int(offsets[-1])
    edge = np.zeros(n + 1, dtype=np.int32)
    fits = np.diff(offsets) >= length
    np.add.at(edge, offsets[:-1][fits], 1)
    np.add.at(edge, offsets[1:][fits] - length + 1, -1)
    return np.cumsum(edge[:-1]) > 0


def _block_minima(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


_POSITION_BITS = 24


def anchors(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest (then leftmost) of each ``width`` consecutive values, by start.

    Equal stretches of values get anchors at equal distances, wherever they stand.
    """
    step = (1 << _POSITION_BITS) - width
    low = U64((1 << _POSITION_BITS) - 1)
    found = []
    for first in range(0, len(values) - width + 1, step):
        piece = values[first:first + step + width - 1] & ~low
        piece |= np.arange(len(piece), dtype=np.uint64)
        found.append((_block_minima(piece, width) & low).astype(np.int64) + first)
    return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def split_runs(mask: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal values inside the mask."""
    index = np.flatnonzero(mask)
    if not len(index):
        return index, index
    breaks = np.flatnonzero((np.diff(index) != 1) | (np.diff(values[index]) != 0)) + 1
    return index[np.r_[0, breaks]], index[np.r_[breaks - 1, len(index) - 1]]
