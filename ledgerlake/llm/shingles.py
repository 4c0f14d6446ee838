"""Word shingles of texts as hashes, a slice of a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlake.llm.repeats import spread
from ledgerlake.llm.rolling import U64, RangeHash, byte_hash, mix, text_slices, word_bounds


def shingles(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, offsets)``; a text of fewer words is one shingle, an empty one none."""
    for first, data, offsets in text_slices(column):
        starts, ends, bounds = word_bounds(data, offsets)
        words = np.diff(bounds)
        count = np.where(words > 0, np.maximum(words - length + 1, 1), 0)
        begin = spread(bounds[:-1], count)
        hashes = RangeHash(byte_hash(data)(starts, ends))(begin, np.minimum(begin + length, np.repeat(bounds[1:], count)))
        yield first, hashes, np.r_[0, np.cumsum(count)]


def numbered(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with the number of equal ones before it in its text."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    own = mix(hashes + text * U64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    index = np.arange(len(own))
    head = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]][:len(own)], index, 0)) if len(own) else index
    earlier = np.empty(len(own), dtype=np.uint64)
    earlier[order] = (index - head).astype(np.uint64)
    return np.where(earlier > 0, mix(hashes + earlier * U64(0xA0761D6478BD642F)), hashes)
