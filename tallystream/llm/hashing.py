"""Hashes of byte ranges in many texts at once, for use inside tasks.

The hash of a range is a polynomial over 64-bit integers with a random value
per byte. Running sums give the hash of any range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, "u8") | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, "u8")
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class RangeHashes:
    """Hashes of the ranges ``[begin, end)`` of one block of bytes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_BYTES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[begin]) * self._inverse[begin]

    def of_length(self, length: int) -> np.ndarray:
        """Of every range with this many bytes."""
        if len(self._sums) <= length:
            return np.zeros(0, "u8")
        return (self._sums[length:] - self._sums[:-length]) * self._inverse[: len(self._sums) - length]


def text_blocks(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text.

    Yields the rows, their texts' bytes one after the other, and the offsets
    of each text. A longer text is a block of its own. The column must not
    hold nulls.
    """
    texts = batch.column(column).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, "u1") if data is not None and data.size else np.zeros(0, "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
