"""Hashes of many byte strings at once, on one buffer of concatenated texts.

A prefix sum of byte values times powers of an odd base turns the hash of any
substring into one subtraction and one multiplication, whatever its length.
Sums wrap at 64 bits; byte values are random 64-bit numbers, so two different
strings agree with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
#: Bytes of text handled together: large enough for vector operations, small enough for a worker.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    """A random 64-bit number for every byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed * 1000003))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class Substrings:
    """Hashes of substrings of one buffer, given by start and end offsets."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(byte_values(seed)[data] * power[:len(data)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into chunks of whole texts as (first row, bytes, offsets).

    A missing text counts as an empty one.  A text longer than a chunk forms
    a chunk of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, values = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a signed number, as Spark stores them."""
    return x.view(np.int64)
