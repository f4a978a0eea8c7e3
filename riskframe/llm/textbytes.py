"""Arrow string columns as flat byte arrays, and hashes of byte ranges.

The text operators work on the UTF-8 bytes of many documents at once. A
column becomes one ``uint8`` array plus document offsets; polynomial prefix
sums give the hash of any byte range from two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the working arrays of a task.
BLOCK_BYTES = 1 << 21
#: Documents handled at once; a document number then fits 16 bits.
BLOCK_ROWS = (1 << 16) - 1
#: An odd multiplier has an inverse modulo 2**64, which moves hashes to a common origin.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def byte_codes() -> np.ndarray:
    """One random-looking 64-bit number per byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``size`` bytes: (first, end, bytes, offsets)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        end = min(end, first + BLOCK_ROWS)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class RangeHash:
    """Hashes of arbitrary byte ranges of one block."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(len(data), BASE), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(len(data) + 1, BASE_INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


#: White space of the shingle words: space and the control characters 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every maximal run of bytes outside ``breaks``.

    ``breaks`` is a table of 256 booleans; document borders always end a word.
    """
    inside = ~breaks[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[1:-1][offsets[1:-1] < len(data)]
    starts[borders] = inside[borders]
    begin = np.flatnonzero(starts)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1][offsets[1:-1] > 0] - 1
    ends[borders] = inside[borders]
    end = np.flatnonzero(ends) + 1
    return begin, end, np.searchsorted(offsets, begin, side="right") - 1
