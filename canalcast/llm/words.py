"""Words and their hashes for whole Arrow columns of text, without a Python loop over words.

A word is a run of anything but the six ASCII white-space characters. These are
single bytes in UTF-8, so texts are cut as bytes. Hashes are 64-bit polynomials
(one table entry per byte value, one power per position) taken from running sums,
which makes a word or a window of words cost the same at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    size = 1 << max(16, int(n).bit_length())
    return _power_table(base, size)[:n], _power_table(pow(base, -1, 2**64), size)[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and everything else unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


class TextBlock:
    """Some consecutive texts of a column: their bytes, words and word hashes.

    ``first`` is the row of the first text. Words of text ``i`` are
    ``word_bounds[i]:word_bounds[i + 1]``; ``starts`` and ``ends`` are byte positions.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.n = len(bounds) - 1
        inside = ~_SPACE[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:] = np.concatenate([~inside[:-1], [True]]) if len(data) else True
        edge[bounds] = True
        self.starts = np.flatnonzero(inside & edge[:-1])
        after = np.ones(len(data) + 1, bool)
        after[:-1] = ~inside
        after[bounds] = True
        self.ends = np.flatnonzero(inside & after[1:]) + 1
        self.word_bounds = np.searchsorted(self.starts, bounds)

    def word_hashes(self) -> np.ndarray:
        powers, inverse = _powers(_BYTE_BASE, len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive items (windows may span texts)."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(_WORD_BASE, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[: len(hashes) - width + 1] + np.uint64(width))


def windows_inside(word_bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` words (by first word) lie within one text."""
    total = int(word_bounds[-1])
    if total < width:
        return np.zeros(0, bool)
    text_end = np.repeat(word_bounds[1:], np.diff(word_bounds))
    return np.arange(total - width + 1) + width <= text_end[: total - width + 1]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column and where each text begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_blocks(column, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of whole texts of about ``block_bytes``."""
    data, bounds = utf8(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def text_blocks(column, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts as blocks of bounded size, so memory does not follow the batch."""
    for first, data, bounds in byte_blocks(column, block_bytes):
        yield TextBlock(first, ascii_lower(data) if lower else data, bounds)
