"""Words and lines of many texts at once, as numpy offsets and 64-bit hashes.

No Python object is made per word, so a core scans tens of megabytes a second.
Offsets count bytes of the UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(characters: bytes) -> np.ndarray:
    """A lookup table that is true for these bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


BLANKS = byte_table(b" \t\n\v\f\r")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, equal for equal bytes wherever they stand."""
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Block(NamedTuple):
    """Consecutive rows of a batch: their bytes, joined, and where each row begins."""
    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def blocks(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[Block]:
    """The texts in blocks of about ``most_bytes``; a longer text has its own block.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[bounds[first]:bounds[last]],
                    bounds[first:last + 1] - bounds[first])
        first = last


def spans(block: Block, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes outside ``gaps`` within a row."""
    inside = ~gaps[block.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = block.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines between line feeds, empty ones included."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.bounds[:-1], breaks + 1])
    ends = np.concatenate([block.bounds[1:], breaks])
    return np.sort(starts), np.sort(ends)
