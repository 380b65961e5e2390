"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts come as Arrow string columns; they are
cut into blocks of bounded size, so memory does not depend on how many rows
a batch has. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# ASCII letters, and every byte of a character beyond ASCII
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@dataclass
class TextBlock:
    """Some texts of a batch: their bytes, one after the other."""

    first: int  # row of the first text in its batch
    data: np.ndarray  # uint8
    bounds: np.ndarray  # where each text begins, and the end of the last

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> np.ndarray:
        return self.data[self.bounds[i] : self.bounds[i + 1]]


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text gets a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """The words of a block, in order."""

    start: np.ndarray  # position of the first byte
    end: np.ndarray  # position after the last byte
    text: np.ndarray  # which text of the block each word is in
    bounds: np.ndarray  # first word of each text, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: TextBlock, in_word: np.ndarray = ~IS_SPACE) -> Words:
    """Words of a block: runs of the bytes that ``in_word`` marks, within one text each."""
    inside = in_word[block.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(block.bounds))
    first, last = block.bounds[filled], block.bounds[filled + 1] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    bounds = np.searchsorted(start, block.bounds)
    text = np.repeat(np.arange(block.size), np.diff(bounds))
    return Words(start, np.flatnonzero(ends) + 1, text, bounds)


class SpanHasher:
    """64-bit hashes of any spans of a block; equal spans have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        self.inverse = _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = mixed(total + words[k : k + n] * np.uint64(2 * k + 3)) if k % 4 == 3 else total * ODD + words[k : k + n]
    return mixed(total + np.uint64(length))
