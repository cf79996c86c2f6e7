"""Words of whole texts, found and hashed with numpy over Arrow string columns.

A word is a longest run of characters other than the space and U+0009 to U+000D. All six are
single bytes in UTF-8, so words are found on bytes. Texts are taken in blocks of half
a megabyte, so memory follows the block or the longest single text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Classes of bytes: 0 is white space, and a word is a longest run of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: The same with ASCII punctuation as a class of its own, so that "end!!" is "end" and "!!".
TOKENS = WORDS.copy()
TOKENS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    steps = np.full(size, _STEP)
    steps[0] = 1
    back = np.full(size, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


@dataclass
class Block:
    """Some rows' texts: their bytes, where each text and word begins and ends."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def hashes(self, lower: bool = False, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes wherever they stand.

        With ``prefix``, of each word's first so many bytes.
        """
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            origin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, origin + BLOCK_BYTES, "right")))
            data = self.data[origin : self.ends[to - 1]]
            size = BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << int(len(data)).bit_length()
            power, back = _powers(size)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[LOWER[data] if lower else data] * power[: len(data)], out=sums[1:])
            s, e = self.starts[at:to] - origin, self.ends[at:to] - origin
            if prefix:
                e = np.minimum(e, s + prefix)
            out[at:to] = mix((sums[e] - sums[s]) * back[s] + (e - s).astype(np.uint64))
            at = to
        return out


def string_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and 64-bit offsets of a string column; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, classes: np.ndarray = WORDS) -> Iterator[Block]:
    """The column's texts in blocks of at most ``BLOCK_BYTES``, or of one longer text."""
    data, offsets = string_parts(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        at = offsets[row : to + 1] - offsets[row]
        yield find_words(row, data[offsets[row] : offsets[to]], at, classes)
        row = to


def find_words(row: int, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> Block:
    """Locate the words of texts that lie end to end in ``data``."""
    kind = classes[data]
    solid = kind != 0
    begins, stops = solid.copy(), solid.copy()
    turn = kind[1:] != kind[:-1]
    begins[1:] &= turn
    stops[:-1] &= turn
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    begins[edge] = solid[edge]
    edge = offsets[1:][full] - 1
    stops[edge] = solid[edge]
    starts = np.flatnonzero(begins)
    return Block(row, data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; fewer words give one hash of them all."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    total = np.full(n - width + 1, np.uint64(width))
    for k in range(width):
        total = mix(total * _STEP + hashes[k : n - width + 1 + k])
    return total
