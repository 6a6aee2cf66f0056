"""Words, lines and n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomial sums over the bytes, so
the hash of any stretch of text comes from two prefix sums; they are equal in
every process because the byte table has a fixed seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((BASE, INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """A chunk of texts: their bytes end to end, with the offset of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags in each text, given one flag per byte."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch of bytes from ``starts`` up to ``ends``."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * powers(len(self.data))[0], out=self._sums[1:])
        inverse = powers(len(self.data) + 1)[1]
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of each text's first word."""
        solid = ~WHITE[self.data]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        edge = np.ones(len(self.data) + 1, bool)
        edge[1:-1] = solid[1:] != solid[:-1]
        edge[inner] = True
        begins = edge[:-1] & solid
        ends = edge[1:] & solid
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k : k + size]
    inside = np.ones(len(hashes) + 1, bool)
    # Texts without words at the front have no word before their end.
    for k in range(1, n):
        crossing = first[1:] - k
        inside[crossing[crossing >= 0]] = False
    at = np.flatnonzero(inside[:size])
    return mix(total[at]), at


def owner(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def distinct_per_text(hashes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes in each text."""
    keys = mix(hashes ^ mix(text_of.astype(np.uint64)))
    order = np.argsort(keys)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    return np.bincount(text_of[order[fresh]], minlength=texts)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Split a string column into row ranges of bounded size; a null counts as an empty text."""
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
