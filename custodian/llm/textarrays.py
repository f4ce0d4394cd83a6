"""Whole columns of text as NumPy arrays: words, word hashes and window hashes.

Texts are handled in blocks of a few megabytes, so a task's memory follows the
block and the longest single text, never the partition.  Words are runs of
bytes that are not separators.  A word's hash is a polynomial over its bytes,
read off a running sum (odd factors have an inverse modulo 2**64), then mixed;
a window's hash is the same over the hashes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_PIECE = 1 << 18

#: Space and the five ASCII control characters from tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Everything in ASCII but letters, so words are runs of letters in any script.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BYTE_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xC2B2AE3D27D4EB4F
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64, endpoint=False)


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, extended when longer texts come."""

    def __init__(self, factor: int) -> None:
        self.factor, self.inverse = factor, pow(factor, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _PIECE * 2)
            self.up, self.down = (self._row(f, size) for f in (self.factor, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _row(factor: int, size: int) -> np.ndarray:
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_FACTOR), _Powers(_WORD_FACTOR)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


class Block(NamedTuple):
    """Some neighbouring rows: their texts' UTF-8 bytes, one after another, and where each begins and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """The words of a block: hash, byte range, and the range of words of each row."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The row (within the block) that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes; a longer text is a block of its own."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield Block(at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def words(block: Block, separators: np.ndarray = WHITESPACE, fold: np.ndarray | None = None) -> Words:
    """Words of every text of the block; ``fold`` maps bytes before they are hashed."""
    data, n = block.data, len(block.data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(block.rows + 1, np.int64))
    apart = separators[data]
    inside = ~apart
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= apart[:-1]
    closes[:-1] &= apart[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_ranges(data, start, end, fold), start, end, np.searchsorted(start, block.bounds))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Hash of each byte range; the ranges are in order, not empty and do not overlap."""
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    hashes = np.empty(len(start), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(data), _PIECE)), len(start)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        low, high = start[i], end[j - 1]
        up, down = _BYTE_POWERS.upto(high - low)
        terms = values[data[low:high]] * up
        sums = np.cumsum(terms, dtype=np.uint64)
        s, e = start[i:j] - low, end[i:j] - low
        hashes[i:j] = (sums[e - 1] - sums[s] + terms[s]) * down[s]
    return mix(hashes)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the word each run starts at."""
    ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
    at = np.flatnonzero(np.arange(len(ends)) + length <= ends)
    if not len(at):
        return np.zeros(0, np.uint64), at
    up, down = _WORD_POWERS.upto(len(ends))
    terms = found.hashes * up
    sums = np.cumsum(terms, dtype=np.uint64)
    return mix((sums[at + length - 1] - sums[at] + terms[at]) * down[at]), at


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range of ``bounds``; empty ranges give 0."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does the same row hold it more than once, and does it hold it earlier."""
    own = keys ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], earlier[order] = same[1:] | same[:-1], same[:-1]
    return twice, earlier
