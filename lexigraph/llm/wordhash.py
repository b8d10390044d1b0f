"""Word positions and hashes of many texts at once, as numpy arrays.

The Arrow batches that Spark hands to Python keep their texts in one byte buffer.
The functions here find and hash every word of that buffer without creating a
Python string per word. A word is a run of characters other than blank, tab, line
feed, vertical tab, form feed and carriage return; those are single bytes in UTF-8
that never occur inside another character, so the search works on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_GRAM_BASE = 0xD1342543DE82EF95

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False

_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * BLOCK_BYTES:  # one huge text: do not keep its tables
            return made[0][:n], made[1][:n]
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Some consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs where ``inside`` holds; no run crosses a text's end."""
        n = len(inside)
        if not n:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_IS_WORD[self.data])

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """Index (from 0 in this block) of the text each of the ascending byte positions belongs to."""
        before = np.searchsorted(starts, self.bounds)
        return np.repeat(np.arange(len(self)), np.diff(before))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hashes of the byte spans; equal bytes give equal hashes wherever they stand."""
        up, down = _powers_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data]
        codes *= up[:-1]
        np.cumsum(codes, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def code_points(self) -> np.ndarray:
        """Running count of characters before each byte position."""
        counts = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow string column into blocks of whole texts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        bounds = offsets[first : last + 1]
        yield Block(first, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        first = last


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of the ``n`` words from each position; positions too close to the end are left out."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total += words[k : k + size] * np.uint64(pow(_GRAM_BASE, k + 1, 2**64))
    return mix(total)


def shingles(block: Block, n: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every ``n``-word shingle, in text order.

    A text of fewer than ``n`` words, but at least one, gives one shingle of all its words.
    """
    starts, ends = block.words()
    text = block.text_of(starts)
    words = block.hashes(starts, ends, fold_case)
    counts = np.bincount(text, minlength=len(block))
    grams = gram_hashes(words, n)
    whole = text[: len(grams)] == text[n - 1 :] if len(grams) else np.empty(0, bool)
    owner, found = text[: len(grams)][whole], grams[whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        first = np.concatenate([[0], np.cumsum(counts)])
        total = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            there = counts[short] > k
            total[there] += words[first[short[there]] + k] * np.uint64(pow(_GRAM_BASE, k + 1, 2**64))
        owner = np.concatenate([owner, short])
        found = np.concatenate([found, mix(total)])
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    return owner, found
