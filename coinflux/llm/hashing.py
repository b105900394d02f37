"""Vectorised hashes of the words, word parts and word sequences of many texts at once.

A batch of texts is laid out as one array of code points. Prefix sums of a
polynomial in an odd base (modulo 2**64) give the hash of any stretch of
characters by one subtraction and one product, because an odd base has an
inverse. No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits of the input."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size-1 of the base and of its inverse."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class Words:
    """Words of a batch of texts; word ``i`` spans characters ``start[i]:end[i]``."""

    sums: np.ndarray
    inverse: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    """Position of each text's first word, then the number of all words."""

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the characters ``start:end``, the same wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def hashes(self) -> np.ndarray:
        return self.stretch(self.start, self.end)


def words(texts: Sequence[str], letters_only: bool) -> Words:
    """Split texts into runs of letters, or else into runs without white space."""
    joined = " ".join(texts) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if letters_only:
        inside = _letters()[points]
    else:
        inside = (points != 32) & ((points < 9) | (points > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    size = 1 << int(len(points) + 1).bit_length()
    power, inverse = _powers(size)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * power[: len(points)], out=sums[1:])
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(sums, inverse, start, end, np.searchsorted(start, ends))


def batches(texts: Sequence[str], characters: int = 1 << 18) -> Iterator[slice]:
    """Cut a sequence of texts into slices of about so many characters; a longer text stands alone."""
    at = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield slice(at, i)
            at, size = i, 0
        size += len(text) + 1
    if at < len(texts):
        yield slice(at, len(texts))


def sequences(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` consecutive words of each text, and how many each text has.

    A text with fewer words has one run of all its words; one without words has none.
    """
    hashes, counts = found.hashes(), np.diff(found.first)
    out = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(width):
        ahead = hashes[j:]
        out *= np.uint64(_BASE)
        out[: len(ahead)] += ahead
    left = np.repeat(found.first[1:], counts) - np.arange(len(hashes))
    valid = left >= width
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        at = found.first[text]
        whole = 0
        for h in hashes[at : found.first[text + 1]].tolist():
            whole = (whole * _BASE + h) & (2**64 - 1)
        out[at], valid[at] = whole, True
    return mix(out[valid]), np.where(counts >= width, counts - width + 1, counts > 0)
