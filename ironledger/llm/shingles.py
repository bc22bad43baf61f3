"""Hashes of word shingles for many texts at once, with array operations only."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that sums and low bits behave like random ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: A random number per byte; upper-case ASCII letters share that of the lower-case ones.
_BYTES = _EXACT.copy()
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: np.uint64) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)
    return series(_BASE), series(_INVERSE)


def prefix_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each position with so many left."""
    if len(raw) < length:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _powers(1 << max(12, int(len(raw) + 1).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_EXACT[raw] * power[:len(raw)], out=sums[1:])
    return (sums[length:] - sums[:-length]) * inverse[:len(raw) - length + 1]


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the first word of each text (with the end).

    Words are what ASCII white space and control characters separate."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = raw > 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(raw)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    closes = ~inside
    closes[borders] = True
    closes[-1] = True
    stops_at = np.flatnonzero(closes)
    stops = stops_at[np.searchsorted(stops_at, starts, side="right")] if len(starts) else starts
    power, inverse = _powers(1 << max(12, int(len(raw) + 1).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[raw] * power[:len(raw)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(raw: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and each text's first (with the end).

    A text of fewer words has one shingle of all its words, a text without
    words has none."""
    hashes, first = word_hashes(raw, offsets)
    count = np.diff(first)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    out_first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], shingles)
    left = np.repeat(count, shingles)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        total = total * _BASE + np.where(k < left, padded[at + k], np.uint64(0))
    return mix(total), out_first


def counted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each text in ascending order, their counts, and each text's first."""
    ordered = hashes.copy()
    for a, b in zip(first[:-1], first[1:], strict=True):
        ordered[a:b].sort()
    new = np.ones(len(ordered) + 1, dtype=bool)
    new[1:-1] = ordered[1:] != ordered[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    return ordered[at[:-1]], np.diff(at), np.searchsorted(at, first)
