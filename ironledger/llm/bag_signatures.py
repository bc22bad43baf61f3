"""Signatures of weighted word-shingle sets whose agreement is the weighted Jaccard similarity.

Each shingle owns Poisson processes over the weight axis, one per dyadic
interval [0,1), [1,2), [2,4), ...; a point has a time, a signature slot and a
weight coordinate. A text that holds a shingle ``c`` times sees the points
below weight ``c``, and each slot keeps its earliest point. Two texts agree in
a slot with a probability of exactly sum(min) / sum(max) over their counts. A
text draws points only up to the time by which all slots are surely filled, so
the work is about ``slots * log(slots)`` plus its number of shingles.
"""

from __future__ import annotations

import numpy as np

from ironledger.llm.shingles import mix

SLOTS = 128
_STEP = np.uint64(0xD1B54A32D192ED03)
_UNSET = np.uint64(2**64 - 1)


def bag_signatures(hashes: np.ndarray, counts: np.ndarray, first: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` 32-bit values per text; texts without shingles get zeros."""
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    weight = np.bincount(owner, weights=counts, minlength=texts)
    best = np.full((texts, slots), _UNSET, dtype=np.uint64)
    todo = np.flatnonzero(weight > 0)
    margin = 4.0
    while len(todo):
        best[todo] = _UNSET
        until = np.zeros(texts)
        until[todo] = (np.log(slots) + margin) / weight[todo]
        part = until[owner] > 0
        _draw(hashes[part], counts[part], owner[part], until, best, slots)
        todo = todo[(best[todo] == _UNSET).any(axis=1)]
        margin *= 2
    return np.where(best == _UNSET, 0, best & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _draw(hashes, counts, owner, until, best, slots) -> None:
    """Enters every point before ``until`` of each shingle's text into ``best``."""
    level, low, width = 0, 0, 1
    while len(hashes):
        seed = mix(hashes + np.uint64((level + 1) * int(_STEP) % 2**64))
        cap, text = counts.astype(np.float64), owner
        end = until[owner]
        time = np.zeros(len(seed))
        while len(seed):
            seed = seed + _STEP
            noise = mix(seed)
            time = time - np.log(((noise >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / (width * slots)
            alive = time < end
            seed, noise, time, end, cap, text = (x[alive] for x in (seed, noise, time, end, cap, text))
            more = mix(noise ^ _STEP)
            seen = low + width * ((more >> np.uint64(32)).astype(np.float64) / 2**32) < cap
            slot = (more & np.uint64(0xFFFF)).astype(np.int64) % slots
            stamp = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | noise & np.uint64(0xFFFFFFFF)
            np.minimum.at(best.reshape(-1), (text * slots + slot)[seen], stamp[seen])
        low, width, level = low + width, max(1, low + width), level + 1
        heavy = counts > low
        hashes, counts, owner = hashes[heavy], counts[heavy], owner[heavy]


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit hash per text and band of ``rows`` neighbouring slots."""
    bands = signatures.shape[1] // rows
    parts = signatures[:, :bands * rows].reshape(len(signatures), bands, rows).astype(np.uint64)
    total = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * _STEP
    for k in range(rows):
        total = mix(total + parts[:, :, k])
    return total


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Two 64-bit words per text: one bit per slot, so that differing bits tell the similarity.

    Texts of similarity J differ in about (1 - J) / 2 of the bits."""
    bits = (mix(signatures[:, :128].astype(np.uint64) + _STEP) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.uint64)
