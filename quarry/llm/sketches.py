"""Shingle sets of texts and their similarity sketches.

The sketch throws every element into a random bin, round after round, until all
bins are filled; a bin keeps the smallest value of the first round that reached
it.  After as many rounds as there are bins, round ``bins + j`` puts every
element into bin ``j``, so every bin is filled in the end.  The share of equal
bins of two sketches estimates the Jaccard similarity of their sets and is as
concentrated around it as with independent minima, at a fraction of the cost.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.words import Words, gram_hashes, mix

_LOW = np.uint64(0xFFFFFFFF)
_SHIFT = np.uint64(32)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, one text after the other, and each text's bounds.

    A text of fewer than ``size`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    grams = gram_hashes(words.hashes, size)
    sets, counts = [], np.zeros(len(words.offsets), dtype=np.int64)
    offsets = words.offsets.tolist()
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end - start >= size:
            own = np.sort(grams[start:end - size + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif end > start:
            own = gram_hashes(words.hashes[start:end], end - start)
        else:
            continue
        sets.append(own)
        counts[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.cumsum(counts)


def sketch(elements: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set; rows of empty sets are all the same filler."""
    n = len(offsets) - 1
    filled = np.full(n * bins, _EMPTY, dtype=np.uint64)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    active = elements
    for turn in range(2 * bins):
        drawn = mix(active + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < bins:
            place = ((drawn >> _SHIFT) * np.uint64(bins) >> _SHIFT).astype(np.int64)
        else:
            place = turn - bins
        np.minimum.at(filled, owner * bins + place, (drawn & _LOW) | np.uint64(turn << 32))
        open_sets = (filled.reshape(n, bins) == _EMPTY).any(axis=1)
        keep = open_sets[owner]
        if not keep.any():
            break
        if not keep.all():
            active, owner = active[keep], owner[keep]
    return filled.reshape(n, bins)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` neighbouring coordinates; keys of different bands never mean a match."""
    n, bins = sketches.shape
    bands = bins // rows
    parts = mix(sketches[:, :bands * rows]).reshape(n, bands, rows)
    factors = np.arange(1, 2 * rows, 2, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    return mix((parts * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
