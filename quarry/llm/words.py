"""Words of whole text columns as 64-bit hashes, computed over raw UTF-8 bytes with numpy.

A word is a maximal run of word bytes; A-Z count as a-z.  Both word definitions
in use here treat every byte from 0x80 as part of a word, so multi-byte
characters never need decoding.  The hash of a word is a polynomial over random
64-bit values of its bytes, so equal words hash equally in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


#: A random 64-bit value per byte, and the same with A-Z given the values of a-z.
EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = np.concatenate([EXACT[:65], EXACT[97:123], EXACT[91:]])


def separated_by(*ranges: tuple[int, int]) -> np.ndarray:
    """Which bytes belong to words, given the inclusive byte ranges that separate words."""
    inside = np.ones(256, dtype=bool)
    for low, high in ranges:
        inside[low:high + 1] = False
    return inside


#: Words are runs of letters, digits and everything outside ASCII.
ALPHANUMERIC = separated_by((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Words are runs of anything but ASCII white space.
NON_SPACE = separated_by((0x20, 0x20), (0x09, 0x0D))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and those of its inverse."""
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Hashed words of consecutive texts; text i owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes each; a longer text gets a range of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > size:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's bounds; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class RunHashes:
    """Hashes of any byte runs of ``data``, from one 64-bit value per byte."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        powers, self._inverse = _powers(max(SLICE_BYTES, 1 << len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_runs(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each word starts and ends in them, and each text's bounds in words."""
    data, bounds = text_bytes(texts)
    word = inside[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    runs = word[edges[:-1]]
    starts = edges[:-1][runs]
    return data, starts, edges[1:][runs], np.searchsorted(starts, bounds)


def hash_words(texts: pa.Array, inside: np.ndarray) -> Words:
    """Hash the words of every text; a null text has none."""
    data, starts, ends, offsets = word_runs(texts, inside)
    return Words(RunHashes(data, FOLDED).of(starts, ends), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for j, factor in enumerate(_gram_factors(size)):
        total += words[j:j + n] * factor
    return mix(total)


@lru_cache
def _gram_factors(size: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
