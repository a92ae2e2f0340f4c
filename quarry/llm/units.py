"""Per-word results for whole texts, computed once per distinct word and process.

Texts fall into units: the white space before a word and the word.  The
tokenizers served here never join a word with the white space after it, so a
unit's tokens do not depend on its neighbours.  Units repeat far more often than
texts; numpy finds the distinct ones, and only those not seen before are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quarry.llm.words import EXACT, NON_SPACE, RunHashes, text_bytes

CACHED_UNITS = 1_500_000


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units start: at every text, and at white space after a word.

    Beside a character outside ASCII, which may itself be white space, a unit
    ends only where one space stands before an ASCII character.
    """
    space = ~NON_SPACE[data]
    start = np.zeros(len(data) + 1, dtype=bool)
    plain = data < 0x80
    after = np.zeros(len(data) - 1, dtype=bool)
    after[:-1] = plain[2:] & ~space[2:]
    start[1:-1] = space[1:] & ~space[:-1] & (plain[:-1] | after)
    start[bounds] = True
    return np.flatnonzero(start[:-1])


class UnitCache:
    """Number sequences of units, by unit.

    ``encode`` computes those of new units: it returns the order it took them in,
    their numbers in a row, and how many each has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[list[int], np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._places: dict[int, int] = {}
        self._values = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)

    def _add(self, keys: list[int], units: list[bytes]) -> None:
        order, values, sizes = self._encode(units)
        n, used = len(self._places), int(self._ends[len(self._places)])
        while len(self._ends) <= n + len(keys):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        while len(self._values) < used + len(values):
            self._values = np.concatenate([self._values, np.zeros_like(self._values)])
        self._values[used:used + len(values)] = values
        self._ends[n + 1:n + 1 + len(keys)] = used + np.cumsum(sizes)
        self._places.update(zip([keys[i] for i in order], range(n, n + len(keys))))

    def sequences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of all texts in a row and each text's bounds; null and empty texts have none."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), bounds
        if len(self._places) > CACHED_UNITS:
            self._clear()
        starts = unit_starts(data, bounds)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(RunHashes(data, EXACT).of(starts, ends), return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._places]
        if new:
            at = first[new]
            self._add([keys[i] for i in new],
                      [data[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        places = np.fromiter(map(self._places.__getitem__, keys), np.int64, len(keys))[which]
        begin = self._ends[places]
        sizes = self._ends[places + 1] - begin
        upto = np.concatenate([[0], np.cumsum(sizes)])
        values = self._values[np.repeat(begin - upto[:-1], sizes) + np.arange(upto[-1])]
        return values, upto[np.searchsorted(starts, bounds)]
