"""Token counts under greedy longest-match word pieces, without building the pieces.

The vocabulary becomes a trie with failure links.  A node's link leads to where
matching goes on once the longest pieces of its text are taken off, and the node
knows how many pieces those are.  A word is then read once, byte by byte, however
often a longer match breaks off.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.units import UnitCache
from quarry.llm.words import text_slices

_NOWHERE = -1


class LongestMatch:
    """Counts the pieces of a byte string under greedy longest match.

    ``vocabulary`` must hold every single byte that can occur, so that each
    string has pieces.
    """

    def __init__(self, vocabulary: list[bytes]):
        self._next: list[dict[int, int]] = [{}]
        piece = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                step = self._next[node].get(byte)
                if step is None:
                    step = self._next[node][byte] = len(self._next)
                    self._next.append({})
                    piece.append(False)
                node = step
            piece[node] = node > 0
        self._link, self._popped = self._links(piece)

    def _links(self, piece: list[bool]) -> tuple[list[int], list[int]]:
        """For every node, where matching goes on and how many pieces are taken off on the way."""
        link, popped = [_NOWHERE] * len(piece), [0] * len(piece)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self._next[parent].items():
                waiting.append(node)
                if piece[node]:
                    link[node], popped[node] = 0, 1
                    continue
                at, count = link[parent], popped[parent]
                while at != _NOWHERE and byte not in self._next[at]:
                    count += popped[at]
                    at = link[at]
                if at != _NOWHERE:
                    link[node], popped[node] = self._next[at][byte], count
        return link, popped

    def count(self, word: bytes) -> int:
        """How many pieces the word has."""
        steps, link, popped = self._next, self._link, self._popped
        node = total = 0
        for byte in word:
            while byte not in steps[node]:
                total += popped[node]
                node = link[node]
                if node == _NOWHERE:
                    raise ValueError(f"the vocabulary has no piece for byte {byte}")
            node = steps[node][byte]
        while node:
            total += popped[node]
            node = link[node]
        return total


@lru_cache(maxsize=1)
def matcher_at(path: str) -> LongestMatch:
    """The automaton of a vocabulary file with one base64 entry a line, built once per process."""
    with open(path, "rb") as lines:
        return LongestMatch([base64.b64decode(line.split()[0]) for line in lines])


def _count(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = matcher_at(path)
        cache = UnitCache(lambda units: (list(range(len(units))), np.array([matcher.count(u) for u in units], np.uint32),
                                         np.ones(len(units), np.int64)))
        for batch in batches:
            rows, texts = batch.columns
            for start, end in text_slices(texts):
                counts, bounds = cache.sequences(texts.slice(start, end - start))
                upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(start, end - start), pa.array(np.diff(bounds)), pa.array(np.diff(upto[bounds]))],
                    ["row", "n_units", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the word pieces of every whole text.

    A word is cut together with the white space before it, from left to right,
    always taking the longest vocabulary entry.  Returns one row per row of
    ``docs``: the id, ``n_units`` (words) and ``n_tokens``.  Null and empty texts
    have none of either.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.struct(F.col(id_column).alias("id")).alias("row"), F.col(text_column).alias("text"))
            .mapInArrow(_count(vocabulary_path), f"row struct<id:{kind}>, n_units long, n_tokens long")
            .select(F.col("row.id").alias(id_column), "n_units", "n_tokens"))
