"""Packing tokenized documents into sequences of a fixed length.

Documents are tokenized whole; one that is longer than a sequence is cut into
full pieces and one shorter piece in front.  Pieces are dealt into groups of
bounded size, and each group is packed on its own, so packing runs in parallel
and costs at most a part of one sequence for every group.

Within a group, best-fit packing comes first.  A local search then empties the
least filled bins: it moves a piece into another bin, exchanges it for a smaller
one, or for two that are smaller together.  Each step puts tokens from a less
filled bin into a fuller one, so the sum of squared fills grows and the search ends.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_tokens import token_cache
from quarry.llm.storage import stored
from quarry.llm.words import text_slices

GROUP_PIECES = 1 << 16


def _cut(tokenizer_path: str, capacity: int, end_token: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = token_cache(tokenizer_path)
        end = np.array([end_token], np.uint32)
        for batch in batches:
            rows, texts = batch.columns
            for first, last in text_slices(texts):
                tokens, bounds = cache.sequences(texts.slice(first, last - first))
                owner, piece, start, ids = [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.concatenate([tokens[a:b], end])
                    cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                        owner.append(i)
                        piece.append(k)
                        start.append(x)
                        ids.append(own[x:y].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, last - first).take(pa.array(owner)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["row", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = 2048, end_token: int = 0) -> DataFrame:
    """Tokenize whole documents, add ``end_token`` to each, and cut those longer than ``capacity``.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length`` and ``ids``, the token ids as
    little-endian unsigned 32-bit numbers.  A null or empty text is its end token.
    Rows that repeat an id are documents of their own.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.struct(F.col(id_column).alias("id")).alias("row"), F.col(text_column).alias("text"))
            .mapInArrow(_cut(tokenizer_path, capacity, end_token),
                        f"row struct<id:{kind}>, piece int, start long, length long, ids binary")
            .select(F.col("row.id").alias(id_column), "piece", "start", "length", "ids"))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, the largest first, goes where the least room is left over."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(bins), capacity
            bins.append([])
        bins[at].append(item)
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


class _Offers:
    """What the bins could give back for a piece: nothing, one piece or two.

    ``reach[t]`` is the largest piece that some bin takes if it gives away pieces
    of ``t`` tokens, so one look at it replaces a search through all bins.
    """

    def __init__(self, capacity: int) -> None:
        self.reach = np.full(capacity + 1, -1)
        self.rooms: dict[int, int] = {}  # of the bins that take part
        self._by_sum: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    @staticmethod
    def _sums(held: list[tuple[int, int]]) -> set[int]:
        few = [size for size, n in Counter(size for size, _ in held).items() for _ in range(min(n, 2))]
        return {0, *few, *(a + b for a, b in combinations(few, 2))}

    def add(self, at: int, held: list[tuple[int, int]], room: int) -> None:
        self.rooms[at] = room
        for total in self._sums(held):
            heappush(self._by_sum[total], (-room, at))
            self.reach[total] = max(self.reach[total], total + room)

    def remove(self, at: int, held: list[tuple[int, int]]) -> None:
        del self.rooms[at]
        for total in self._sums(held):
            offers = self._by_sum[total]
            while offers and self.rooms.get(offers[0][1]) != -offers[0][0]:  # a bin's room only shrinks
                heappop(offers)
            self.reach[total] = total - offers[0][0] if offers else -1

    def best(self, size: int) -> tuple[int, int] | None:
        """The bin that takes a piece of ``size`` for the fewest tokens, and how many it gives back."""
        enough = self.reach[:size] >= size
        total = int(enough.argmax())
        return (self._by_sum[total][0][1], total) if enough[total] else None


def _pieces_of(held: list[tuple[int, int]], total: int) -> list[tuple[int, int]]:
    """None, one or two of the sorted pieces that have ``total`` tokens together."""
    if not total:
        return []
    k = bisect_left(held, (total, -1))
    if k < len(held) and held[k][0] == total:
        return [held[k]]
    low, high = 0, len(held) - 1
    while held[low][0] + held[high][0] != total:
        if held[low][0] + held[high][0] < total:
            low += 1
        else:
            high -= 1
    return [held[low], held[high]]


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges, while fewer bins could hold everything."""
    least = max(-(-sum(sizes) // capacity), sum(2 * s > capacity for s in sizes))
    held = [sorted((sizes[i], i) for i in b) for b in bins]
    fills = [sum(size for size, _ in own) for own in held]
    offers = _Offers(capacity)
    for at, fill in enumerate(fills):
        if fill < capacity:
            offers.add(at, held[at], capacity - fill)
    order = [(fills[at], at) for at in offers.rooms]
    heapify(order)
    left = len(bins)
    while order and left > least:
        fill, at = heappop(order)
        if at not in offers.rooms or fill != fills[at]:
            continue  # it has been filled up since
        own = held[at]
        offers.remove(at, own)
        while found := next(((item, *offer) for item in reversed(own) if (offer := offers.best(item[0]))), None):
            item, other, total = found
            offers.remove(other, held[other])
            back = _pieces_of(held[other], total)
            own.remove(item)
            held[other] = sorted({*held[other], item}.difference(back))
            for piece in back:
                insort(own, piece)
            fills[other] += item[0] - total
            if fills[other] < capacity:
                offers.add(other, held[other], capacity - fills[other])
                heappush(order, (fills[other], other))
        left -= not own
    return [[i for _, i in own] for own in held if own]


def _pack(capacity: int) -> Callable:
    def run(key: tuple, group: pa.Table) -> pa.Table:
        sizes = group["length"].to_pylist()
        bins = improve(best_fit(sizes, capacity), sizes, capacity)
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for k, items in enumerate(bins):
            sequence[items] = (key[0].as_py() << 32) + k
            offset[items] = np.cumsum([0, *(sizes[i] for i in items[:-1])])
        return pa.table({"place": group["place"], "sequence_id": sequence, "offset": offset})
    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a column ``length``, from 1 to ``capacity``.  Returns its rows
    with ``sequence_id`` (any numbers) and ``offset``; a sequence is filled
    without gaps from 0.  Further columns are kept, except those of these names and ``place``.
    """
    placed = stored(pieces.drop("sequence_id", "offset").withColumn("place", F.monotonically_increasing_id()), "pieces")
    groups = -(-placed.count() // GROUP_PIECES) or 1
    found = (placed.select("place", "length", F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group"))
             .groupBy("group").applyInArrow(_pack(capacity), "place long, sequence_id long, offset long"))
    return placed.join(found, "place").drop("place")
