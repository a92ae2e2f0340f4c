"""Benchmark decontamination by winnowed fingerprints whose hits are extended word by word.

Winnowing keeps, of every ``WINDOW`` neighbouring k-gram hashes, the smallest.  A
passage of ``k + WINDOW - 1`` words that two texts share therefore has a
fingerprint in common, at the same place in both.  Each fingerprint carries the
hashes of the words around it, so that a hit is extended to both sides right
after the join, without going back to the texts.

An item shorter than a passage is looked for whole: for each such length present
in the benchmark, the fingerprints are all grams of that length.

A filter of fixed size with the benchmark's fingerprints runs inside the scan of
the documents, so only fingerprints that are likely to hit are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import may_contain, membership_filter, shared, stored
from quarry.llm.words import ALPHANUMERIC, gram_hashes, hash_words, text_slices

GRAM = 5

_HIT = "struct<length:int, print:long, at:long, before:array<long>, after:array<long>>"


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbours, the last one of equal hashes."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    # The rank of a later position is lower among equals.
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], window)
    places = np.arange(len(views)) + views.argmin(axis=1)
    return np.unique(len(hashes) - 1 - places)


def _around(words: np.ndarray, start: int, end: int, first: int, last: int, reach: int) -> dict:
    """Hashes of up to ``reach`` words on both sides of [first, last), the nearest first."""
    return {"before": words[max(start, first - reach):first][::-1].view(np.int64),
            "after": words[last:min(end, last + reach)].view(np.int64)}


def _fingerprints(words: np.ndarray, offsets: np.ndarray, lengths: list[int], passage: int,
                  item_side: bool, filled: np.ndarray | None) -> list[list[dict]]:
    """Fingerprints of every text, by text.

    ``lengths`` lists the item lengths to look for, ``passage`` standing for all
    that are at least as long.  On the item side, each item has prints only of
    its own length.
    """
    found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    sizes = np.diff(offsets)
    for length in lengths:
        size = min(GRAM, length) if length == passage else length
        window = length - size + 1
        grams = gram_hashes(words, size)
        hits = None if filled is None else may_contain(filled, grams)
        if hits is not None and not hits.any():
            continue
        for i in np.flatnonzero((np.minimum(sizes, passage) == length) if item_side else sizes >= length).tolist():
            start, end = int(offsets[i]), int(offsets[i + 1])
            if hits is not None and not hits[start:end - size + 1].any():
                continue
            places = start + winnow(grams[start:end - size + 1], window)
            if hits is not None:
                places = places[hits[places]]
            found[i] += [{"length": length, "print": int(grams[p].view(np.int64)), "at": p - start,
                          **_around(words, start, end, p, p + size, length - size)} for p in places.tolist()]
    return found


def _scan(lengths: list[int], passage: int, item_side: bool, sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = sent.value if sent else None
        kind = pa.list_(pa.struct([("length", pa.int32()), ("print", pa.int64()), ("at", pa.int64()),
                                   ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))]))
        for batch in batches:
            ids, texts = batch.columns
            for start, end in text_slices(texts):
                words = hash_words(texts.slice(start, end - start), ALPHANUMERIC)
                prints = _fingerprints(words.hashes, words.offsets, lengths, passage, item_side, filled)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, end - start), pa.array(np.diff(words.offsets)), pa.array(prints, kind)],
                    ["id", "n_words", "prints"])
    return run


def _run_length(a: str, b: str) -> F.Column:
    """How many leading elements of two arrays are equal."""
    same = F.expr(f"zip_with({a}, {b}, (x, y) -> coalesce(x = y, false))")
    stop = F.array_position(same, False)
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1)


def shared_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                    text_column: str = "text", passage_words: int = 13) -> tuple[DataFrame, DataFrame]:
    """Find the passages that documents share with benchmark items.

    A passage is ``passage_words`` consecutive words of an item, or the whole
    item if it has fewer words.  Words are runs of letters, digits and all
    characters outside ASCII, and compare with A-Z as a-z.  Null texts and texts
    without words share nothing.

    Returns the documents as ``row, id, n_words`` (``row`` tells rows that repeat
    an id apart) and the passages as ``row, item, start, end``: word positions in
    the document, end exclusive.  A passage longer than the shortest one may be
    reported in overlapping parts.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    sizes = texts.mapInArrow(_scan([], passage_words, True, None), f"id string, n_words long, prints array<{_HIT}>")
    lengths = sorted(r[0] for r in sizes.where("n_words > 0")
                     .select(F.least("n_words", F.lit(passage_words))).distinct().collect())
    benchmark = (texts.mapInArrow(_scan(lengths, passage_words, True, None),
                                  f"id string, n_words long, prints array<{_HIT}>")
                 .select(F.col("id").alias("item"), F.inline("prints")).distinct().checkpoint())
    filled = shared(spark, membership_filter(benchmark.select("print")))

    scan = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                    F.col(text_column).alias("text"))
        .select(F.struct("row", "id").alias("id"), "text")
        .mapInArrow(_scan(lengths, passage_words, False, filled),
                    f"id struct<row:long, id:{docs.schema[id_column].dataType.simpleString()}>, "
                    f"n_words long, prints array<{_HIT}>")
        .select("id.row", "id.id", "n_words", "prints"), "fingerprints")

    hits = scan.select("row", F.inline("prints")).join(
        benchmark.select("item", "length", "print", F.col("before").alias("item_before"),
                         F.col("after").alias("item_after")), ["length", "print"])
    left, right = _run_length("before", "item_before"), _run_length("after", "item_after")
    size = F.when(F.col("length") == passage_words, F.least(F.lit(GRAM), "length")).otherwise(F.col("length"))
    passages = (hits.select("row", "item", "length", (F.col("at") - left).alias("start"),
                            (F.col("at") + size + right).alias("end"))
                .where("end - start >= length").select("row", "item", "start", "end"))
    return scan.select("row", "id", "n_words"), passages


def contaminated_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                           item_column: str = "item_id", text_column: str = "text",
                           passage_words: int = 13, percent: int = 5) -> DataFrame:
    """Judge every document by how many of its words lie in passages of benchmark items.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words
    inside any shared passage), ``items`` (ids of the items, as strings in string
    order) and ``contaminated``: at least one word is hit, and ``percent`` per
    cent of all.  See :func:`shared_passages` for words, passages, and null and
    empty texts.  A null item id counts as a hit but is not listed.
    """
    rows, found = shared_passages(docs, items, id_column, item_column, text_column, passage_words)
    found = found.checkpoint()
    # Overlapping spans count once: a document's hit words, from its distinct spans in order.
    spans = found.groupBy("row", "start").agg(F.max("end").alias("end"))
    covered = F.expr("""aggregate(sort_array(collect_list(struct(start, end))), struct(0L as n, 0L as upto),
        (s, x) -> struct(s.n + greatest(x.end - greatest(x.start, s.upto), 0L) as n, greatest(s.upto, x.end) as upto),
        s -> s.n)""")
    words = spans.groupBy("row").agg(covered.alias("n_hit"))
    named = found.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = rows.join(words, "row", "left").join(named, "row", "left")
    hit = F.coalesce("n_hit", F.lit(0))
    return result.select(
        F.col("id").alias(id_column), "n_words", hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (hit * 100 >= F.col("n_words") * percent)).alias("contaminated"))
