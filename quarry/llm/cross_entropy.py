"""Domain relevance of texts by cross-entropy difference.

Two word n-gram models are counted over whole tables, one from target texts and one
from the background.  Both use one vocabulary: the words that occur often enough in
both together; all others are one unknown word.  A document's score is the mean, over
its words, of the background model's surprise minus the target model's; higher means
closer to the target.

Texts are gathered into chunks, and each chunk asks once for the counts of its distinct
words and then of its distinct word pairs.  The questions are dealt out by ranges of
64-bit hashes, more ranges the more words there are, so counts are exact at any
size, no task holds all of them, and a common word weighs no more than a rare one.  A
longer context falls back to a shorter one where it has been seen little.

The chunks are stored in buckets, so the texts are never shuffled: only ids, questions and
counts travel.

Where the target is a part of the documents themselves, each is scored by models that
leave it out.  Otherwise a high score would mostly tell what the models have seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored, stored_in_buckets
from quarry.llm.words import ALPHANUMERIC, hash_words, mix, text_slices

#: Words in a chunk, and at most about as many in a range of hashes.
CHUNK_WORDS, RANGE_WORDS = 1 << 21, 1 << 22
#: About as many words of a chunk are scored at once.
SCORED_WORDS = 1 << 17
LEAST_COUNT = 3
#: Weight of the shorter context, in observations.
BACK_OFF = 20.0
#: What the texts of a chunk are for.
TARGET, BACKGROUND, SCORED = 1, 2, 4
#: Stand for rare words and for the start of a text in word pairs.
_UNKNOWN, _START = np.uint64(0), np.uint64(1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_ASKED = "chunk long, role int, range int, keys binary, target binary, background binary"
_TOLD = ("chunk long, role int, range int, target binary, background binary, "
         "known long, rare_target long, rare_background long")


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values, all first bytes before all second bytes and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(kind).ravel()


def _chunks() -> Callable:
    """Gather texts of one role into chunks; a word becomes its place among the distinct ones, the most frequent first."""
    def chunk(role: int, number: int, parts: list[tuple]) -> pa.RecordBatch:
        rows, hashes, sizes = zip(*parts)
        distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.argsort(order)  # small numbers pack better
        words = np.concatenate([rank[np.searchsorted(distinct, part)] for part in hashes])
        rows, sizes = pa.concat_arrays(rows), np.concatenate(sizes).astype(np.int64)
        rows = pa.StructArray.from_arrays([*rows.flatten(), pa.array(sizes)], ["id", "chosen", "n_words"])
        return pa.RecordBatch.from_arrays(
            [pa.array([role << 60 | TaskContext.get().partitionId() << 28 | number]), pa.array([role], pa.int32()),
             pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
             pa.array([_pack(distinct[order])]), pa.array([_pack(words)]), pa.array([len(words)]),
             pa.array([np.count_nonzero(sizes)])],
            ["chunk", "role", "rows", "distinct", "words", "n_words", "n_texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_chunks, number = {}, 0
        for mixed in batches:
            roles = mixed.column(2).to_numpy()
            for role in np.unique(roles).tolist():
                rows, texts, _ = mixed.filter(pa.array(roles == role)).columns
                for start, end in text_slices(texts):
                    words = hash_words(texts.slice(start, end - start), ALPHANUMERIC)
                    parts = open_chunks.setdefault(role, [])
                    parts.append((rows.slice(start, end - start), words.hashes, np.diff(words.offsets)))
                    if sum(len(hashes) for _, hashes, _ in parts) >= CHUNK_WORDS:
                        yield chunk(role, number, open_chunks.pop(role))
                        number += 1
        for role, parts in open_chunks.items():
            yield chunk(role, number, parts)
    return run


def _sizes(row: dict) -> np.ndarray:
    """How many words each text of a chunk has."""
    return row["rows"].values.field("n_words").to_numpy()


def _counted(row: dict) -> np.ndarray:
    """Whether the target and the background model count each text of a chunk."""
    sides = np.repeat([[row["role"] & side != 0] for side in (TARGET, BACKGROUND)], len(row["rows"].values), axis=1)
    sides[0, row["chosen"] or []] = True
    return sides


def _ask(row: dict, keys: np.ndarray, place: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Deal sorted distinct keys and their counts out to the ranges of hashes; each word's key is at ``place``."""
    sizes = _sizes(row)
    counts = [np.bincount(place, np.repeat(side, sizes), len(keys)).astype(np.int64) for side in _counted(row)]
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    bounds = np.append(np.searchsorted(keys, firsts), len(keys))
    used = np.flatnonzero(np.diff(bounds))
    parts = [slice(bounds[k], bounds[k + 1]) for k in used]
    yield pa.RecordBatch.from_arrays(
        [pa.array([row["chunk"]] * len(used), pa.int64()), pa.array([row["role"]] * len(used), pa.int32()),
         pa.array(used, pa.int32()), *(pa.array([_pack(values[p]) for p in parts], pa.binary()) for values in (keys, *counts))],
        ["chunk", "role", "range", "keys", "target", "background"])


def _add_up(asked: pa.Table) -> pa.Table:
    """Add up the counts of one range, and tell every chunk those of its keys; the first row sums up the range."""
    keys = [_unpack(k, np.uint64) for k in asked["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    sides = [np.bincount(place, np.concatenate([_unpack(c) for c in asked[side].to_pylist()]), len(distinct)).astype(np.int64)
             for side in ("target", "background")]
    rare = sides[0] + sides[1] < LEAST_COUNT
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    sums = [np.count_nonzero(~rare), *(int(side[rare].sum()) for side in sides)]
    return pa.table([asked["chunk"], asked["role"], asked["range"],
                     *(pa.array([_pack(side[p]) for p in places], pa.binary()) for side in sides),
                     *(pa.array([n] + [0] * (len(keys) - 1), pa.int64()) for n in sums)],
                    names=[part.split()[0] for part in _TOLD.split(", ")])


def _by_chunk(told: DataFrame, name: str) -> DataFrame:
    return told.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "target", "background"))).alias(name))


def _totals(told: list[dict] | None) -> np.ndarray:
    """Target and background counts of a chunk's keys, in the order of the keys."""
    return np.array([np.concatenate([np.empty(0, np.int64), *(_unpack(part[side]) for part in told or [])])
                     for side in ("target", "background")])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield {name: column[k] if name == "rows" else column[k].as_py()
                   for name, column in zip(batch.schema.names, batch.columns)}


def _ask_words(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            distinct = _unpack(row["distinct"], np.uint64)
            order = np.argsort(distinct)
            yield from _ask(row, distinct[order], np.argsort(order)[_unpack(row["words"])], bits)
    return run


def _pairs(row: dict) -> tuple[np.ndarray, ...]:
    """Sizes of the texts, where they start, their words, the counts of distinct words, which are known, and word pairs."""
    sizes, words, distinct = _sizes(row), _unpack(row["words"]), _unpack(row["distinct"], np.uint64)
    counts = _totals(row["word_counts"])[:, np.argsort(np.argsort(distinct))]
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    known = counts.sum(axis=0) >= LEAST_COUNT
    word = np.where(known, distinct, _UNKNOWN)[words]
    pairs = np.roll(word, 1)
    pairs[starts] = _START
    pairs *= _PAIR
    pairs += word
    for at in range(0, len(pairs), SCORED_WORDS):
        pairs[at:at + SCORED_WORDS] = mix(pairs[at:at + SCORED_WORDS])
    return sizes, starts, words, counts, known, pairs


def _ask_pairs(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            yield from _ask(row, *np.unique(_pairs(row)[-1], return_inverse=True), bits)
    return run


def _within(owner: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """How often each term occurs in its own text."""
    _, place, counts = np.unique(owner * (terms.max(initial=0) + 1) + terms, return_inverse=True, return_counts=True)
    return counts[place]


def _together(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Texts to score at once, and their words; a long text makes its share larger."""
    ends = np.cumsum(sizes)
    bounds = np.append(np.flatnonzero(np.diff((ends - sizes) // SCORED_WORDS, prepend=-1)), len(sizes)).tolist()
    for first, last in zip(bounds[:-1], bounds[1:]):
        yield slice(first, last), slice(ends[first] - sizes[first], ends[last - 1])


def _score(n_words: np.ndarray, n_texts: np.ndarray, rare: np.ndarray, vocabulary: int, leave_out: bool) -> Callable:
    def scored(row: dict) -> Iterator[pa.RecordBatch]:
        all_sizes, _, all_words, counts, known, pairs = _pairs(row)
        pairs = np.unique(pairs, return_inverse=True)[1]
        pair_counts, counted, ids = _totals(row["pair_counts"]), _counted(row), row["rows"].values.field("id")
        for some_texts, some_words in _together(all_sizes):
            sizes, words, place = all_sizes[some_texts], all_words[some_words], pairs[some_words]
            ends = np.cumsum(sizes)
            starts = (ends - sizes)[sizes > 0]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            own_words = _within(owner, np.where(known[words], words, len(known)))
            own_pairs = _within(owner, place)
            gain = np.zeros(len(words) + 1)
            for side, sign, single, double, total, texts, unknown in zip(
                    counted[:, some_texts], (1, -1), counts, pair_counts, n_words, n_texts, rare):
                own = (side & leave_out)[owner]  # whether the model has counted the word's text
                single = np.where(known[words], single[words], unknown) - own * own_words
                context = np.roll(single, 1)
                context[starts] = texts - own[starts]
                shorter = (single + 1) / (total - own * sizes[owner] + vocabulary)
                gain[1:] += sign * np.log((double[place] - own * own_pairs + BACK_OFF * shorter) / (context + BACK_OFF))
            gain = np.cumsum(gain)
            yield pa.RecordBatch.from_arrays(
                [ids[some_texts], pa.array(sizes), pa.array((gain[ends] - gain[ends - sizes]) / np.maximum(sizes, 1))],
                ["id", "n_words", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            yield from scored(row)
    return run


def cross_entropy_difference(docs: DataFrame, target: DataFrame | Column, background: DataFrame | None = None,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by how much better a model of ``target`` predicts it than one of ``background``.

    ``target`` is a condition that holds for the target texts among ``docs``, or a table that
    has their ids but no texts; each document is then scored by counts that leave it out,
    though not its copies.  Or it is a table of texts of its own, and all counts stay whole.
    Such tables ``target`` and ``background`` (``docs`` by default) have a column named like
    the text column; all their rows count.  Returns one row per row of ``docs``: the id,
    ``n_words`` and ``score`` in nats per word.  Texts that are null or have no words score 0.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    condition = target if isinstance(target, Column) else F.lit(False)
    among = isinstance(target, Column) or text_column not in target.columns

    def with_role(texts: DataFrame, role: int) -> DataFrame:
        own = (F.col(id_column), condition) if texts is docs else (F.lit(None).cast(kind), F.lit(False))
        return texts.select(F.struct(own[0].alias("id"), F.coalesce(own[1], F.lit(False)).alias("chosen")).alias("row"),
                            F.col(text_column).alias("text"), F.lit(role).alias("role"))

    texts = with_role(docs, SCORED if background is not None else SCORED | BACKGROUND)
    for others, role in ((None if among else target, TARGET), (background, BACKGROUND)):
        if others is not None:
            texts = texts.unionByName(with_role(others.select(text_column), role))
    texts = texts.mapInArrow(_chunks(), f"chunk long, role int, rows array<struct<id:{kind},chosen:boolean,n_words:long>>, "
                                        "distinct binary, words binary, n_words long, n_texts long")
    texts = stored_in_buckets(texts, "chunk", "text_chunks")

    # Where the target texts are in their chunks, found by ids alone.
    chosen = texts.where(F.col("role") >= SCORED).select("chunk", F.posexplode("rows").alias("place", "row"))
    if among and not isinstance(target, Column):
        chosen = chosen.join(target.select(F.col(id_column).alias("_id")), F.col("row.id") == F.col("_id"), "left_semi")
    else:
        chosen = chosen.where("row.chosen")
    chosen = stored(chosen.groupBy("chunk").agg(
        F.collect_list("place").alias("chosen"), F.sum("row.n_words").alias("n_words"),
        F.count_if(F.col("row.n_words") > 0).alias("n_texts")), "target_places")
    counted = texts.select("role", "n_words", "n_texts").unionByName(
        chosen.select(F.lit(TARGET).alias("role"), "n_words", "n_texts"))
    sums = counted.agg(*(F.sum(F.when(F.col("role").bitwiseAND(side) != 0, F.col(n)).otherwise(0))
                         for n in ("n_words", "n_texts") for side in (TARGET, BACKGROUND))).first()
    sums = [n or 0 for n in sums]
    every = texts.agg(F.sum("n_words")).first()[0] or 0
    bits = max(1, (every // RANGE_WORDS).bit_length())
    texts = texts.join(chosen.select("chunk", "chosen"), "chunk", "left")

    asked = texts.select("chunk", "role", "rows", "distinct", "words", "chosen").mapInArrow(_ask_words(bits), _ASKED)
    told = stored(asked.groupBy("range").applyInArrow(_add_up, _TOLD), "word_counts")
    known, *rare = (n or 0 for n in told.agg(F.sum("known"), F.sum("rare_target"), F.sum("rare_background")).first())
    texts = texts.join(_by_chunk(told, "word_counts"), "chunk", "left")

    asked = texts.select("chunk", "role", "rows", "distinct", "words", "chosen", "word_counts").mapInArrow(_ask_pairs(bits), _ASKED)
    told = asked.groupBy("range").applyInArrow(_add_up, _TOLD).where(F.col("role") >= SCORED)
    return (texts.where(F.col("role") >= SCORED).join(_by_chunk(told, "pair_counts"), "chunk", "left")
            .select("role", "rows", "distinct", "words", "chosen", "word_counts", "pair_counts")
            .mapInArrow(_score(np.array(sums[:2]), np.array(sums[2:]), np.array(rare), known + 1, among),
                        f"id {kind}, n_words long, score double")
            .select(F.col("id").alias(id_column), "n_words", "score"))
