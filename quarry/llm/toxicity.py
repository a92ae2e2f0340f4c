"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the first bytes of longer words, which
catch inflected and compound forms.  Terms that toxic and other labelled texts use
about equally often are left out.  The machine learns a weight for each remaining
term and for each pair, such as an insult next to the mention of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.factorization import FactorizationMachine, fit
from quarry.llm.storage import shared
from quarry.llm.words import ALPHANUMERIC, FOLDED, RunHashes, text_slices, word_runs

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7, 8)
#: Bounds of what is learned from: labelled texts, and terms that tell the labels apart.
MOST_TEXTS, MOST_TERMS = 30_000, 8_192
#: By how many standard errors a term's shares among toxic and other texts must differ.
LEAST_DIFFERENCE = 5.0


def _terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and term bucket; only buckets for which ``wanted`` is not 0."""
    data, starts, ends, offsets = word_runs(texts, ALPHANUMERIC)
    owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if not len(starts):
        return owners, owners
    hashes = RunHashes(data, FOLDED)
    found = []
    for size in (None, *PREFIXES):
        longer = slice(None) if size is None else np.flatnonzero(ends - starts > size)
        last = ends if size is None else starts[longer] + size
        bucket = (hashes.of(starts[longer], last) & np.uint64(BUCKETS - 1)).astype(np.int64)
        own = owners[longer]
        if wanted is not None:
            keep = np.flatnonzero(wanted[bucket])
            bucket, own = bucket[keep], own[keep]
        found.append(own * BUCKETS + bucket)
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        labels, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        for start, end in text_slices(texts):
            owners, buckets = _terms(texts.slice(start, end - start))
            toxic = labels[start:end][owners] == 1
            counts[0] += np.bincount(buckets[~toxic], minlength=BUCKETS)
            counts[1] += np.bincount(buckets[toxic], minlength=BUCKETS)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                     ["bucket", "clean", "toxic"])


def _known_terms(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                owners, buckets = _terms(batch.column(1).slice(start, end - start), sent.value)
                rows = sent.value[buckets].astype(np.int32)
                bounds = np.searchsorted(owners, np.arange(end - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.ListArray.from_arrays(bounds, rows)],
                    ["label", "rows"])
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most_texts: int = MOST_TEXTS) -> FactorizationMachine:
    """Learn from labelled documents.

    At most ``most_texts`` labelled ids are used, chosen by a hash of the id, so
    what reaches the executors and the driver is bounded.  Ids and labels that are null
    take no part.  Without labelled texts every score is one half.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(most_texts))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(chosen), "id").select("label", "text"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    rows = np.zeros(BUCKETS, np.int32)
    if clean and toxic:
        share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
        difference = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(
            share * (1 - share) * (1 / clean + 1 / toxic) + 1e-12)
        telling = (texts.mapInArrow(_count_terms, "bucket long, clean long, toxic long")
                   .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                   .select("bucket", difference.alias("difference")).where(F.col("difference") >= LEAST_DIFFERENCE)
                   .orderBy(F.desc("difference"), "bucket").limit(MOST_TERMS).toPandas())
        rows[telling["bucket"].to_numpy(np.int64)] = np.arange(1, len(telling) + 1)
    sent = shared(docs.sparkSession, rows)
    known = texts.mapInArrow(_known_terms(sent), "label int, rows array<int>").toPandas()
    owners = np.repeat(np.arange(len(known)), known["rows"].map(len).to_numpy(np.int64))
    joined = np.concatenate([np.empty(0, np.int64), *known["rows"]]).astype(np.int64)
    return fit(rows, owners, joined, known["label"].to_numpy(float))


def _score(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: FactorizationMachine = sent.value
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                owners, buckets = _terms(batch.column(1).slice(start, end - start), model.features)
                scores = model.scores(owners, model.features[buckets], end - start)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(scores)],
                                                 ["row", "score"])
    return run


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_column: str = "text",
                   score_column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every document; higher means more likely toxic.

    The whole text is read.  A null or empty text gets the score of a text without
    telling terms.  ``score_column`` replaces a column of that name.
    """
    kept = [c for c in docs.columns if c != score_column]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(text_column).alias("text"))
    return (rows.mapInArrow(_score(shared(docs.sparkSession, model)),
                            f"row {rows.schema['row'].dataType.simpleString()}, score double")
            .select("row.*", F.col("score").alias(score_column)))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))
