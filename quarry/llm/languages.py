"""Language of a text: known words first, character runs for the others.

A word that the training texts hold is scored by how frequent it is in each language.
An unseen word is scored by its runs of characters instead: the longest ones of which
any is known, with the spaces around the word as characters.  A text's score is the
sum over all of its words, on top of how common each language is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import shared, stored
from quarry.llm.words import EXACT, RunHashes, mix, separated_by, text_slices, word_runs

LONGEST = 4
SUMMED_AT_ONCE = 1 << 20
#: The model keeps this many words and character runs, those most frequent in any language ...
MOST_TERMS = 1 << 18
#: ... or fewer where there are many languages, so that it never has more numbers than this.
MOST_NUMBERS = 1 << 23
#: Natural logarithm of the frequency taken for a term that a language doesn't have.
ABSENT = -16.0
UNKNOWN = "und"

#: Letters are ASCII letters and everything outside ASCII; all other characters count as spaces.
LETTERS = separated_by((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
SPACED = np.where(LETTERS, EXACT, EXACT[0x20])


class _Terms:
    """The words of some texts, and hashes of words and of the character runs in them.

    Every text must start and end with a space.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.starts, self.ends, self.offsets = word_runs(texts, LETTERS)
        self._hashes = RunHashes(self.data, SPACED)
        self._characters = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def words(self) -> np.ndarray:
        return self._hashes.of(self.starts - 1, self.ends + 1)

    def runs(self, size: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``size`` characters in ``words``, with the spaces around: each run's place in ``words``, and its hash."""
        begin = np.searchsorted(self._characters, self.starts[words] - 1)
        numbers = np.maximum(np.searchsorted(self._characters, self.ends[words] + 1) - begin - size + 1, 0)
        owners = np.repeat(np.arange(len(words)), numbers)
        at = np.repeat(begin - np.cumsum(numbers) + numbers, numbers) + np.arange(len(owners))
        return owners, mix(self._hashes.of(self._characters[at], self._characters[at + size]) + np.uint64(size))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            part = batch.slice(start, end - start)
            codes = part["lang"].dictionary_encode()
            terms = _Terms(part["text"])
            owners = np.repeat(codes.indices.to_numpy(), np.diff(terms.offsets))
            _, first, counts = np.unique(mix(terms.words() ^ owners.astype(np.uint64)), return_index=True, return_counts=True)
            # The bytes of the distinct words in a row are the buffer of a text column.
            begin, sizes = terms.starts[first], terms.ends[first] - terms.starts[first]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            letters = terms.data[np.repeat(begin - bounds[:-1], sizes) + np.arange(bounds[-1])]
            words = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([codes.dictionary.take(pa.array(owners[first])), words, pa.array(counts)],
                                             ["lang", "word", "n"])


def _summed(size: int, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    codes, keys, counts = map(np.concatenate, zip(*parts))
    _, first, which = np.unique(mix(keys ^ codes.astype(np.uint64)), return_index=True, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(codes[first]), pa.array(np.full(len(first), size, np.int32)), pa.array(keys[first].view(np.int64)),
         pa.array(np.bincount(which, counts, len(first)).astype(np.int64))], ["code", "size", "term", "n"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and of their character runs; every text is one counted word."""
    waiting = {size: [] for size in range(LONGEST + 1)}
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            codes, counts = (batch[c].slice(start, end - start).to_numpy() for c in ("code", "n"))
            terms = _Terms(batch["text"].slice(start, end - start))
            waiting[0].append((codes, terms.words(), counts))
            for size in range(1, LONGEST + 1):
                owners, keys = terms.runs(size, np.arange(end - start))
                waiting[size].append((codes[owners], keys, counts[owners]))
            for size, parts in waiting.items():
                if sum(len(p[0]) for p in parts) > SUMMED_AT_ONCE:
                    yield _summed(size, parts)
                    parts.clear()
    yield from (_summed(size, parts) for size, parts in waiting.items() if parts)


@dataclass
class LanguageModel:
    """Log frequencies: a row per term, sorted by ``terms``, and a column per language."""

    languages: list[str]
    common: np.ndarray
    terms: np.ndarray
    logs: np.ndarray

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each term, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        rows = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[rows] == hashes, rows, -1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text."""
        terms = _Terms(texts)
        words, first, which = np.unique(terms.words(), return_index=True, return_inverse=True)
        of_words = np.zeros((len(words), len(self.languages)))
        rows = self._rows(words)
        of_words[rows >= 0] = self.logs[rows[rows >= 0]]
        unseen = np.flatnonzero(rows < 0)
        for size in range(LONGEST, 0, -1):
            owners, keys = terms.runs(size, first[unseen])
            rows = self._rows(keys)
            owners, rows = owners[rows >= 0], rows[rows >= 0]
            known = np.bincount(owners, minlength=len(unseen))
            for k in range(len(self.languages)):
                total = np.bincount(owners, self.logs[rows, k], len(unseen))
                of_words[unseen, k] = total / np.maximum(known, 1)
            unseen = unseen[known == 0]
        owners = np.repeat(np.arange(len(texts)), np.diff(terms.offsets))
        totals = np.stack([np.bincount(owners, of_words[which, k], len(texts)) + self.common[k]
                           for k in range(len(self.languages))], axis=1)
        likely = np.exp(totals - totals.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def _spaced(text_column: str) -> Column:
    return F.concat(F.lit(" "), F.lower(F.col(text_column)), F.lit(" "))


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    most_terms: int = MOST_TERMS) -> LanguageModel:
    """Learn from all texts whose language is not null.

    Words and character runs of all of them are counted; the ``most_terms`` that
    are most frequent within any one language make the model.
    """
    known = docs.select(F.col(lang_column).cast("string").alias("lang"), _spaced(text_column).alias("text")).where("lang is not null")
    texts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(texts)
    common = np.log(np.array([texts[name] for name in languages], float))
    if not languages:
        return LanguageModel([], common, np.empty(0, np.uint64), np.empty((0, 0)))
    words = (known.where("text is not null").mapInArrow(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .select((F.array_position(F.lit(languages), F.col("lang")) - 1).alias("code"),
                     F.concat(F.lit(" "), "word", F.lit(" ")).alias("text"), "n"))
    counts = stored(words.mapInArrow(_count_terms, "code long, size int, term long, n long")
                    .groupBy("code", "size", "term").agg(F.sum("n").alias("n")), "language_terms")
    totals = counts.groupBy("code", "size").agg(F.sum("n").alias("total"))
    logs = counts.join(F.broadcast(totals), ["code", "size"]).select("code", "term", F.log(F.col("n") / F.col("total")).alias("log"))
    chosen = (logs.groupBy("term").agg(F.max("log").alias("most")).orderBy(F.desc("most"), "term")
              .limit(min(most_terms, MOST_NUMBERS // len(languages))).select("term"))
    best = logs.join(F.broadcast(chosen), "term").select("term", "code", F.col("log").cast("float").alias("log")).toPandas()
    terms, rows = np.unique(best["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    numbers = np.full((len(terms), len(languages)), ABSENT, np.float32)
    numbers[rows, best["code"].to_numpy(np.int64)] = best["log"]
    return LanguageModel(languages, common - np.log(sum(texts.values())), terms, numbers)


def _predict(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = sent.value
        for batch in batches:
            for start, end in text_slices(batch["text"]):
                scores = model.scores(batch["text"].slice(start, end - start))
                names = pa.array(model.languages).take(pa.array(scores.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(start, end - start), names, pa.array(scores.max(axis=1))],
                                                 ["row", "language", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       language_column: str = "language", score_column: str = "language_score") -> DataFrame:
    """Add the likeliest language of every whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language.  Ties go to the first language by name.
    The two new columns replace columns of their names.
    """
    kept = [c for c in docs.columns if c not in (language_column, score_column)]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                       F.when(F.col(text_column).rlike(r"\p{L}"), _spaced(text_column)).alias("text"))
    readable = F.col("text").isNotNull() & F.lit(bool(model.languages))
    none = rows.where(~readable).select("row.*", F.lit(UNKNOWN).alias(language_column), F.lit(0.0).alias(score_column))
    if not model.languages:
        return none
    found = rows.where(readable).mapInArrow(
        _predict(shared(docs.sparkSession, model)),
        f"row {rows.schema['row'].dataType.simpleString()}, language string, score double")
    return found.select("row.*", F.col("language").alias(language_column), F.col("score").alias(score_column)).union(none)
