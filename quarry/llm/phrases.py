"""Collocations: word runs that belong together, mined from a whole corpus by rolling fingerprints.

Prefix sums of a polynomial over a text's words give the fingerprint of any run of
words in one subtraction.  Words are counted first, then pairs of frequent words,
then runs of three and four whose parts are frequent: others cannot be frequent, so
nothing is lost.  Only fingerprints, counts and a pointer to one text with the run
are shuffled.  A second, independent fingerprint tells apart runs whose first ones
collide.  The words of frequent runs alone are read, from the texts pointed to, where
both fingerprints must be found again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import may_contain, membership_filter, shared, stored
from quarry.llm.words import FOLDED, RunHashes, mix, separated_by, text_slices, word_runs

LONGEST = 4
#: Where counts only tell which runs to look at, this much of a fingerprint does: collisions let more runs pass, never fewer.
SHORT = np.uint64(2**40 - 1)
#: Parts into which a language's phrases are dealt before its best ones are ranked.
RANKING_PARTS = 256

#: Punctuation and line ends, which no phrase crosses; words also end at spaces and tabs.
BREAKS = ~separated_by((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
WORD_BYTES = ~BREAKS & separated_by((0x20, 0x20), (0x09, 0x09))
_SECOND = np.random.default_rng(23).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SECOND_FOLDED = np.concatenate([_SECOND[:65], _SECOND[97:123], _SECOND[91:]])


class Runs:
    """Fingerprints of all runs of words in some texts; ``languages`` has a number per text."""

    def __init__(self, texts: pa.Array, languages: np.ndarray, bits: int):
        self.data, self.starts, self.ends, offsets = word_runs(texts, WORD_BYTES)
        n = len(self.starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
        self._languages = languages.astype(np.uint64)[self.owners]
        pieces = np.cumsum(BREAKS[self.data])[self.starts] if n else self.starts
        #: Whether a word and the next one lie in one piece of one text.
        self.joined = np.append((pieces[1:] == pieces[:-1]) & (self.owners[1:] == self.owners[:-1]), False)[:n]
        self._kept = np.uint64(2**bits - 1)
        self._sums: dict[int, RunHashes] = {}

    def _polynomials(self, which: int) -> RunHashes:
        if which not in self._sums:
            words = RunHashes(self.data, (FOLDED, SECOND_FOLDED)[which]).of(self.starts, self.ends)
            self._sums[which] = RunHashes(np.arange(len(words)), words)
        return self._sums[which]

    def fingerprints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        if not len(at):
            return np.empty(0, np.uint64)
        found = mix(self._polynomials(which).of(at, at + size) ^ self._languages[at])
        return found if which else found & self._kept

    def phrase(self, at: int, size: int) -> str:
        """The run's words in lower case with single spaces between them."""
        return b" ".join(self.data[self.starts[at]:self.ends[at + size - 1]].tobytes().lower().split()).decode()


def _each_slice(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for batch in batches:
        for start, end in text_slices(batch["text"]):
            part = batch.slice(start, end - start)
            yield part, Runs(part["text"], part["language"].to_numpy(), bits)


def _unsigned(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in _each_slice(batches, bits):
            at = np.arange(len(runs.starts))
            _, first, counts = np.unique(runs.fingerprints(at, 1, 1), return_index=True, return_counts=True)
            prints = runs.fingerprints(at[first], 1)
            names = part["lang"].take(pa.array(runs.owners[at[first]]))
            yield pa.RecordBatch.from_arrays([names, _unsigned(prints), pa.array(counts)], ["lang", "print", "n"])
    return run


def _candidates(runs: Runs, frequent: list) -> Iterator[tuple[int, np.ndarray]]:
    """Sizes and positions of runs that may be frequent; ``frequent`` has a filter for each size known so far.

    The last size is one more than that: runs of which both parts one word shorter may be frequent.
    """
    at = np.arange(len(runs.starts))
    for size, known in enumerate(frequent, 1):
        at = at[may_contain(known.value, runs.fingerprints(at, size))]
        yield size, at
        passed = np.zeros(len(runs.starts) + 1, bool)
        passed[at] = True
        at = at[passed[at + 1] & runs.joined[at]]
    yield len(frequent) + 1, at


def _count_longest(frequent: list, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in _each_slice(batches, bits):
            *_, (size, at) = _candidates(runs, frequent)
            prints, counts = np.unique(runs.fingerprints(at, size) & SHORT, return_counts=True)
            yield pa.RecordBatch.from_arrays([_unsigned(prints), pa.array(counts)], ["print", "n"])
    return run


def _count_runs(frequent: list, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in _each_slice(batches, bits):
            keys = part["key"].to_numpy()
            for size, at in _candidates(runs, frequent):
                prints, seconds = runs.fingerprints(at, size), runs.fingerprints(at, size, 1)
                order = np.argsort(seconds)
                prints, seconds, texts = prints[order], seconds[order], keys[runs.owners[at[order]]]
                new = np.ones(len(prints) + 1, bool)
                new[1:-1] = (prints[1:] != prints[:-1]) | (seconds[1:] != seconds[:-1])
                first = np.flatnonzero(new)
                where = np.minimum.reduceat(texts, first[:-1]) if len(prints) else texts
                yield pa.RecordBatch.from_arrays(
                    [_unsigned(prints[first[:-1]]), _unsigned(seconds[first[:-1]]), pa.array(np.diff(first)), pa.array(where)],
                    ["print", "second", "n", "key"])
    return run


def _read_phrases(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                runs = Runs(part["text"], part["language"].to_numpy(), bits)
                wanted = part["runs"].flatten()
                prints, seconds, counts = (wanted.field(i).to_numpy() for i in range(3))
                places = {pair: i for i, pair in enumerate(zip(prints.tolist(), seconds.tolist()))}
                phrases, sizes, totals = [], [], []
                every = np.arange(len(runs.starts))
                for size in range(1, LONGEST + 1):
                    at = every[:max(len(every) - size + 1, 0)]
                    for i in range(size - 1):
                        at = at[runs.joined[at + i]]
                    own = runs.fingerprints(at, size).view(np.int64)
                    listed = np.isin(own, prints)
                    at, own = at[listed], own[listed]
                    for a, pair in zip(at.tolist(), zip(own.tolist(), runs.fingerprints(at, size, 1).view(np.int64).tolist())):
                        if (place := places.pop(pair, None)) is not None:
                            phrases.append(runs.phrase(a, size))
                            sizes.append(size)
                            totals.append(counts[place])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["lang"][0].as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                     pa.array(sizes, pa.int32()), pa.array(totals, pa.int64())], ["lang", "phrase", "size", "n"])
    return run


@dataclass
class PhraseCounts:
    """``phrases``: frequent runs with lang, phrase, size and n; ``words``: the number of words of each lang."""

    phrases: DataFrame
    words: DataFrame


def count_phrases(docs: DataFrame, least: int = 30, text_column: str = "text", lang_column: str = "lang",
                  bits: int = 64) -> PhraseCounts:
    """Exact counts of all runs of one to four words that occur at least ``least`` times in their language.

    A-Z count as a-z.  A null language is ``und``, a null text is empty.  ``bits`` is
    the length of the first fingerprint; a shorter one costs time, not accuracy.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col(text_column).alias("text")).where("text is not null").select(
        "lang", "text", F.xxhash64("lang").alias("language"), F.xxhash64("lang", "text").alias("key"))
    words = stored(texts.mapInArrow(_count_words(bits), "lang string, print long, n long")
                   .groupBy("lang", "print").agg(F.sum("n").alias("n")), "phrase_words")

    def frequent(counts: DataFrame):
        return shared(spark, membership_filter(counts.where(F.col("n") >= least).select("print")))

    known = [frequent(words)]
    while len(known) < LONGEST - 1:
        known.append(frequent(texts.mapInArrow(_count_longest(list(known), bits), "print long, n long")
                              .groupBy("print").agg(F.sum("n").alias("n"))))
    counted = stored(texts.mapInArrow(_count_runs(known, bits), "print long, second long, n long, key long")
                     .groupBy("print", "second").agg(F.sum("n").alias("n"), F.min("key").alias("key"))
                     .where(F.col("n") >= least), "phrase_counts")
    pointed = shared(spark, membership_filter(counted.select("key")))
    wanted = counted.groupBy("key").agg(F.collect_list(F.struct("print", "second", "n")).alias("runs"))
    sources = (texts.mapInArrow(_pointed_texts(pointed), texts.schema).dropDuplicates(["key", "lang", "text"])
               .join(wanted, "key"))
    phrases = sources.mapInArrow(_read_phrases(bits), "lang string, phrase string, size int, n long")
    return PhraseCounts(stored(phrases, "phrases"), words.groupBy("lang").agg(F.sum("n").alias("words")))


def _pointed_texts(pointed) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(pointed.value, batch["key"].to_numpy().view(np.uint64))))
    return run


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text_column: str = "text",
                 lang_column: str = "lang", bits: int = 64) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of every language.

    A phrase that occurs ``a`` times is cut in two after each of its words; with ``l``
    and ``r`` occurrences of the parts, the cut's score is two million times a over
    l + r, rounded down, and the weakest cut counts.  A phrase is left out where a longer
    frequent one that holds it occurs at least four fifths as often.  Columns: lang, rank,
    phrase, a, l, r, n (words of the language) and score.  Tables without frequent phrases
    give no rows.
    """
    counts = count_phrases(docs, least, text_column, lang_column, bits)
    known = counts.phrases.select("lang", "phrase", "n")
    longer = counts.phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    exact = "cast({} as decimal(20, 0))".format

    inside = (longer.where("size > 2").selectExpr(
        "lang", "n", "explode(flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
                     "i -> array_join(slice(words, i, k), ' '))))) as phrase")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    candidates = (longer.join(inside, ["lang", "phrase"], "left")
                  .where(f"within is null or 100 * {exact('within')} < 80 * {exact('n')}"))
    cuts = candidates.selectExpr("lang", "phrase", "n as a", "words", "size", "explode(sequence(1, size - 1)) as cut").selectExpr(
        "lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') as first",
        "array_join(slice(words, cut + 1, size - cut), ' ') as rest")
    scored = (cuts.join(known.selectExpr("lang", "phrase as first", "n as l"), ["lang", "first"])
              .join(known.selectExpr("lang", "phrase as rest", "n as r"), ["lang", "rest"])
              .withColumn("score", F.expr(f"cast(2000000 * {exact('a')} div ({exact('l')} + {exact('r')}) as long)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "weakest.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that ranking a language never takes more than a fixed number of rows.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= most).join(counts.words, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
