"""Collocations, languages and whitening against brute force, on small invented rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.bidiagonal import right_singular
from quarry.llm.languages import identify_languages, learn_languages
from quarry.llm.phrases import collocations
from quarry.llm.whitening import identity_error, learn_whitening, whiten

SCHEMA = "doc_id long, text string, lang string, rank int"


def _phrases(rows, least, most):
    """The strongest phrases, counted in dictionaries."""
    counts, words = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            own.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        within = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i:i + k]] = max(within[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * within[p] < 80 * a:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(8)
    vocabulary = ["a", "B", "c", "d'e", "é", "Ü", "ff", "g.", "h,", "i!", "j\n", "k\r", "\tl", "m  ", "\x1f", " n"]
    rows = [(k, " ".join(rng.choices(vocabulary, range(16, 0, -1), k=rng.randrange(60))), rng.choice(["en", "de", None, "und"]), 0)
            for k in range(150)]
    return rows + rows[:20] + [(None, None, "en", 0), (7, "", None, 0), (8, " . ", "fr", 0), (9, "a b " * 20_000, "long", 0)]


@pytest.mark.parametrize("bits", [64, 6])
def test_collocations_match_counts_in_dictionaries(spark, prose, bits):
    """With six bits nearly all first fingerprints collide."""
    docs = spark.createDataFrame(prose, SCHEMA).repartition(3)
    found = sorted(map(tuple, collocations(docs, least=8, most=25, bits=bits).collect()))
    assert found == _phrases(prose, 8, 25) and len(found) > 50


def test_collocations_of_tables_without_frequent_phrases(spark, prose):
    docs = spark.createDataFrame(prose, SCHEMA)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs, least=10**6).count() == 0


@pytest.fixture(scope="module")
def languages(spark):
    """Two invented languages with few common words but their own syllables."""
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "örk", "elt"]}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 6))) for _ in range(8)) + " 12 the.", lang, k)
            for k in range(200) for lang in ("aa", "bb")]
    return spark.createDataFrame([*rows, (900, "Unbekannt schungörk ELTUNG", None, 0), (901, None, "aa", 0), (902, "", None, 0),
                                  (903, "12 — 34!", None, 0), (904, "語", None, 0), (905, "ungelt " * 50_000, None, 0)],
                                 "doc_id long, text string, lang string, language int")


def test_languages_of_unseen_texts(languages):
    model = learn_languages(languages.where("doc_id < 100"))
    found = identify_languages(languages, model).collect()
    assert all(r.language == r.lang for r in found if r.doc_id < 900) and len(found) == 406
    odd = {r.doc_id: (r.language, r.language_score) for r in found if r.doc_id >= 900}
    assert odd[901] == odd[902] == odd[903] == ("und", 0.0)
    assert odd[900][0] == odd[905][0] == "bb" and odd[905][1] > 0.99 and odd[904][0] in ("aa", "bb")


def test_known_words_count_before_their_characters(spark):
    """``lolo`` looks like the first language, but only the second one uses it as a word."""
    docs = spark.createDataFrame([("aa", "lolol lololi ololo alolo"), ("bb", "lolo schung")] * 3, "lang string, text string")
    asked = spark.createDataFrame([("lolo",), ("lolola",)], "text string")
    found = {r.text: r.language for r in identify_languages(asked, learn_languages(docs)).collect()}
    assert found == {"lolo": "bb", "lolola": "aa"}


def test_languages_without_training_texts(languages):
    model = learn_languages(languages.limit(0))
    assert {(r.language, r.language_score) for r in identify_languages(languages, model).collect()} == {("und", 0.0)}
    assert identify_languages(languages.limit(0), learn_languages(languages)).count() == 0


@pytest.mark.parametrize("name", ["normal", "identity", "low rank", "close", "graded", "one", "zero"])
def test_singular_values_and_vectors(name):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    matrix = {"normal": rng.normal(size=(40, 40)), "identity": np.eye(40), "one": np.array([[-3.0]]), "zero": np.zeros((5, 5)),
              "low rank": np.outer(rng.normal(size=40), rng.normal(size=40)),
              "close": turn @ np.diag(2 - 1e-9 * np.arange(40)), "graded": turn @ np.diag(10.0 ** -np.arange(40)) @ turn.T}[name]
    squares, vectors, total = right_singular(matrix, 10)
    values = np.linalg.svd(matrix, compute_uv=False)
    assert len(squares) == {"low rank": 1, "one": 1, "zero": 0}.get(name, 10)
    assert np.allclose(np.sqrt(squares), values[:len(squares)], rtol=1e-10, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * max(values[0], 1) ** 2)
    assert total == pytest.approx((values ** 2).sum())


def test_whitening_far_from_the_origin(spark):
    """In more partitions than triangles are merged at once."""
    rng = np.random.default_rng(2)
    rows = (10**9 + rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 50).astype(np.int64)
    rows[:, 5] = rows[:, 4]
    rows[:100] = rows[0]
    vectors = spark.createDataFrame([(k, r.tolist(), "x") for k, r in enumerate(rows)], "id long, vector array<long>, whitened string")
    vectors = vectors.repartition(40).checkpoint()
    model = learn_whitening(vectors, most=12)
    found = whiten(vectors, model)
    assert identity_error(found, model) < 1e-9
    exact = [sum((700 * x - s) ** 2 for x, s in zip(r, map(int, rows.sum(axis=0)))) for r in rows.tolist()]
    got = sorted(map(tuple, found.select("id", "deviation", F.size("whitened")).collect()))
    assert got == [(k, d, 11) for k, d in enumerate(exact)]
    centred = rows - rows.mean(axis=0)
    assert np.allclose(model.variances, np.linalg.eigvalsh(centred.T @ centred / 700)[:0:-1])


def test_whitening_of_odd_tables(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [0.5, -1.0], 1), (3, None, 0), (4, [nan, 1.0], 0), (5, [None, 1.0], 0),
            (6, [inf, 1.0], 0), (None, [3e38, 0.0], 0)]
    for name, kept in (("some", rows), ("same", rows[:2]), ("none", rows[3:7])):
        spark.createDataFrame(kept, "vec_id long, embedding array<float>, n int").write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found = queries.whitened_embeddings(spark, f"{scratch}/{name}").collect()
        assert len(found) == {"some": 8, "same": 0, "none": 0}[name]
