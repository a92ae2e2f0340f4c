"""The functions that work on whole folders: their columns, digests and settings, on small invented tables."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from quarry.llm import queries

#: All addresses and numbers are made up for the test.
TEXTS = {1: "Mail x.y@mail.example or 10.0.0.7, then +1 (487) 555-7209.", 2: "é 4111 1111 1111 1111 é a@b.example",
         3: "What is the tallest tower in the old town of the small river valley today", 4: None, 5: "",
         6: "in front " + "what is the tallest tower in the old town of the small river " + "z " * 300, 7: "Short item"}
ITEMS = {10: TEXTS[3], 9: "the tallest tower in the old town of the small river valley today", 8: "short ITEM!", 7: None}
PAGES = {1: "https://a.net/en/x", 2: "http://www.Example.net/en/x?y", 3: "https://example.net/de/", 4: "https://example.com/de/1",
         5: "https://b.example.com/fr#/de/", 6: "ftp://w.org/fr/", 7: "no address", 8: None, 9: "https://notexample.com/de/"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(3)
    for name, rows, schema in [
            ("documents", list(TEXTS.items()), "doc_id long, text string"),
            ("benchmark", list(ITEMS.items()), "item_id long, text string"),
            ("pages", [(k, u, f"<body><article><p>Pag&eacute;  {k}</p></article></body>") for k, u in PAGES.items()],
             "page_id long, url string, html string"),
            ("embeddings", [(k, rng.normal(size=4).tolist()) for k in range(100)] + [(100, None), (120, [0.0] * 4)],
             "vec_id long, embedding array<float>")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{made}/{name}.parquet")
    return made


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_overlap(spark, folder):
    expected = []
    for doc, text in TEXTS.items():
        words, hit, items = _words(text), set(), set()
        for item, passage in ITEMS.items():
            own = _words(passage)
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1) if own else ():
                if tuple(words[i:i + size]) in windows:
                    items.add(str(item))
                    hit |= set(range(i, i + size))
        expected.append((doc, len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(words)))
    found = queries.benchmark_overlap(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.collect())) == expected
    # Items 10 and 9 in string order, and a shared passage too short to matter in a long text.
    assert expected[2][4] == sha256(b"10,9").hexdigest() and expected[5][2] == 13 and not expected[5][5]


def test_personal_data_spans(spark, folder):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    parts = [("email", "x.y@mail.example"), ("ip", "10.0.0.7"), ("phone", "+1 (487) 555-7209")]
    base = ",".join(f"{kind}:{TEXTS[1].index(part)}:{TEXTS[1].index(part) + len(part)}" for kind, part in parts)
    assert found[1].base_sha256 == sha256(base.encode()).hexdigest()
    assert found[2].base_sha256 == sha256(b"email:24:35,card:2:21").hexdigest()
    assert tuple(found[2])[1:5] == (1, 0, 1, 0)
    assert found[4].base_sha256 == found[5].base_sha256 == sha256(b"").hexdigest() and found[4].spans == ""


def test_url_verdicts(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, folder).collect()}
    assert found == {
        1: ("a.net", "/en/x", "net/", "block"), 2: ("www.example.net", "/en/x", "example.net/en/", "allow"),
        3: ("example.net", "/de/", "net/", "block"), 4: ("example.com", "/de/1", "example.com/de/", "block"),
        5: ("b.example.com", "/fr", None, "allow"), 6: ("w.org", "/fr/", "org/fr/", "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notexample.com", "/de/", None, "allow")}


def test_page_main_texts(spark, folder):
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_main_texts(spark, folder).collect()}
    assert found == {k: (u, f"Pagé {k}", 6) for k, u in PAGES.items()}


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, folder).collect()
    assert {r.doc_id: (r.piece, r.start, r.length, r.ids_crc32) for r in rows} == {
        k: (0, 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for k, ids in
        ((k, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for k, t in TEXTS.items())}
    assert len({r.sequence_id for r in rows}) == 1 and len(rows) == len(TEXTS)


def test_embedding_neighbours(spark, folder):
    vectors = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding and any(r.embedding)}
    found = queries.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect()
    expected = [(q, rank, v) for q in range(0, 100, 20) for rank, (_, v) in enumerate(
        sorted((-float(vectors[q] @ x), v) for v, x in vectors.items() if v != q)[:20], 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected
    assert all(r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12) for r in found)
