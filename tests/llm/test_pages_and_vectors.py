"""Page, link and vector operators on small invented rows."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import neighbours
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.page_text import best_path, page_texts, parse, text_at
from quarry.llm.url_filter import host_links, judge_urls

PAGES = "page_id long, url string, html string"
FRAME = ("<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/x>menu</a></nav>"
         "<div class='cookie-notice'>We use cookies</div>{}<div class=comments><p>A reader writes a lot here, really a lot"
         "</div><form>Sign up</form><footer>&copy;</footer></body></html>")


def test_main_text_follows_the_consensus_of_a_host(spark):
    body = "<div class='post-{}'><h1>T&eacute;st</h1><p>One <b>bold</b>er\n  line<p>Two&amp;<script>x='</p>'</script><ul><li>a<li>b</ul></div>"
    aside = "<div class=promoted>" + "<p>much longer text beside it</p>" * 9 + "</div>"
    rows = [(k, "http://h.example/" + str(k), FRAME.format(body.format(k))) for k in range(5)]
    rows += [(5, "http://h.example/5", FRAME.format(body.format(5) + aside)), (6, None, None), (7, "x", ""), (8, "x", "plain < text")]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert [found[k] for k in range(6)] == ["Tést One bolder line Two& a b"] * 6
    assert found[6] == found[7] == "" and len(found) == 9


def test_urls_follow_rules_then_links(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("ok.net", "/en/", "allow"), ("org", "/fr/", "allow")],
                                  "host string, path string, verdict string")
    rows = [(1, "http://A.com/x?u=http://q", '<a href="http://spam.net/">'), (2, "http://www.ok.net/en/1#a", None),
            (3, "http://ok.net/de/", ""), (4, "http://b.com", '<a class=x href=http://good.org/>'), (5, None, None),
            (6, "no scheme", ""), (7, "http://good.org/fr/", '<a href="http://b.com/">'), (8, "http://net", "")]
    found = {r.page_id: tuple(r)[1:5] for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert found == {1: ("a.com", "/x", None, "block"), 2: ("www.ok.net", "/en/1", "ok.net/en/", "allow"),
                     3: ("ok.net", "/de/", "net/", "block"), 4: ("b.com", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("", "", None, "allow"), 7: ("good.org", "/fr/", "org/fr/", "allow"), 8: ("net", "", None, "block")}


def test_many_linkers_do_not_hide_each_other(spark):
    rules = spark.createDataFrame([("spam.net", "/", "block")], "host string, path string, verdict string")
    rows = [(k, f"http://h{k}.com/", '<a href="http://spam.net/">') for k in range(30)]
    rows += [(30, "http://news.com/", '<a href="http://spam.net/">' + "".join(f'<a href="http://n{k}.org/">' for k in range(9)))]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert found == {k: "block" for k in range(30)} | {30: "allow"}


def test_one_link_among_many_pages_blocks_nothing(spark):
    """Against a plain loop over hosts."""
    rules = spark.createDataFrame([("spam.net", "/", "block")], "host string, path string, verdict string")
    spam, other = '<a href="http://spam.net/">', '<a href="http://n.org/">'
    rows = [(k, "http://large.com/", spam if k == 0 else "") for k in range(200)]
    rows += [(200 + k, "http://bad.com/", spam * 3 + other) for k in range(5)] + [(300, "http://next.com/", '<a href="http://bad.com/">' * 9)]
    links = {"large.com": {"spam.net": 1, None: 200}, "bad.com": {"spam.net": 15, "n.org": 5, None: 5}, "next.com": {"bad.com": 9, None: 1}}
    expected = {"spam.net": 1.0}
    for _ in range(20):
        for host, own in links.items():
            expected[host] = 0.85 * sum(expected.get(to, 0) * n for to, n in own.items()) / sum(own.values())
    found = {r.host: (r.distrust, r.verdict) for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert {h: d for h, (d, _) in found.items()} == pytest.approx({h: expected[h] for h in links}, abs=1e-6)
    # The last one links to no blocked host itself, and its score stays just below 0.4.
    assert {h: v for h, (_, v) in found.items()} == {"large.com": "allow", "bad.com": "block", "next.com": "allow"}
    assert all((expected[h] >= 0.4) == (v == "block") for h, (_, v) in found.items())


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    rows = [(1, "http://a.com/", '<a href="//Spam.net/x?u=http://q.org"><a href="/own"><a href="http://b.com">')]
    found = {tuple(r) for r in host_links(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {("a.com", "spam.net", 1), ("a.com", "b.com", 1)}


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class=body>{}</div></article>",
    "<article><h1><a href=/1>Title</a></h1><div class=body>{}</div></article>",
    "<div class=post><div class=lead>Title</div><div class=body>{}</div></div>"])
def test_main_text_keeps_what_stands_beside_its_largest_part(page):
    text = "A long sentence of the body. " * 20
    nodes, texts = parse(FRAME.format(page.format(text)))
    assert text_at(nodes, texts, best_path(nodes, texts)) == "Title " + text.strip()


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><body><p>Some text</body></html>", "<title>x</title><p>Some text",
    "<head><meta charset=utf-8><title>x</title><p>Some text", "<head><title>x</title>Some <b>text</b>"])
def test_main_text_of_pages_with_omitted_tags(spark, page):
    found = page_texts(spark.createDataFrame([(1, "http://h.example/", page)], PAGES)).first()
    assert found.text == "Some text"


@pytest.mark.parametrize("page, text", [
    ('<h2 id="related-work">Related work</h2><p>One</p><h2 id=search>Search</h2>', "Related work One Search"),
    ("<p title='Don't miss'>First sentence. It's the second.</p>", "First sentence. It's the second."),
    ("<p>Before <img alt=a\" src=b>after</p>", "Before after"),
    ('<p>Before <span class="advert">buy <span>now</span> here</span>after <span class=x>all</span></p>', "Before after all"),
    ('<section id="related-work"><p>Kept</p></section><div id="comments-list"><p>Not kept</p></div>', "Kept")])
def test_main_text_reads_attributes_as_browsers_do(page, text):
    nodes, texts = parse(f"<html><body><article>{page}</article></body></html>")
    assert text_at(nodes, texts, best_path(nodes, texts)) == text


def test_blocks_repeated_on_a_host_are_furniture(spark):
    """A sidebar with a neutral class goes; an article that was copied to many addresses stays."""
    side = "<div class=box><p>Our shop sells everything you may ever need</p></div>"
    page = "<html><body><div class=text><p>{}</p></div>" + side + "</body></html>"
    texts = [f"Article number {k} tells a story of its own, at some length." for k in range(6)]
    rows = [(k, f"http://h.example/{k}", page.format(texts[min(k, 5)])) for k in range(40)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {k: texts[min(k, 5)] for k in range(40)}
    assert page_texts(spark.createDataFrame(rows, PAGES).limit(0)).count() == 0


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        page = "<div>" * depth + "text" + "</section></div>" * depth
        start = time.process_time()
        nodes, texts = parse(page)
        assert text_at(nodes, texts, best_path(nodes, texts)) == "text"
        return time.process_time() - start
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[200:500] = vectors[7]  # many copies, so ties
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] * 12, 0), (2003, [1.0, None] * 6, 0), (2004, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    exact = vectors.astype(float)
    hits = []
    for q, own in found.groupby("query_id"):
        scores = exact @ exact[q]
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != q][:20]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
        hits.append(len(set(order) & set(own.vec_id)) / 20)
    assert len(hits) == 75 and np.mean(hits) >= 0.95
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") % 20 == 0).count() == 2


def test_links_are_worked_on_in_few_equal_groups(spark):
    # Each leaf of the first tree has 1,000 nodes, but for one with half of all.
    leaf = F.when(F.col("id") < 30000, F.lit(5)).otherwise(F.floor(F.col("id") / 1000)) * neighbours.TREES
    dealt = spark.range(60000).select(F.col("id").alias("node"), leaf.alias("leaf"))
    dealt = dealt.unionByName(dealt.withColumn("leaf", F.lit(1)))
    sizes = dealt.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"))
    assert [neighbours._groups(n, 64) for n in (100, 10000, 60000, 600000)] == [4, 4, 4, 37]
    assert neighbours._groups(60000, 640) == 37
    homes = neighbours._homes(dealt, sizes, 4).toPandas()
    assert sorted(homes["centre"]) == list(range(60000))
    counts = homes.groupby("home").size()
    assert list(counts.index) == [0, 1, 2, 3] and counts.between(14500, 15500).all()


def test_neighbours_are_found_beyond_the_leaves(spark, monkeypatch):
    """Leaves that hold one per cent of the vectors only start the graph; its rounds have to find the rest."""
    monkeypatch.setattr(neighbours, "LEAF", 64)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = []
    for q, own in found.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20]) & set(own.vec_id)) / 20)
    assert len(hits) == 300 and np.mean(hits) >= 0.95 and min(hits) >= 0.6


@pytest.fixture()
def folder(spark, scratch):
    """Documents with invented insults, a copy, a benchmark passage and a made-up address."""
    def text(k):
        return " ".join(random.Random(k).choices([f"word{i}" for i in range(400)], k=60))
    texts = {k: text(k) + (" snarkhead" if k % 3 == 0 else "") for k in range(240)}
    texts |= {241: texts[1], 242: text(900), 244: text(245) + " me@mail.example"}
    spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, text(900))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_pipeline_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    clean = {k for k in range(240) if k % 3}
    assert kept == [clean | {241, 242, 244}, clean | {242, 244}, clean | {244}, clean | {244}]
    assert docs.where("doc_id = 244").first().text.endswith(" <email>")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == clean | {244}


def test_pipeline_stages_take_odd_tables(spark, folder):
    """Columns that operators use themselves, nulls in any column, repeated rows, and no rows."""
    names = ["row", "id", "label", "spans", "redacted", "_toxicity", "score", "node", "component_id", "kept", "others"]
    docs = spark.createDataFrame([(1, None, None), (None, "some words", 3), (4, "", 1), (4, "", 1), (5, "to me@mail.example", 9)],
                                 "doc_id long, text string, n_chars long").select("*", *(F.lit(n).alias(n) for n in names))
    for table, rows in ((docs, 5), (docs.where("false"), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, table, folder)
            assert left.columns == docs.columns and left.count() == rows
            assert left.where(" or ".join(f"{n} != '{n}'" for n in names)).isEmpty()
        assert corpus_pipeline.pack(spark, table, folder).count() == rows
    redacted = corpus_pipeline.replace_personal_data(spark, docs, folder).where("doc_id = 5").first()
    assert (redacted.text, redacted.n_chars) == ("to <email>", 10)
