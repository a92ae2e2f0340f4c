"""URL verdicts from host and path rules, and from the link graph where no rule fits.

Trust flows from trusted hosts along links (personalised PageRank), distrust flows
from blocked hosts against them: whoever links to blocked hosts is suspect.  Distrust
is a mean over a host's own links and pages, so it does not matter how many others link to
the same blocked host, and a stray link on one of many pages hardly counts.  A page that no rule covers is blocked if its host's distrust
reaches a threshold and exceeds its trust.

Links between the same two hosts are added up before anything else, so the rounds
work on host pairs, not on pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.page_text import host_of
from quarry.llm.storage import stored
from quarry.session import work_root

DAMPING, ROUNDS, SETTLED = 0.85, 20, 1e-3
LEAST_DISTRUST = 0.4


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links between different hosts as ``src, dst, links``; links inside a host do not count."""
    targets = F.regexp_extract_all(F.col(html_column), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]*)"""), F.lit(1))
    # Without a scheme, what follows two slashes is a host.
    targets = F.transform(targets, lambda t: F.when(t.startswith("//"), F.concat(F.lit("http:"), t)).otherwise(t))
    leading_out = F.filter(targets, lambda t: t.contains("://"))
    return (pages.select(host_of(F.col(url_column)).alias("src"), F.explode(leading_out).alias("target"))
            .select("src", host_of(F.col("target")).alias("dst")).where("src != '' and dst != '' and src != dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS,
              mean: bool = False, neutral: DataFrame | None = None) -> DataFrame:
    """Personalised PageRank over weighted links, as ``host, score``.

    ``seeds`` has distinct ``host`` values.  Every seed sends out a score of 1 in each
    round; a host passes on ``damping`` of what it gets, divided by the weights of
    its links.  With ``mean``, a host gets ``damping`` times the mean score of the hosts
    that link to it, weighted by links, and seeds keep a score of 1; ``neutral`` adds
    ``links`` of score 0 to the mean of each of its ``host`` values.  The rounds end
    when no score changes by :data:`SETTLED` any more.
    """
    work_root(links.sparkSession)
    divided = "dst" if mean else "src"
    weights = links.select(divided, "links")
    if neutral is not None:
        weights = weights.unionByName(neutral.select(F.col("host").alias(divided), "links"))
    total = weights.groupBy(divided).agg(F.sum("links").alias("total")).checkpoint()
    shares = links.join(total, divided).select("src", "dst", (F.col("links") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("host", F.lit(1.0).alias("score")).checkpoint()
    scores = start
    for _ in range(rounds):
        passed = (shares.join(scores.withColumnRenamed("host", "src"), "src")
                  .select(F.col("dst").alias("host"), (F.col("share") * F.col("score") * damping).alias("score")))
        score = F.least(F.sum("score"), F.lit(1.0)) if mean else F.sum("score")
        new = passed.unionByName(start).groupBy("host").agg(score.alias("score")).checkpoint()
        change = (new.join(scores.withColumnRenamed("score", "before"), "host", "left")
                  .agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0])
        scores = new
        if (change or 0) < SETTLED:
            break
    return scores


def _fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules for each host or a domain above it, the longest first, as ``host, rules``."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = F.struct((-F.length(F.concat("domain", "path"))).alias("order"),
                    F.concat("domain", "path").alias("rule"), "path", "verdict")
    return (hosts.select("host", F.explode(domains).alias("domain"))
            .join(rules.select(F.col("host").alias("domain"), "path", "verdict"), "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """Allow or block every page.

    ``rules`` has ``host``, ``path`` (from its first slash) and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the URL's path starts
    with the rule's path; the longest fitting rule decides, and ``block`` comes after
    ``allow`` if a rule is listed with both.  Hosts that a rule blocks as a whole spread
    distrust; other hosts with an ``allow`` rule spread trust.

    Returns one row per row of ``pages``: id, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, and the host's ``trust`` and ``distrust``.  A URL that is null or
    has no ``://`` has an empty host and path, and is allowed.
    """
    urls = stored(pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"),
                               path_of(F.col(url_column)).alias("path")), "urls")
    links = host_links(pages, url_column, html_column).checkpoint()
    known = _fitting_rules(urls.select("host").where("host != ''").distinct().unionByName(
        links.select(F.col("dst").alias("host"))).distinct(), rules).checkpoint()

    whole = F.filter("rules", lambda r: r["path"] == "/")
    blocked = F.coalesce(F.get(whole, F.lit(0))["verdict"] == "block", F.lit(False))
    trusted = F.exists("rules", lambda r: r["verdict"] == "allow") & ~blocked
    trust = propagate(links, known.where(trusted).select("host"))
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    own_pages = urls.where("host != ''").groupBy("host").agg(F.count(F.lit(1)).alias("links"))
    distrust = propagate(against, known.where(blocked).select("host"), mean=True, neutral=own_pages)
    hosts = (known.join(trust.withColumnRenamed("score", "trust"), "host", "full")
             .join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
             .select("host", "rules", F.coalesce("trust", F.lit(0.0)).alias("trust"),
                     F.coalesce("distrust", F.lit(0.0)).alias("distrust")).checkpoint())

    rule = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    by_links = F.when((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return (urls.join(hosts, "host", "left").withColumn("fits", rule)
            .select(F.col("id").alias(id_column), "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce(F.col("fits.verdict"), by_links).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
