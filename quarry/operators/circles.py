"""Circles in a large directed graph: groups of nodes that all reach one another.

Every node learns the lowest node it reaches, and then, among nodes that agree on it,
the lowest node that reaches it.  Nodes for which both are the same form a group;
the others go into the next pass.  Labels jump to the labels of their labels, so
long circles don't need as many steps as they have nodes, and nodes are ordered by a
hash, so long chains don't need as many passes.  Each step is a join and a grouped
minimum, written to storage, so a lost executor repeats only the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import written

TRIMMED_AT_LEAST = 0.05


def _trim(links: DataFrame) -> DataFrame:
    """Drop links from nodes that nothing reaches and to nodes that reach nothing, while that pays."""
    left = links.count()
    while left:
        before = left
        links = (links.join(links.select(F.col("above").alias("node")).distinct(), "node", "left_semi")
                 .join(links.select(F.col("node").alias("above")).distinct(), "above", "left_semi").transform(written, "circles"))
        left = links.count()
        if before - left <= TRIMMED_AT_LEAST * before:
            break
    return links


def _lowest(links: DataFrame, start: str, end: str) -> DataFrame:
    """``node, low``: the lowest node that each node reaches from ``start`` to ``end``, itself included."""
    labels = (links.select(F.col(start).alias("node")).unionByName(links.select(F.col(end).alias("node"))).distinct()
              .select("node", F.col("node").alias("low")).transform(written, "circles"))
    changed = True
    while changed:
        seen = (links.join(labels.select(F.col("node").alias(end), "low"), end)
                .groupBy(F.col(start).alias("node")).agg(F.min("low").alias("seen")))
        nearer = labels.join(seen, "node", "left").select(
            "node", F.col("low").alias("before"), F.least("low", "seen").alias("low")).transform(written, "circles")
        further = nearer.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        labels = nearer.join(further, "low").select("node", "before", F.col("lower").alias("low")).transform(written, "circles")
        changed = not labels.where("low != before").isEmpty()
        labels = labels.select("node", "low")
    return labels


def circles(links: DataFrame) -> DataFrame:
    """Every node that reaches itself through others, with its circle.

    ``links`` has ``node`` and ``above``, of one comparable type; repeated links, links of
    a node to itself and links with a null end count for nothing.  Returns ``node, circle``;
    ``circle`` is one of the circle's nodes.  Circles that share a node are one.
    """
    ordered = [F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id")).alias(c) for c in ("node", "above")]
    left = _trim(links.where("node is not null and above is not null and node != above").select(*ordered).distinct().transform(written, "circles"))
    found = left.select("node", F.col("node").alias("circle")).limit(0)
    while not left.isEmpty():
        reaches = _lowest(left, "node", "above")
        # Nodes that reach different lowest nodes lie in different circles.
        inside = (left.join(reaches.withColumnRenamed("low", "down"), "node")
                  .join(reaches.select(F.col("node").alias("above"), F.col("low").alias("other")), "above")
                  .where("down = other").select("node", "above", "down").transform(written, "circles"))
        reached = _lowest(inside, "above", "node").join(inside.select("node", "down").distinct(), "node")
        circle = reached.where("low = down").select("node", F.col("low").alias("circle")).transform(written, "circles")
        found = found.unionByName(circle)
        done = circle.select("node")
        left = _trim(inside.select("node", "above").join(done, "node", "left_anti")
                     .join(done.withColumnRenamed("node", "above"), "above", "left_anti").transform(written, "circles"))
    # The lowest node may be alone: others reach it, but it reaches none of them.
    several = found.groupBy("circle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("circle")
    return found.join(several, "circle", "left_semi").select(F.col("node.id").alias("node"), F.col("circle.id").alias("circle"))
