"""How deep each node lies in the dense parts of a large graph.

The core number of a node is the largest k for which it belongs to a set of nodes that
each have k neighbours in the set.  It starts as the number of neighbours; in every
round it falls to the largest k for which k neighbours are at k or more, until nothing
changes.  Neighbours are counted by value before they meet in one task, so
a node with millions of them takes only as many rows as they have different values.
Nodes that hang on by a single neighbour have core 1 and are taken off first, so the rounds
work on what may lie deeper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import written


TRIMMED_AT_LEAST = 0.05


def _trim(both: DataFrame) -> DataFrame:
    """Drop the edges of nodes with a single neighbour, while that pays."""
    left = both.count()
    while left:
        before = left
        several = both.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id").transform(written, "cores")
        both = (both.join(several, "id", "left_semi").join(several.withColumnRenamed("id", "other"), "other", "left_semi")
                .transform(written, "cores"))
        left = both.count()
        if before - left <= TRIMMED_AT_LEAST * before:
            break
    return both


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, core`` for every node of the undirected ``edges`` (``src``, ``dst``); repeats and self-loops don't count."""
    once = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a != b").distinct()
    both = once.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        once.select(F.col("b").alias("id"), F.col("a").alias("other"))).transform(written, "cores")
    nodes = both.select("id").distinct()
    both = _trim(both)
    cores = both.groupBy("id").agg(F.count(F.lit(1)).alias("core")).transform(written, "cores")
    falling = Window.partitionBy("id").orderBy(F.desc("value"))
    changed = True
    while changed:
        values = (both.join(cores.select(F.col("id").alias("other"), F.col("core").alias("value")), "other")
                  .groupBy("id", "value").agg(F.count(F.lit(1)).alias("n")))
        supported = (values.withColumn("at_least", F.sum("n").over(falling))
                     .groupBy("id").agg(F.max(F.least("value", "at_least")).alias("supported")))
        now = cores.join(supported, "id").select("id", F.col("core").alias("before"), F.least("core", "supported").alias("core")).transform(written, "cores")
        changed = not now.where("core != before").isEmpty()
        cores = now.select("id", "core")
    return nodes.join(cores, "id", "left").select("id", F.coalesce("core", F.lit(1)).alias("core")).transform(written, "cores")


def core_clusters(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """``id, cluster``: the smallest node reached from each one through nodes whose core is at least its own.

    An edge takes part once for every core number that occurs up to its weaker end's.
    """
    src, dst = (cores.select(F.col("id").alias(c), F.col("core").alias(f"{c}_core")) for c in ("src", "dst"))
    # A core number k takes k * k / 2 edges, so there are few of them.
    levels = F.array(*(F.lit(r["core"]) for r in cores.select("core").distinct().collect())).cast("array<bigint>")
    inside = edges.select("src", "dst").distinct().join(src, "src").join(dst, "dst").select(
        "src", "dst", F.explode(F.filter(levels, lambda k: k <= F.least("src_core", "dst_core"))).alias("level"))
    leveled = inside.select(*(F.struct("level", F.col(c).alias("id")).alias(c) for c in ("src", "dst")))
    own = cores.select(F.struct(F.col("core").alias("level"), "id").alias("id"))
    ends = leveled.select(F.col("src").alias("id")).unionByName(leveled.select(F.col("dst").alias("id"))).unionByName(own)
    return (connected_components(ends, leveled).join(own, "id", "left_semi")
            .select(F.col("id.id").alias("node"), F.col("component.id").alias("cluster")).withColumnRenamed("node", "id"))
