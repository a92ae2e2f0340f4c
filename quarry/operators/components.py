"""Connected components of a large, possibly skewed graph, as DataFrame jobs.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).  Every step is a grouped
``min`` and one equi-join, so a node with millions of neighbours is reduced
map-side.  The minimum is checkpointed before the join: only then can adaptive
execution split the join partition of such a node, as a join straight on an
aggregate of the same key must keep the key in one task.  No
step emits the pairs of a neighbourhood.  The edge set shrinks towards a
forest of stars whose centres are the smallest node of each component; the
loop ends as soon as the edges form such a forest.  Each round is checkpointed
to the session's checkpoint folder, which cuts the lineage so a lost executor
only recomputes the current round.  The number of rounds grows with the
logarithm of the component diameter, not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root


def _orient(edges: DataFrame, dedupe: bool = True) -> DataFrame:
    """Edges as (u, v) with u > v and no self-loops; repeats removed if ``dedupe``."""
    oriented = (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                .where(F.col("u") != F.col("v")))
    return oriented.distinct() if dedupe else oriented


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``a`` to the smallest node around ``a``."""
    n = _both_ways(e)
    low = n.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")).checkpoint()
    out = n.where(F.col("b") > F.col("a")).join(low, "a").select(
        F.col("b").alias("src"), F.col("m").alias("dst"))
    # Repeats are harmless to the small-star step that follows, which removes them.
    return _orient(out, dedupe=False)


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``a`` and its smaller neighbours to the smallest of them."""
    low = e.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    out = e.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        low.select(F.col("u").alias("src"), F.col("m").alias("dst")))
    return _orient(out)


def _is_star_forest(e: DataFrame) -> bool:
    """Every leaf has one centre, and no centre is itself a leaf (one job)."""
    leaves = e.groupBy("u").agg(F.count(F.lit(1)).alias("centres"))
    centre_is_leaf = e.select(F.col("v").alias("u")).join(leaves, "u", "left_semi")
    two_centres = leaves.where(F.col("centres") > 1).select("u")
    return centre_is_leaf.unionByName(two_centres).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst`` with
    ids of the same type.  Returns ``id, component``; an isolated node is its
    own component.  Ids must be comparable (strings compare by code point).
    """
    work_root(nodes.sparkSession)  # makes sure a checkpoint folder is set
    e = _orient(edges).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    leaf_to_centre = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (nodes.select("id").distinct().join(leaf_to_centre, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
