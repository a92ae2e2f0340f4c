"""Find what lies at the top of a large directed graph, for every node below.

Chains may be long and may close into circles.  Two steps keep the number of
Spark jobs small:

1. A node with a single link upwards has nothing to decide.  Runs of such nodes
   are skipped by pointer jumping: each round doubles the distance looked ahead,
   on one row per node.
2. Tops are then handed down from node to node where links branch, the fewest
   links first known being replaced when a shorter way turns up.

Each round is checkpointed, so a lost executor repeats only the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root


def _skip_runs(single: DataFrame) -> DataFrame:
    """Send every node with one link to the first node above that has none or several.

    ``single`` has ``node`` and ``above``.  Returns ``node, above, steps, open``;
    ``open`` marks nodes that never get there because they run into a circle.
    """
    jumps = single.select("node", "above", F.lit(1).alias("steps"), F.lit(True).alias("open")).checkpoint()
    left = None
    # The distance to the end of a run takes every value up to the longest one, so
    # a round that ends no run leaves only circles.
    while (still := jumps.where("open").count()) and still != left:
        left = still
        further = jumps.select(F.col("node").alias("above"), F.col("above").alias("next"),
                               F.col("steps").alias("more"), F.col("open").alias("goes_on"))
        jumps = jumps.join(further, "above", "left").select(
            "node", F.coalesce("next", "above").alias("above"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("goes_on", F.lit(False)).alias("open")).checkpoint()
    return jumps


def tops_above(links: DataFrame) -> DataFrame:
    """For every node the tops it reaches by following links, and the fewest links to each.

    ``links`` has ``node`` and ``above``, of one comparable type.  A top is a node
    without a link upwards.  Repeated links, links of a node to itself and links
    with a null end count for nothing.  Returns ``node, top, steps``; a node
    whose links all end in circles has no row.
    """
    work_root(links.sparkSession)  # makes sure a checkpoint folder is set
    links = (links.select("node", "above").where("node is not null and above is not null and node != above")
             .distinct().checkpoint())
    degrees = links.groupBy("node").agg(F.count(F.lit(1)).alias("links"), F.min("above").alias("above")).checkpoint()
    jumps = _skip_runs(degrees.where("links = 1"))
    branching = degrees.where("links > 1").select("node")

    ends = jumps.select(F.col("node").alias("above"), F.col("above").alias("end"), F.col("steps").alias("more"), "open")
    edges = (links.join(branching, "node", "left_semi").join(ends, "above", "left")
             .where("open is null or not open")
             .select("node", F.coalesce("end", "above").alias("above"),
                     (F.coalesce("more", F.lit(0)) + 1).alias("steps"))
             .where("node != above").groupBy("node", "above").agg(F.min("steps").alias("steps")).checkpoint())
    upper = branching.withColumnRenamed("node", "above")
    between = edges.join(upper, "above", "left_semi").checkpoint()

    found = edges.join(upper, "above", "left_anti").select("node", F.col("above").alias("top"), "steps").checkpoint()
    latest = found
    while not latest.isEmpty():
        handed = (between.join(latest.select(F.col("node").alias("above"), "top", F.col("steps").alias("more")), "above")
                  .groupBy("node", "top").agg(F.min(F.col("steps") + F.col("more")).alias("steps")))
        known = found.withColumnRenamed("steps", "known")
        latest = (handed.join(known, ["node", "top"], "left").where("known is null or steps < known")
                  .select("node", "top", "steps").checkpoint())
        found = found.unionByName(latest).groupBy("node", "top").agg(F.min("steps").alias("steps")).checkpoint()

    runs = jumps.where("not open").select("node", "above", "steps")
    through = runs.join(found.select(F.col("node").alias("above"), "top", F.col("steps").alias("more")), "above")
    return (found.unionByName(through.select("node", "top", (F.col("steps") + F.col("more")).alias("steps")))
            .unionByName(runs.join(upper, "above", "left_anti").select("node", F.col("above").alias("top"), "steps")))
