"""The general parent/member indicator job on small made-up rows."""

from pyspark.sql import functions as F

from quarry.plans.indicators import entity_indicators


def test_counts_flags_and_targets(spark):
    parents = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (4, "A"), (None, "A"), (1, "A")],
        "key int, kind string")
    members = spark.createDataFrame(
        [(1, "m1", "R"), (1, "m2", None), (1, None, "R"),   # two named, flagged
         (2, "m3", "N"),                                      # one named: not a target
         (3, "m4", "N"), (3, "m5", "N"),                      # kind B: not a target
         (None, "m6", "R"),                                   # NULL key matches nothing
         (9, "m7", "R")],                                     # no such parent
        "key int, member string, flag string")
    out = entity_indicators(parents, members, "key", "member",
                            flagged=F.col("flag") == "R",
                            parent_condition=F.col("kind") == "A")
    rows = sorted((tuple(r) for r in out.select(
        "key", "member_count", "has_flagged_member", "is_target").collect()), key=repr)
    assert rows == sorted([
        (1, 2, True, True), (1, 2, True, True), (2, 1, False, False), (3, 2, False, False),
        (4, 0, False, False), (None, 0, False, False)], key=repr)
