"""The indicator job in general form: parents, their members, and a target rule.

For each parent row: how many members it has (rows of the child table under
its key with a non-NULL member column), whether any of its members is flagged,
and whether it is a target (a parent-level condition plus more than
``min_members`` members).  Parents without members get 0, false, false.  The
registry gold table is this job with companies as parents and partners as
members; any parent/child pair of tables can be summarised the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import any_match, count_present, null_safe_flag
from quarry.operators.rollup import classify, enrich, rollup_children


def entity_indicators(parents: DataFrame, children: DataFrame, key: str, member: str,
                      flagged: Column, parent_condition: Column,
                      min_members: int = 1) -> DataFrame:
    """Parents with ``member_count``, ``has_flagged_member`` and ``is_target``.

    ``children`` must carry ``key`` (same name as in ``parents``); ``flagged``
    is evaluated on child rows and ``parent_condition`` on parent rows.
    """
    rollup = rollup_children(children, [key], {
        "member_count": count_present(member),
        "has_flagged_member": any_match(flagged),
    })
    enriched = enrich(parents, rollup, [key], {"member_count": 0, "has_flagged_member": False})
    return classify(enriched, {
        "is_target": null_safe_flag(parent_condition & (F.col("member_count") > min_members))})
