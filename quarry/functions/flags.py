"""Null-safe predicates and the per-group measures built on them.

SQL predicates are three-valued: comparing NULL gives NULL.  Indicators that
are published must be true or false, so unknown is folded into false here, in
one place, instead of with ad-hoc ``fillna`` calls after the fact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_flag(predicate: Column) -> Column:
    """True when ``predicate`` holds; false when it is false or unknown."""
    return F.coalesce(predicate, F.lit(False))


def any_match(predicate: Column) -> Column:
    """Aggregate: true if the predicate holds for any row of the group.

    Rows where the predicate is unknown count as not matching, so the result
    is never NULL.  ``bool_or`` is a declarative aggregate: it combines
    map-side, so a hot group is pre-reduced before the shuffle.
    """
    return F.coalesce(F.bool_or(null_safe_flag(predicate)), F.lit(False))


def count_present(c: Column | str) -> Column:
    """Aggregate: number of rows where ``c`` is not NULL (repeats counted)."""
    return F.count(F.col(c) if isinstance(c, str) else c)


def equals_text(c: Column | str, value: str) -> Column:
    """Exact text comparison with three-valued logic (NULL when ``c`` is)."""
    return (F.col(c) if isinstance(c, str) else c) == F.lit(value)
