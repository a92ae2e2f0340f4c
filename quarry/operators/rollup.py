"""Summarise child rows per parent key, and attach the summary to parents.

The rollup is a grouped aggregation; Spark plans it as a partial aggregate
before the shuffle and a final one after, so a key that holds a large share of
the child rows is reduced map-side and never lands in one task.  The rollup is
then left-joined to the parents: aggregating before the join keeps one row
per parent row (joining first would multiply parents by children).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_children(children: DataFrame, keys: Sequence[str],
                    measures: Mapping[str, Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group) with the measures."""
    return children.groupBy(*keys).agg(*(m.alias(n) for n, m in measures.items()))


def enrich(parents: DataFrame, rollup: DataFrame, keys: Sequence[str],
           defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left-join ``rollup`` to ``parents`` on ``keys``; fill ``defaults`` if given.

    Keys compare with SQL equality, so NULL keys never match and parents
    without children keep NULL measures (or the defaults).  No broadcast hint
    is given: the rollup grows with the data, and adaptive execution switches
    to a broadcast at run time only when the measured size is small.
    """
    joined = parents.join(rollup, list(keys), "left")
    return fill_defaults(joined, defaults) if defaults else joined


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column with the given defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def classify(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Append one derived column per rule (name -> Column expression)."""
    return df.withColumns(dict(rules))
