"""Name and type positional fields from a declarative layout.

Headerless delimited files arrive as ``_c0.._cN`` string columns.  A layout
lists which positions matter, what to call them and how to parse each one;
``apply_layout`` turns it into a single ``select`` that Catalyst can prune and
fuse into the scan.  Positions not in the layout are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One layout entry: source position, output name, optional parser."""

    position: int
    name: str
    parser: Callable[[Column], Column] | None = None

    @property
    def source(self) -> str:
        return f"_c{self.position}"

    def column(self) -> Column:
        raw = F.col(self.source)
        return (self.parser(raw) if self.parser else raw).alias(self.name)


def required_width(fields: Sequence[Field]) -> int:
    """How many positional fields the input must have for this layout."""
    return max(f.position for f in fields) + 1


def check_width(df: DataFrame, fields: Sequence[Field], what: str = "input") -> None:
    """Raise ``ValueError`` when ``df`` lacks a position the layout needs."""
    present = set(df.columns)
    missing = [f.source for f in fields if f.source not in present]
    if missing:
        raise ValueError(
            f"{what} has {len(df.columns)} fields but the layout needs at least "
            f"{required_width(fields)} (missing {', '.join(missing)})")


def apply_layout(df: DataFrame, fields: Sequence[Field], what: str = "input") -> DataFrame:
    """Select, rename and parse the layout's fields, in layout order."""
    check_width(df, fields, what)
    return df.select(*(f.column() for f in fields))
