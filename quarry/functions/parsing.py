"""Lenient text-to-number parsing for registry fields.

Registry drops deliver every field as text, and many coded fields are dirty:
padded with spaces, written with a fraction (``2062.0``), or plain junk
(``n/a``).  The load types them leniently: anything that does not read as a
number becomes NULL instead of failing the job.  Spark 4 runs with ANSI casts,
where ``cast`` raises on bad text and ``try_cast`` rejects fractions, so the
accepted shapes are spelled out with a regular expression and only
well-formed text reaches ``try_cast``.  Everything here is a built-in
expression, so it stays inside whole-stage code generation and works with ANSI
mode on or off.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction
# ('3.7', '3.', '.5', '.'), with surrounding whitespace.
_INT_TEXT = r"^\s*[+-]?(\d+|\d*\.\d*)\s*$"
# Capture sign and integer part; the fraction is dropped (truncation toward 0).
_INT_PARTS = r"^\s*([+-]?)(\d*)(\.\d*)?\s*$"
# Decimal number: sign, digits with at most one '.', digits on one side at
# least, optional exponent.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_NAN_TEXT = r"^\s*NaN\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer, truncating any fraction toward zero.

    ``'049'`` -> 49, ``' 49 '`` -> 49, ``'-3.7'`` -> -3, ``'.5'`` -> 0,
    ``'.'`` -> 0; exponents, inner spaces, letters, overflow and NULL give NULL.
    """
    c = _col(c)
    # A '0' goes between sign and digits so that '.5' and '.' still read as 0.
    integer_text = F.regexp_replace(c, _INT_PARTS, "$10$2")
    return F.when(c.rlike(_INT_TEXT), integer_text.try_cast("int"))


def replace_text(c: Column | str, old: str = ",", new: str = ".") -> Column:
    """Replace every occurrence of ``old`` by ``new``; NULL stays NULL."""
    c = _col(c)
    if len(old) == 1 and len(new) == 1:
        return F.translate(c, old, new)
    return F.replace(c, F.lit(old), F.lit(new))


def locale_number(c: Column | str, decimal: str = ",", dtype: str = "float",
                  grouping: str | None = None) -> Column:
    """Read a number written with ``decimal`` as its decimal point.

    Every ``decimal`` character becomes ``'.'``; the text must then be a plain
    decimal number (sign, digits, at most one '.', optional exponent) and is
    rounded to ``dtype``.  ``'NaN'`` reads as NaN for floating types.  By
    default thousands separators are not accepted: ``'1.234,56'`` is NULL.
    With ``grouping`` (a single character other than ``decimal``), digits
    grouped in threes by it are accepted too (``'1.234.567,5'``); badly placed
    separators (``'12.34,5'``) still give NULL.
    """
    c = _col(c)
    if grouping is not None:
        g, d = re.escape(grouping), re.escape(decimal)
        grouped = rf"^\s*[+-]?\d{{1,3}}({g}\d{{3}})+({d}\d*)?\s*$"
        c = F.when(c.rlike(grouped), F.replace(c, F.lit(grouping), F.lit(""))).otherwise(c)
    text = replace_text(c, decimal, ".") if decimal != "." else c
    number = F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(dtype))
    if dtype in ("float", "double"):
        number = number.when(text.rlike(_NAN_TEXT), F.lit(float("nan")).cast(dtype))
    return number


def locale_decimal(c: Column | str, decimal: str = ",", precision: int = 18,
                   scale: int = 2, grouping: str | None = None) -> Column:
    """Exact money type: like :func:`locale_number`, as ``decimal(p, s)``.

    Values are rounded half away from zero to ``scale`` places; values that
    need more integer digits than ``precision - scale`` and NaN give NULL.
    """
    return locale_number(c, decimal, f"decimal({precision},{scale})", grouping)


def pad_left(c: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad text to ``width`` characters; longer text is kept whole."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def lenient_int_is(c: Column | str, value: int) -> Column:
    """Whether ``lenient_int(c) == value``, for a positive ``value``, in one regex.

    Equivalent to comparing the parsed integer, but a single match instead of
    match, rewrite and cast, which matters on the hot path of large tables.
    False for malformed text; NULL only when ``c`` is NULL.
    """
    if value <= 0:
        raise ValueError("lenient_int_is supports positive values only")
    return _col(c).rlike(rf"^\s*\+?0*{value}(\.\d*)?\s*$")
