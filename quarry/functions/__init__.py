"""Column-level functions: lenient parsing and null-safe predicates."""

from quarry.functions.flags import any_match, count_present, equals_text, null_safe_flag
from quarry.functions.parsing import (
    lenient_int,
    lenient_int_is,
    locale_decimal,
    locale_number,
    pad_left,
    replace_text,
)

__all__ = [
    "any_match",
    "count_present",
    "equals_text",
    "lenient_int",
    "lenient_int_is",
    "locale_decimal",
    "locale_number",
    "null_safe_flag",
    "pad_left",
    "replace_text",
]
