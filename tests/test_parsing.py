"""Lenient casts: the registry's readings of coded text and decimal-comma money."""

import math
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import (
    lenient_int,
    lenient_int_is,
    locale_decimal,
    locale_number,
    pad_left,
    replace_text,
)

INT_CASES = [
    ("0049", 49), (" 12 ", 12), ("+3", 3), ("3.7", 3), ("-3.7", -3), ("3.", 3), (".5", 0),
    (".", 0), ("1e2", None), ("3.x", None), ("abc", None), ("", None), ("2147483648", None),
    ("-2147483648", -2147483648), ("049", 49), (" 49 ", 49), ("+2135", 2135), ("2062.0", 2062),
    ("-0", 0), ("20 62", None), ("99999999999", None), ("n/a", None), ("x", None), (None, None),
]

NUMBER_CASES = [
    ("1000,00", 1000.0, Decimal("1000.00")),
    ("000000001000,50", 1000.5, Decimal("1000.50")),
    ("-5,5", -5.5, Decimal("-5.50")),
    (",5", 0.5, Decimal("0.50")),
    ("123456789,12", 123456792.0, Decimal("123456789.12")),
    ("1.234,56", None, None),
    ("1,234,56", None, None),
    ("NaN", math.nan, None),
    ("", None, None),
    ("1000.50", 1000.5, Decimal("1000.50")),
    ("1,005", 1.0049999952316284, Decimal("1.01")),
    ("-1,005", -1.0049999952316284, Decimal("-1.01")),
    ("99999999999999999,00", 9.999999843067494e16, None),
    (None, None, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_lenient_int(spark, ansi):
    df = spark.createDataFrame([(v,) for v, _ in INT_CASES], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [want for _, want in INT_CASES]


def test_locale_number_and_decimal(spark, ansi):
    df = spark.createDataFrame([(v,) for v, _, _ in NUMBER_CASES], "v string")
    rows = df.select(locale_number("v"), locale_decimal("v")).collect()
    for (raw, want_float, want_dec), (got_float, got_dec) in zip(NUMBER_CASES, rows):
        if isinstance(want_float, float) and math.isnan(want_float):
            assert math.isnan(got_float), raw
        else:
            assert got_float == want_float, raw
        assert got_dec == want_dec, raw


def test_replace_text_and_pad(spark):
    df = spark.createDataFrame([("1.234,56", "7"), (",50", "123456789"), (None, None)],
                               "a string, b string")
    rows = df.select(replace_text("a"), pad_left("b", 8)).collect()
    assert [tuple(r) for r in rows] == [("1.234.56", "00000007"), (".50", "123456789"),
                                        (None, None)]


def test_key_shape_ignores_line_ends(spark):
    from quarry.plans import reports

    # Made-up keys: a trailing line end or space makes a key malformed.
    rows = [("00000001",), ("00000001\n",), (" 00000001",), ("412977",), (None,)]
    df = spark.createDataFrame([r + (None,) * 6 for r in rows],
                               ", ".join(f"_c{i} string" for i in range(7)))
    profile = reports.key_profile(df, df).where("table_name = 'company_raw'").first()
    assert (profile.rows, profile.null_keys, profile.malformed_keys) == (5, 1, 3)



@settings(max_examples=5, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=" +-.0123e\tx", max_size=6), min_size=1, max_size=200))
def test_lenient_int_is_matches_parsed_value(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts + [None]], "v string")
    rows = df.select("v", lenient_int("v").alias("n"), lenient_int_is("v", 3).alias("is3"),
                     lenient_int_is("v", 12).alias("is12")).collect()
    for r in rows:
        if r.v is None:
            assert r.is3 is None and r.is12 is None
        else:
            assert r.is3 == (r.n == 3), r.v
            assert r.is12 == (r.n == 12), r.v


def test_grouping_separator_option(spark):
    texts = ["1.234,56", "1.234.567,5", "12.34,5", "1234,5", "-1.000", ".123,4", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(locale_decimal("v", grouping="."),
                     locale_number("v", dtype="double", grouping="."),
                     locale_number("v", dtype="double")).collect()
    assert [r[0] for r in rows] == [Decimal("1234.56"), Decimal("1234567.50"), None,
                                    Decimal("1234.50"), Decimal("-1000.00"), None, None]
    assert [r[1] for r in rows] == [1234.56, 1234567.5, None, 1234.5, -1000.0, None, None]
    # Without the option the registry reading stands: thousands dots give NULL.
    assert [r[2] for r in rows] == [None, None, None, 1234.5, -1.0, None, None]
