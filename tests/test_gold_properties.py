"""Gold against a brute-force computation, on small made-up registries with odd rows."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.plans import registry as reg

KEYS = ["00000001", "00000002", "00000003", "1", " 00000001", "00000001 ", None]
TYPES = ["3", "03", " 3 ", "3.7", "3.", "+3", "-3", "2", "1", "x", "1e2", ".", "2147483651",
         "", None]
NAMES = ["ANA", "ANA", "", " ", None]
SIZES = ["03", "3", " 03", "003", "05", None]
RAW = ", ".join(f"_c{i} string" for i in range(7))

# Java's \s and \d, which the Spark expressions use: ASCII only.
_WS = "[ \t\n\x0b\f\r]"
_INT = re.compile(f"{_WS}*([+-]?)([0-9]+|[0-9]*\\.[0-9]*){_WS}*")


def lenient_int(text):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    value = int(m.group(2).split(".")[0] or "0") * (-1 if m.group(1) == "-" else 1)
    return value if -2**31 <= value < 2**31 else None


def brute_force_gold(companies, partners):
    out = []
    for c in companies:
        key = c[0]
        mine = [p for p in partners if key is not None and p[0] == key]
        named = sum(1 for p in mine if p[2] is not None)
        foreign = any(lenient_int(p[1]) == 3 for p in mine)
        out.append((key, named, foreign, c[5] == "03" and named > 1))
    return sorted(out, key=repr)


company_rows = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(SIZES)), max_size=12)
partner_rows = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(TYPES),
                                  st.sampled_from(NAMES)), max_size=25)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(company_rows, partner_rows)
def test_gold_equals_brute_force(spark, cs, ps):
    companies = [(k, "NAME", "2062", "49", "1,00", size, None) for k, size in cs]
    partners = [(k, t, n, "DOC", "49", "20200101", None) for k, t, n in ps]
    gold = reg.gold_from_raw(spark.createDataFrame(companies, RAW),
                             spark.createDataFrame(partners, RAW))
    rows = sorted((tuple(r) for r in gold.collect()), key=repr)
    assert rows == brute_force_gold(companies, partners)
    # One gold row per company row; indicators never NULL; a target has two partners.
    assert len(rows) == len(companies)
    assert all(r[1] is not None and r[2] is not None and r[3] is not None for r in rows)
    assert all(r[1] >= 2 for r in rows if r[3])
