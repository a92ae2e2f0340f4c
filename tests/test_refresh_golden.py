"""The hand-written registry fixture, zipped and run through the whole refresh.

Every row below is made up for the test; each one pins a rule of the
indicators (counting, exact keys, NULL handling, strict threshold).
"""

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import refresh
from quarry.plans import registry as reg
from quarry.session import run_id
from quarry.sources.delimited import LATIN1_DIALECT, read_delimited
from quarry.sources.landing import expand_archives

COMPANIES = """\
"00000001";"ALPHA";"2062";"49";"1000,00";"03";"surplus"
"00000002";"BRAVO";"2135";"50";"0,00";"03";""
"00000003";"CHARLIE";"2054";"10";"123456789,12";"05";""
"00000004";"DOVER; SONS";"2062";"49";"1.234,56";"03";""
"00000005";"";"abc";"";"";"";""
"00000006";"FOXTROT";"2062";"49";"5,5";"3";""
"00000007";"GOLF";"2062";"49";"10,00";"03";""
"00000008";"HOTEL";"2062";"49";"10,00";"03";""
"00000008";"HOTEL";"2062";"49";"10,00";"03";""
"";"NO KEY";"2062";"49";"10,00";"03";""
"""

PARTNERS = """\
"00000001";"2";"P01";"D01";"49";"surplus"
"00000001";"1";"P02";"D02";"22";""
"00000002";"2";"P03";"D03";"49";""
"00000003";"2";"P04";"D04";"10";""
"00000003";"03";"P05";"";"37";""
"00000005";"x";"P06";"D06";"22";""
"00000005";"";"P07";"D07";"22";""
"00000006";"2";"P08";"D08";"05";""
"00000006";"3.7";"P09";"D09";"22";""
"00000007";"2";"P10";"D10";"49";""
"00000007";"3";"";"D11";"37";""
"00000008";"2";"P12";"D12";"22";""
"00000008";"2";"P12";"D12";"22";""
"";"3";"P13";"D13";"37";""
"99999999";"3";"P14";"D14";"37";""
"4";"3";"P15";"D15";"37";""
"""

EXPECTED_GOLD = sorted([
    ("00000001", 2, False, True),
    ("00000002", 1, False, False),
    ("00000003", 2, True, False),
    ("00000004", 0, False, False),
    ("00000005", 2, False, False),
    ("00000006", 2, True, False),
    ("00000007", 1, True, False),
    ("00000008", 2, False, True),
    ("00000008", 2, False, True),
    (None, 0, False, False),
], key=repr)

BASE = "https://files.registry.example/open-data/2026-11/"
T0 = datetime.datetime(2026, 11, 3, 10, 0, 0)


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def fetches(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")


def split_lines(text: str, parts: int) -> list[bytes]:
    lines = text.splitlines(keepends=True)
    return [("".join(lines[i::parts])).encode() for i in range(parts)]


def gold_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def golden_archives(spark, shards: int = 1):
    rows = []
    for i, (c, p) in enumerate(zip(split_lines(COMPANIES, shards), split_lines(PARTNERS, shards))):
        rows.append((f"{BASE}Companies{i}.zip", T0,
                     make_zip({f"part{i}.EMPRECSV": c, "NOTES.TXT": b"not data\n"})))
        rows.append((f"{BASE}Partners{i}.zip", T0, make_zip({f"part{i}.SOCIOCSV": p})))
    return fetches(spark, rows)


def test_gold_from_text_files(spark, scratch):
    for name, text in (("c.EMPRECSV", COMPANIES), ("p.SOCIOCSV", PARTNERS)):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    companies = read_delimited(spark, f"{scratch}/c.EMPRECSV")
    partners = read_delimited(spark, f"{scratch}/p.SOCIOCSV")
    assert len(companies.columns) == 7 and len(partners.columns) == 6
    assert gold_rows(reg.gold_from_raw(companies, partners)) == EXPECTED_GOLD


def test_unsafe_member_name_fails(spark, scratch):
    bad = fetches(spark, [(f"{BASE}Evil.zip", T0, make_zip({"../x.EMPRECSV": b"a;b\n"}))])
    with pytest.raises(Exception, match="unsafe member name"):
        expand_archives(bad, scratch).collect()


def test_truncated_archive_fails(spark, scratch):
    data = make_zip({"part0.EMPRECSV": COMPANIES.encode()})
    bad = fetches(spark, [(f"{BASE}Cut.zip", T0, data[: len(data) // 2])])
    with pytest.raises(Exception, match="BadZipFile|not a zip"):
        expand_archives(bad, scratch).collect()


def test_companies_with_five_fields_fail(spark):
    short = spark.createDataFrame([("1",) * 5], ", ".join(f"_c{i} string" for i in range(5)))
    with pytest.raises(ValueError, match="at least 6"):
        reg.silver_companies(short)


def test_dialects_on_fixture_lines(spark, scratch):
    path = f"{scratch}/d.EMPRECSV"
    with open(path, "wb") as f:
        f.write(b'"01";"a ""q"" b";"x"\n')
        f.write(b'"01";"a\\";"x";"y"\r\n')
        f.write(b'\n')
        f.write('"01";"AÇÃO";"x"\n'.encode("latin-1"))
    default = [tuple(r) for r in read_delimited(spark, path).collect()]
    fixed = [tuple(r) for r in read_delimited(spark, path, LATIN1_DIALECT).collect()]
    assert default == [("01", '"a ""q"" b"', "x"), ("01", '"a";"x"', "y"),
                       ("01", "A��O", "x")]
    assert fixed == [("01", 'a "q" b', "x"), ("01", "a\\", "x"), ("01", "AÇÃO", "x")]


def test_route_counts_records(spark):
    listing = refresh.land(golden_archives(spark, shards=2),
                           f"{spark.conf.get('spark.checkpoint.dir')}/t-{run_id()}")
    routed = {(r["dataset"], r["member"]): r["records"] for r in refresh.route(listing).collect()}
    assert routed == {("companies", "part0.EMPRECSV"): 5, ("companies", "part1.EMPRECSV"): 5,
                      ("partners", "part0.SOCIOCSV"): 8, ("partners", "part1.SOCIOCSV"): 8}
    assert listing.where(F.col("member") == "NOTES.TXT").count() == 2
