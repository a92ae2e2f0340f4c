"""Fetching, expanding and reading landed archives."""

import datetime
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import refresh
from quarry.sources.delimited import read_raw_lines
from quarry.sources.landing import expand_archive_files, expand_archives, fetch

T0 = datetime.datetime(2026, 11, 3, 10, 0, 0)


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_fetch_copies_each_address(spark, scratch):
    os.makedirs(f"{scratch}/remote")
    payloads = {"Companies0.zip": zip_bytes({"a.EMPRECSV": b"1;2\n"}), "Partners0.zip": b"x" * 70_000}
    for name, data in payloads.items():
        with open(f"{scratch}/remote/{name}", "wb") as f:
            f.write(data)
    manifest = spark.createDataFrame([(f"file://{scratch}/remote/{n}",) for n in payloads], "url string")
    receipts = {r.archive: r for r in fetch(manifest, f"{scratch}/landing").collect()}
    assert {n: r.n_bytes for n, r in receipts.items()} == {n: len(d) for n, d in payloads.items()}
    for name, data in payloads.items():
        with open(receipts[name].path, "rb") as f:
            assert f.read() == data


def test_archives_of_one_name_stay_apart(spark, scratch):
    """Two months, and two names that differ in one unusual character."""
    rows = [(f"https://x.example/{url}", datetime.datetime(2026, 11, day), bytearray(zip_bytes({member: text})))
            for url, day, member, text in [("2026-10/C0.zip", 1, "K.EMPRECSV", b"old"), ("2026-11/C0.zip", 2, "K.EMPRECSV", b"new"),
                                           ("C 0.zip", 3, "K 1.EMPRECSV", b"A1"), ("C_0.zip", 4, "K_1.EMPRECSV", b"B1")]]
    for order in (rows, rows[::-1]):
        archives = spark.createDataFrame(order, "url string, fetched_at timestamp, content binary")
        found = {}
        for r in expand_archives(archives, f"{scratch}/{order[0][0][-5]}{len(order[0][0])}").collect():
            with open(r.path, "rb") as f:
                found[r.url[18:]] = f.read()
        assert found == {"2026-10/C0.zip": b"old", "2026-11/C0.zip": b"new", "C 0.zip": b"A1", "C_0.zip": b"B1"}


def test_archives_are_spread_over_tasks(spark, scratch):
    archives = spark.createDataFrame(
        [(f"https://x.example/{k}.zip", datetime.datetime(2026, 11, 1), bytearray(zip_bytes({"a": b"1"}))) for k in range(32)],
        "url string, fetched_at timestamp, content binary").coalesce(1)
    assert expand_archives(archives, scratch).select(F.spark_partition_id()).distinct().count() > 8


def test_a_long_line_is_counted_once(spark, scratch):
    data = b"x" * 8_000_000 + b"\r\n\r\n" + b"y" * 3_000_000
    archives = spark.createDataFrame([("https://x.example/a.zip", datetime.datetime(2026, 11, 1), bytearray(zip_bytes({"a": data})))],
                                     "url string, fetched_at timestamp, content binary")
    assert [(r.records, r.n_bytes) for r in expand_archives(archives, scratch).collect()] == [(2, len(data))]


def test_fetch_of_missing_source_fails(spark, scratch):
    manifest = spark.createDataFrame([(f"file://{scratch}/nowhere.zip",)], "url string")
    with pytest.raises(Exception):
        fetch(manifest, f"{scratch}/landing").collect()


def test_expand_stored_archive_files(spark, scratch):
    os.makedirs(f"{scratch}/archives")
    for i in range(3):
        with open(f"{scratch}/archives/C{i}.zip", "wb") as f:
            f.write(zip_bytes({f"s{i}.EMPRECSV": b'"1";"a"\r\n"2";"b"\r\n\r\n', "NOTES.TXT": b"n"}))
    rows = expand_archive_files(spark, f"{scratch}/archives/*.zip", f"{scratch}/out").collect()
    got = sorted((r.archive, r.member, r.n_bytes, r.records) for r in rows)
    assert got == sorted([(f"C{i}.zip", f"s{i}.EMPRECSV", 20, 2) for i in range(3)]
                         + [(f"C{i}.zip", "NOTES.TXT", 1, 1) for i in range(3)])


def test_raw_lines_are_kept_whole(spark, scratch):
    path = f"{scratch}/lines.SOCIOCSV"
    # Made-up lines, some deliberately corrupted with NUL bytes and stray quotes.
    lines = ['"a";"b\\";"c"', 'x;;"y""z";', '   lead and trail   ', "Ç;É", "\x00start",
             "mid\x00dle;\"q", "end\x00"]
    with open(path, "wb") as f:
        f.write("\r\n".join(lines).encode("latin-1") + b"\n\n  \n")
    rows = read_raw_lines(spark, path).collect()
    assert [r.line for r in rows] == lines
    assert [bytes(r.raw) for r in rows] == [line.encode("latin-1") for line in lines]


def test_dialect_disagreements_on_made_up_lines(spark, scratch):
    # Made-up records: one plain, one with doubled quotes, one with a Latin-1 accent.
    text = ('"01";"PLAIN";"x"\n'
            '"02";"A ""Q"" B";"x"\n'
            '"03";"AÇO";"x"\n').encode("latin-1")
    rows = [("https://example.test/C0.zip", T0, zip_bytes({"m.EMPRECSV": text}))]
    archives = spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")
    listing = refresh.land(archives, f"{scratch}/land")
    found = {r.line: (list(r.differing), r.default_fields[1], r.corrected_fields[1])
             for r in refresh.dialect_disagreements(spark, refresh.route(listing), 3).collect()}
    assert found == {
        '"02";"A ""Q"" B";"x"': ([1], '"A ""Q"" B"', 'A "Q" B'),
        '"03";"AÇO";"x"': ([1], "A�O", "AÇO"),
    }


def test_member_names_with_glob_characters_are_read_literally(spark):
    # Made-up members whose names would select each other as glob patterns.
    archive = zip_bytes({"co[1].EMPRECSV": b'"00000001";"A"\n',
                         "co1.EMPRECSV": b'"00000002";"B"\n',
                         "co{2}.EMPRECSV": b'"00000003";"C"\n',
                         "co:4.EMPRECSV": b'"00000004";"D"\n'})
    rows = [("https://example.test/C0.zip", T0, archive)]
    archives = spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")
    got = sorted(r._c0 for r in refresh.scan_dataset(spark, archives, "companies").collect())
    assert got == ["00000001", "00000002", "00000003", "00000004"]


def test_dialect_report_keeps_members_with_odd_names(spark, scratch):
    # Made-up members: reserved URI characters in one name, and two members of
    # the same file name in different folders of the archive.
    line = '"01";"AÇO"\n'.encode("latin-1")
    archive = zip_bytes({"co[1] x%+.EMPRECSV": line, "a/same.EMPRECSV": line,
                         "b/same.EMPRECSV": line, "plain.EMPRECSV": line})
    rows = [("https://example.test/C0.zip", T0, archive)]
    archives = spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")
    listing = refresh.land(archives, f"{scratch}/land")
    found = sorted(r.member for r in
                   refresh.dialect_disagreements(spark, refresh.route(listing), 2).collect())
    assert found == sorted(["co[1] x%+.EMPRECSV", "a/same.EMPRECSV", "b/same.EMPRECSV",
                            "plain.EMPRECSV"])


def test_expand_archive_files_with_odd_file_names(spark, scratch):
    os.makedirs(f"{scratch}/archives")
    with open(f"{scratch}/archives/C 1%[x].zip", "wb") as f:
        f.write(zip_bytes({"s.EMPRECSV": b'"1";"a"\n'}))
    rows = expand_archive_files(spark, f"{scratch}/archives/*.zip", f"{scratch}/out").collect()
    assert [(r.archive, r.member, r.records) for r in rows] == [("C 1%[x].zip", "s.EMPRECSV", 1)]
