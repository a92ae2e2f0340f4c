"""Layer tables: whole replacement, and a failed write keeps the old version."""

import pytest
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, table_exists, table_versions, write_table


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/t"
    assert not table_exists(spark, path)
    write_table(spark.createDataFrame([(1, "a"), (1, "a")], "x int, y string"), path)
    write_table(spark.createDataFrame([("p", None), (None, None)], "k string, v string"), path)
    back = read_table(spark, path)
    assert back.columns == ["k", "v"]
    assert sorted(back.collect(), key=repr) == sorted(
        [("p", None), (None, None)], key=repr)


def test_failed_overwrite_keeps_previous_version(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
        .alias("x"))
    with pytest.raises(Exception, match="boom"):
        write_table(failing, path)
    assert sorted(r.x for r in read_table(spark, path).collect()) == [1, 2]


def test_versions_are_listed_newest_first(spark, scratch):
    path = f"{scratch}/t"
    for i in range(3):
        write_table(spark.createDataFrame([(i,)], "x int"), path)
    listed = table_versions(spark, path).collect()
    assert [r.current for r in listed] == [True, False, False]
    assert [r.version for r in listed] == sorted((r.version for r in listed), reverse=True)
    newest = spark.read.parquet(listed[0].data_path).collect()
    assert [r.x for r in newest] == [2]
