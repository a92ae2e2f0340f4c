"""The command line runs jobs by name and stores their results."""

import os

import pytest

from quarry.__main__ import jobs, main
from quarry.plans import registry_queries as rq
from quarry.sources.tables import read_table
from tests.compare import spark_rows


def test_run_stores_the_job_result(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["run", "gold_totals", "--folder", folder, "--out", f"{scratch}/out"],
                spark) == 0
    assert spark_rows(read_table(spark, f"{scratch}/out")) == spark_rows(
        rq.gold_totals(spark, folder))


def test_refresh_needs_database_settings(spark, data_dir, monkeypatch):
    for name in ("POSTGRES_HOST", "POSTGRES_PORT", "POSTGRES_DB", "POSTGRES_USER",
                 "POSTGRES_PASSWORD"):
        monkeypatch.delenv(name, raising=False)
    archives = os.path.join(data_dir, "sf0.001", "landing_archives.parquet")
    with pytest.raises(KeyError, match="POSTGRES_HOST"):
        main(["refresh", "--archives", archives], spark)


def test_stream_rollup_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{folder}/partner_raw.parquet").write.parquet(f"{scratch}/in")
    assert main(["stream", "rollup", "--source", f"{scratch}/in", "--root",
                 f"{scratch}/s"], spark) == 0
    assert spark_rows(read_table(spark, f"{scratch}/s/rollup")) == spark_rows(
        rq.partner_rollup(spark, folder))
