"""Jobs give the same rows whether the session runs ANSI casts or legacy casts."""

import os

import pytest

from quarry.plans import registry_queries as rq
from tests.compare import spark_rows

JOBS = [rq.gold_wide, rq.cast_rejects, rq.lenient_int_values, rq.locale_decimal_values,
        rq.capital_by_size, rq.partner_entry_years, rq.null_safe_flag]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_both_cast_modes(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = spark_rows(job(spark, folder))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        legacy = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == legacy
