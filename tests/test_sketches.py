"""Approximate reports stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from quarry.functions import lenient_int
from quarry.plans import registry_queries as rq
from quarry.plans import reports


def test_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    company = spark.read.parquet(f"{folder}/company_raw.parquet")
    partner = spark.read.parquet(f"{folder}/partner_raw.parquet")
    values = sorted(r.qtde_socios for r in reports.gold(company, partner).collect())
    n = len(values)
    result = {r.quantile: r.value for r in rq.approx_partner_count_quantiles(spark, folder).collect()}
    assert sorted(result) == [0.5, 0.9, 0.99, 0.999]
    for q, v in result.items():
        assert v in values
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_documents_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    partner = spark.read.parquet(f"{folder}/partner_raw.parquet")
    typed = partner.select(lenient_int("_c1").alias("t"), "_c3")
    exact = {("type", r.t): r.n for r in
             typed.groupBy("t").agg(F.count_distinct("_c3").alias("n")).collect()}
    exact[("all", None)] = typed.select(F.count_distinct("_c3")).first()[0]
    got = {(r.scope, r.tipo_socio): r.documents
           for r in rq.approx_distinct_partner_documents(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k
