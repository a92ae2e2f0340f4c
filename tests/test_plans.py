"""Physical plans: pruned scans, map-side aggregation, one join, no Python on the row path."""

import contextlib
import io
import os
import re

from quarry.plans import registry as reg
from quarry.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def raw(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return (spark.read.parquet(f"{folder}/company_raw.parquet"),
            spark.read.parquet(f"{folder}/partner_raw.parquet"))


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_gold_plan(spark, data_dir):
    company, partner = raw(spark, data_dir)
    plan = plan_text(reg.gold_from_raw(company, partner))
    assert sorted(read_schemas(plan)) == sorted([
        "struct<_c0:string,_c5:string>", "struct<_c0:string,_c1:string,_c2:string>"])
    assert len(re.findall(r"^\(\d+\) \w*Join", plan, re.M)) == 1
    assert "partial_count" in plan and "partial_max" in plan
    assert "PushedFilters: [IsNotNull(_c0)]" in plan
    assert "Python" not in plan


def test_silver_has_no_shuffle(spark, data_dir):
    company, partner = raw(spark, data_dir)
    for df in (reg.silver_companies(company), reg.silver_partners(partner)):
        plan = plan_text(df)
        assert "Exchange" not in plan and "Python" not in plan


def test_partner_keys_are_reduced_before_the_anti_join(spark, data_dir):
    company, partner = raw(spark, data_dir)
    plan = plan_text(reports.companies_without_partners(company, partner))
    # Both sides are distinct key sets: two partial aggregations feed the join.
    assert plan.count("HashAggregate") >= 4
    assert "LeftAnti" in plan


def test_heavy_keys_use_a_scalar_subquery_not_a_cross_join(spark, data_dir):
    _, partner = raw(spark, data_dir)
    plan = plan_text(reports.heavy_partner_keys(partner))
    assert "Subquery" in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan
