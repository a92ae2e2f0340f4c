"""Joins on hot keys are split into several tasks by adaptive execution."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import components
from quarry.plans.reports import company_groups
from quarry.session import work_root

EAGER_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture()
def eager(spark):
    before = {k: spark.conf.get(k, None) for k in EAGER_SPLITS}
    for key, value in EAGER_SPLITS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def plan_after_run(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_steps_split_a_hub(eager):
    work_root(eager)
    hub = eager.range(1, 60_000, numPartitions=6).select(F.col("id").alias("u"), F.lit(0).cast("long").alias("v"))
    assert "skew=true" in plan_after_run(components._large_star(hub))


def test_group_sizes_split_a_large_group(eager):
    # Keys that hardly compress, so that the tables keep several partitions.
    keys = eager.range(60_000, numPartitions=6).select(F.sha2(F.col("id").cast("string"), 256).alias("_c0"))
    partners = keys.select("_c0", F.lit("2").alias("_c1"), F.lit("ANA").alias("_c2"), F.lit("***000001**").alias("_c3"))
    assert "skew=true" in plan_after_run(company_groups(keys, partners, components.connected_components))


def test_work_root_names_its_storage(spark):
    assert ":/" in work_root(spark)
