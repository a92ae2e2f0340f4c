"""Ready-to-run streaming jobs over a folder of tables.

Each function takes ``(spark, folder)`` and streams one table of ``folder``
(as a Parquet file source) until everything available has been processed,
then returns the stored result.  Checkpoints and tables live under the shared
work root, in a place derived from ``folder``: calling the job again for the
same folder resumes from its checkpoint instead of starting over.  A change to
a job's aggregation changes its state layout, so the place also carries the
job's definition version: a changed job starts from a fresh checkpoint instead
of failing on old state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.registry_queries import read_source
from quarry.session import work_root
from quarry.streaming.bronze_stream import run_bronze_companies
from quarry.streaming.live_refresh import run_live_refresh


# Bump when a job's streaming aggregation or sink layout changes.
DEFINITION_VERSION = 2


def _stream_root(spark: SparkSession, job: str, folder: str) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/streams/{job}/v{DEFINITION_VERSION}/{tag}"


def _only(name: str) -> dict:
    return {"pathGlobFilter": f"{name}.parquet"}


def bronze_companies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Company records appended to bronze as archive fetches arrive."""
    root = _stream_root(spark, "bronze_companies", folder)
    return run_bronze_companies(spark, folder, root, _only("landing_archives"))


def live_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of every month, kept current while company and partner archives arrive in any order."""
    return run_live_refresh(spark, folder, _stream_root(spark, "live_refresh", folder), _only("monthly_archives"))
