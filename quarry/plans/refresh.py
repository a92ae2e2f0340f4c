"""From fetched archives to the serving table: landing, bronze and the full refresh.

``landing_archives`` holds one row per fetch of an archive address (``url``,
``fetched_at``, ``content``).  Only the latest fetch of each address counts.
Its members are routed by name suffix: ``*EMPRECSV`` members are company
records and ``*SOCIOCSV`` members partner records (case-sensitive); other
members, such as notes, are ignored by bronze.  Members of the same name are
one file: if two kept archives carry the same member name, the one fetched
last is read.

Each run lands into a fresh folder under the work root, so files of an earlier
run are never read again by mistake.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import registry as reg
from quarry.session import bounded_broadcast, fresh_path, work_root
from quarry.sources import jdbc
from quarry.sources.delimited import (
    DEFAULT_DIALECT,
    LATIN1_DIALECT,
    literal_path,
    parse_line,
    read_delimited,
    read_raw_lines,
)
from quarry.sources.landing import LandingFolder, expand_archives, latest_fetches
from quarry.sources.tables import store

DATASETS = {"companies": "EMPRECSV", "partners": "SOCIOCSV"}
# Member listings above this many rows are joined with a shuffle, not broadcast.
MAX_BROADCAST_MEMBERS = 100_000


# ---------------------------------------------------------------- landing

def land(archives: DataFrame, run_root: str,
         suffixes: tuple[str, ...] | None = None) -> DataFrame:
    """Expand the latest fetch of every address into ``run_root/files``.

    The member listing is written once as a table (the extraction runs exactly
    once per call, task retries aside) and returned from storage.
    """
    listing = expand_archives(latest_fetches(archives), f"{run_root}/files", suffixes)
    return store(listing, f"{run_root}/members")


def route(listing: DataFrame, datasets: Mapping[str, str] = DATASETS) -> DataFrame:
    """Assign members to datasets by name suffix; one row per member name.

    Returns ``dataset, member, path, records`` for the latest-fetched copy of
    every routed member name.
    """
    dataset = F.lit(None).cast("string")
    for name, suffix in reversed(list(datasets.items())):
        dataset = F.when(F.col("member").endswith(suffix), F.lit(name)).otherwise(dataset)
    newest = Window.partitionBy("member").orderBy(F.col("fetched_at").desc(), F.col("path"))
    # The window runs over the member listing (a few rows per archive), not data.
    return (listing.withColumn("dataset", dataset).where(F.col("dataset").isNotNull())
            .withColumn("n", F.row_number().over(newest)).where("n = 1")
            .select("dataset", "member", "path", "records"))


def member_paths(routed: DataFrame, dataset: str) -> list[str]:
    """Paths of one dataset's member files (a short list of file names)."""
    return _paths_by_dataset(routed, [dataset])[dataset]


def _paths_by_dataset(routed: DataFrame, datasets) -> dict[str, list[str]]:
    # One row per member file: a listing, not data.
    rows = routed.select("dataset", "path").collect()
    paths = {name: sorted(literal_path(r["path"]) for r in rows if r["dataset"] == name)
             for name in datasets}
    for name, found in paths.items():
        if not found:
            raise FileNotFoundError(f"no landed member belongs to dataset {name!r}")
    return paths


def scan_dataset(spark: SparkSession, archives: DataFrame, dataset: str,
                 dialect: dict | None = None) -> DataFrame:
    """Land the archives and read one dataset's members as positional strings."""
    run_root = fresh_path(spark, "landing")
    listing = land(archives, run_root, (DATASETS[dataset],))
    return read_delimited(spark, member_paths(route(listing), dataset), dialect)


# ---------------------------------------------------------------- bronze

def bronze_step(spark: SparkSession, routed: DataFrame, bronze_root: str,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read every dataset's members and replace its bronze table.

    Every dataset must have at least one member; this is checked before any
    table is written.
    """
    paths = _paths_by_dataset(routed, DATASETS)
    stored = {}
    for name, files in paths.items():
        stored[name] = store(read_delimited(spark, files), f"{bronze_root}/{name}", fmt)
    return stored


def bronze_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows written and column count per bronze table."""
    frames = [df.agg(F.count(F.lit(1)).alias("records"))
              .select(F.lit(name).alias("dataset"), "records",
                      F.lit(len(df.columns)).cast("int").alias("fields"))
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- dialects

def _local_path(path) -> F.Column:
    """A file path without a ``file:`` scheme, so local paths compare equal."""
    return F.regexp_replace(path, r"^file:/+", "/")


def dialect_disagreements(spark: SparkSession, routed: DataFrame, width: int = 7) -> DataFrame:
    """Records whose fields differ between the default and the corrected dialect.

    Every line is read once as raw bytes and parsed twice, so the two readings
    line up record by record.  Returns the dataset, member, the raw
    line, both readings and the positions that differ.
    """
    files = routed.select("dataset", "member", "path")
    # One row per member file: a listing, not data.
    paths = [literal_path(r["path"]) for r in files.collect()]
    if not paths:
        return spark.createDataFrame([], "dataset string, member string, line string, "
                                         "default_fields array<string>, "
                                         "corrected_fields array<string>, "
                                         "differing array<int>")
    lines = read_raw_lines(spark, paths)
    by_path = files.select("dataset", "member", _local_path(F.col("path")).alias("file"))
    fields = [f"_c{i}" for i in range(width)]
    # Spark reports file paths as URIs (percent-encoded); decode them to match.
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    parsed = lines.select(
        _local_path(decoded).alias("file"), "line",
        parse_line(F.col("raw"), width, DEFAULT_DIALECT).alias("d"),
        parse_line(F.col("raw"), width, LATIN1_DIALECT).alias("c"))
    default_fields = F.array(*(F.col(f"d.{f}") for f in fields))
    corrected_fields = F.array(*(F.col(f"c.{f}") for f in fields))
    differing = F.filter(F.array(*(F.when(~F.col(f"d.{f}").eqNullSafe(F.col(f"c.{f}")),
                                          F.lit(i)) for i, f in enumerate(fields))),
                         lambda x: x.isNotNull())
    return (parsed.select("file", "line", default_fields.alias("default_fields"),
                          corrected_fields.alias("corrected_fields"),
                          differing.alias("differing"))
            .where(F.size("differing") > 0)
            .join(bounded_broadcast(by_path, MAX_BROADCAST_MEMBERS), "file")
            .select("dataset", "member", "line", "default_fields", "corrected_fields",
                    "differing"))


# ---------------------------------------------------------------- full refresh

def full_refresh(spark: SparkSession, archives: DataFrame, target: jdbc.JdbcTarget,
                 root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Landing -> bronze -> silver -> gold -> serving table; returns the gold rows.

    Bronze, silver and gold live under ``root`` (default: the work root).  The
    landing folder is new for every run; every table write replaces the
    previous version only once it is complete, so a rerun after a stop gives
    the same tables.  Both bronze tables are checked for rows before silver is
    written.  Gold is computed once, stored, and published from storage.
    """
    root = (root or f"{work_root(spark)}/tables/refresh").rstrip("/")
    landing = LandingFolder(f"{work_root(spark)}/landing")
    listing = land(archives, landing.path, tuple(DATASETS.values()))
    bronze = bronze_step(spark, route(listing), f"{root}/bronze", fmt)
    landing.remove()
    silver = reg.silver_step(bronze["companies"], bronze["partners"], f"{root}/silver", fmt)
    gold = reg.gold_step(silver, f"{root}/gold", fmt)
    jdbc.write_jdbc(gold, target)
    return gold


def load_delimited(spark: SparkSession, company_files: str | list[str],
                   partner_files: str | list[str], root: str,
                   fmt: str = "parquet") -> DataFrame:
    """Bronze -> silver -> gold from ``;`` text files already in storage.

    The same layered steps as :func:`full_refresh`, without landing and
    publishing: both file sets are read as positional strings and stored as
    bronze, checked for rows, conformed into silver and summarised into gold
    under ``root``.  Returns the stored gold rows.
    """
    root = root.rstrip("/")
    companies = store(read_delimited(spark, company_files), f"{root}/bronze/companies", fmt)
    partners = store(read_delimited(spark, partner_files), f"{root}/bronze/partners", fmt)
    silver = reg.silver_step(companies, partners, f"{root}/silver", fmt)
    return reg.gold_step(silver, f"{root}/gold", fmt)
