"""Layer tables stored at a path, replaced as a whole on every write.

A plain Parquet ``mode("overwrite")`` deletes the old files before writing the
new ones, so a job that dies halfway leaves no readable table at all.  Here
each write goes to its own version folder and becomes visible only when a
small commit record is added after the data is complete:

    <path>/v-<version>/...            the data files of one write
    <path>/_commits/<version>/...     one JSON record naming that version

Readers take the newest committed version.  A failed write leaves no commit
record, so readers keep seeing the previous version, and nothing of an earlier
write (rows or schema) shows through a later one.  Superseded version folders
are left in place for readers that still hold them; retention of versions from
earlier runs is up to the owner of the storage (:func:`table_versions` lists
them), while long-running jobs remove the versions they superseded themselves
(:class:`RunVersions`).  With ``fmt="delta"`` the Delta Lake writer is used
instead, which provides the same guarantee through its own log (the Delta
package must be on the classpath).
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_id
from quarry.sources.landing import storage_filesystem

_COMMITS = "_commits"
log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with the rows of ``df``; return the version path."""
    path = path.rstrip("/")
    if fmt == "delta":
        df.write.format("delta").mode("overwrite").option("overwriteSchema", "true").save(path)
        return path
    version = run_id()
    data_path = f"{path}/v-{version}"
    df.write.format(fmt).mode("errorifexists").save(data_path)
    # One small JSON record, built on the JVM side (no rows sent from Python).
    record = df.sparkSession.range(1).select(F.lit(version).alias("version"),
                                             F.lit(fmt).alias("format"))
    record.write.mode("errorifexists").json(f"{path}/{_COMMITS}/{version}")
    return data_path


def current_version(spark: SparkSession, path: str) -> tuple[str, str]:
    """The newest committed ``(version, format)`` of the table at ``path``."""
    path = path.rstrip("/")
    commits = (spark.read.schema("version string, format string")
               .option("recursiveFileLookup", "true").json(f"{path}/{_COMMITS}"))
    newest = commits.orderBy(F.col("version").desc()).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no committed table at {path}")
    return newest[0]["version"], newest[0]["format"]


def table_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every committed version of the table at ``path``, newest first.

    Columns: ``version``, ``format``, ``data_path`` and ``current`` (true for
    the version readers get).  Superseded versions are kept for readers that
    still hold them; this listing is what an owner's retention policy acts on.
    """
    path = path.rstrip("/")
    commits = (spark.read.schema("version string, format string")
               .option("recursiveFileLookup", "true").json(f"{path}/{_COMMITS}"))
    newest = commits.select(F.max("version")).scalar()
    return (commits.select("version", "format",
                           F.concat(F.lit(f"{path}/v-"), F.col("version")).alias("data_path"),
                           (F.col("version") == newest).alias("current"))
            .orderBy(F.col("version").desc()))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of the table at ``path``."""
    path = path.rstrip("/")
    if fmt == "delta":
        return spark.read.format("delta").load(path)
    version, stored_fmt = current_version(spark, path)
    return spark.read.format(stored_fmt).load(f"{path}/v-{version}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has at least one committed version."""
    try:
        current_version(spark, path)
        return True
    except (AnalysisException, FileNotFoundError):
        return False


def store(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read back exactly that write.

    Reading the version just written (not whatever is newest) keeps a job's
    result its own even when another job replaces the same table meanwhile.
    """
    version_path = write_table(df, path, fmt)
    return df.sparkSession.read.format(fmt).load(version_path)


class RunVersions:
    """Versions this run wrote, so that superseded ones can be removed.

    Long-running jobs (a stream replaces its tables every micro-batch) would
    otherwise keep every version they ever wrote.  Only versions written by
    this object's owner in this run are ever removed, and the newest ``keep``
    of each table stay for readers that still hold them.  Versions from
    earlier runs are never touched.
    """

    def __init__(self, keep: int = 2):
        self.keep = max(1, keep)
        self._written: dict[str, list[str]] = {}

    def write(self, df: DataFrame, path: str, fmt: str = "parquet") -> str:
        """:func:`write_table`, remembering the version and pruning older ones."""
        data_path = write_table(df, path, fmt)
        if fmt != "delta":
            mine = self._written.setdefault(path.rstrip("/"), [])
            mine.append(data_path)
            while len(mine) > self.keep:
                self._remove(path.rstrip("/"), mine.pop(0))
        return data_path

    @staticmethod
    def _remove(path: str, data_path: str) -> None:
        version = data_path.rsplit("/v-", 1)[1]
        try:
            fs, commits = storage_filesystem(f"{path}/{_COMMITS}/{version}")
            fs.delete_dir(commits)  # the commit record first: readers never pick this version
            fs, data = storage_filesystem(data_path)
            fs.delete_dir(data)
        except Exception as err:
            # Housekeeping only: the table stays correct, it just keeps the version.
            log.warning("could not remove superseded version %s: %s", data_path, err)
