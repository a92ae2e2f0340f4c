"""Where jobs keep what they write, and small planning helpers.

Every table, landing folder and checkpoint goes under the shared folder that
the session names in ``spark.checkpoint.dir``.  On a cluster this must be
shared storage (HDFS, object store), never a machine-local temporary folder:
executors write landing files there and a lost executor's work must still be
readable by its replacement.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, plus ``/quarry``.

    The address has its scheme even where the setting has none, so Python tasks
    look for it in the same storage as Spark does.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at shared storage that every "
            "executor can read and write")
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the server applies the setting.
        context = None
    if context is not None:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        # Spark resolves the setting and adds a folder of its own for the session.
        root = context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    return root.rstrip("/") + "/quarry"


def run_id() -> str:
    """A sortable, unique name for one run: nanosecond clock plus a random tag."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the work root that no earlier run has used."""
    return "/".join([work_root(spark), *parts, run_id()])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Like a checkpoint, this cuts the lineage.  Unlike one, it also forgets what the
    optimizer had derived about the columns, which in long loops of joins grows until
    planning takes longer than running.  Joins with it always shuffle: broadcast again in
    every round of a loop, tables just small enough for it would pass through the driver.
    """
    path = fresh_path(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).hint("merge")


def table_path(spark: SparkSession, *parts: str) -> str:
    """The stable path of a named table under the work root."""
    return "/".join([work_root(spark), "tables", *parts])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count is taken first, so the broadcast side has a proven size; above
    the bound the frame is returned unchanged and the planner shuffles both
    sides instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
