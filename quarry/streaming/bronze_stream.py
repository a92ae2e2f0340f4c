"""Append company records to bronze as new archive fetches land.

Fetches (``url``, ``fetched_at``, ``content``) are read with Structured
Streaming.  Every micro-batch expands its archives' company members, skips
member names that an earlier batch already ingested (a repeated fetch of one
address adds nothing), parses the rest exactly as the batch bronze load does,
and appends them to the bronze companies table.

Exactly once: every attempt at batch ``n`` writes into new folders of its own
and, as its last step, records its members and its data folder in a ledger.
Readers take only the data folders the ledger names, so a half-written
attempt is never visible, and a batch replayed after a crash replaces its
ledger entries instead of adding to them.  Members ingested by earlier batches
are recognised from the ledger entries of batches before ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import refresh
from quarry.session import run_id
from quarry.sources.delimited import literal_path, read_delimited
from quarry.sources.landing import LandingFolder
from quarry.sources.tables import RunVersions, read_table, table_exists

LEDGER_SCHEMA = "member string, batch_id bigint, data_path string"
RAW_SCHEMA = ", ".join(f"_c{i} string" for i in range(7))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    return read_table(spark, path) if table_exists(spark, path) else spark.createDataFrame(
        [], LEDGER_SCHEMA)


def ingest_batch(fetches: DataFrame, batch_id: int, root: str, dataset: str = "companies",
                 versions: RunVersions | None = None) -> None:
    """Land one micro-batch of fetches and append its new members' records.

    The batch's landed member files are removed once their records are stored
    (this run made them; the archives remain the source of truth).
    """
    spark = fetches.sparkSession
    suffix = refresh.DATASETS[dataset]
    attempt = f"batch={batch_id}-{run_id()}"
    landing = LandingFolder(f"{root}/landing")
    listing = refresh.land(fetches, landing.path, (suffix,))
    earlier = _ledger(spark, root).where(F.col("batch_id") < batch_id)
    new = (refresh.route(listing).where(F.col("dataset") == dataset)
           .join(earlier, "member", "left_anti"))
    paths = sorted(literal_path(r["path"]) for r in new.select("path").collect())
    data_path = f"{root}/data/{attempt}"
    if paths:
        read_delimited(spark, paths).write.mode("errorifexists").parquet(data_path)
    ledger = earlier.unionByName(new.select(
        "member", F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(data_path).alias("data_path")))
    (versions or RunVersions()).write(ledger, f"{root}/ledger")
    landing.remove()


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The committed rows of the streamed bronze table."""
    # One data folder per ingested batch: a short list of paths.
    paths = sorted(r["data_path"] for r in
                   _ledger(spark, root).select("data_path").distinct().collect())
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.parquet(*paths)


def start_bronze_companies(spark: SparkSession, source: str, root: str,
                           source_options: dict | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start appending company records as fetches land at ``source``; return the query.

    ``source`` is a folder (or file pattern) of Parquet fetch rows; the
    checkpoint lives under ``root`` so a restart resumes where it stopped.
    ``trigger`` takes the keyword of ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 minutes"}``); the default processes what is there
    and stops.
    """
    schema = "url string, fetched_at timestamp, content binary"
    versions = RunVersions()
    stream = spark.readStream.schema(schema).options(**(source_options or {})).parquet(source)
    return (stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
            .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, root,
                                                                versions=versions))
            .trigger(**(trigger or {"availableNow": True})).start())


def run_bronze_companies(spark: SparkSession, source: str, root: str,
                         source_options: dict | None = None) -> DataFrame:
    """Ingest every fetch available at ``source``; return the bronze companies rows."""
    start_bronze_companies(spark, source, root, source_options).awaitTermination()
    return read_bronze(spark, root)
