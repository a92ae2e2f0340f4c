"""Every month's bronze, silver and gold, kept current while archives arrive in any order.

Bronze and silver keep the records of each archive apart, so a corrected archive
replaces exactly those of the earlier one.  Gold changes by the difference between the
two, whichever of a company and its partners arrives first.  All tables of a batch are
committed at once together with its number: a batch repeated after a restart is
either complete, and skipped, or starts again from the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans import registry as reg
from quarry.plans.current_gold import GoldTables, company_counts, difference, partner_counts
from quarry.plans.monthly import FIELDS, snapshot_of
from quarry.plans.refresh import DATASETS, land
from quarry.session import bounded_broadcast, work_root
from quarry.sources.delimited import literal_path, positional_schema, read_delimited
from quarry.sources.landing import LandingFolder

FETCHES = "url string, fetched_at timestamp, content binary"
MAX_BROADCAST_ARCHIVES = 100_000
_LAYOUTS = {"companies": reg.COMPANY_LAYOUT, "partners": reg.PARTNER_LAYOUT}
_COUNTS = {"companies": (company_counts, ["copies"]), "partners": (partner_counts, ["named", "foreign"])}
_SILVER = {"companies": "cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int, "
                        "capital_social float, cod_porte string",
           "partners": "cnpj string, tipo_socio int, nome_socio string, documento_socio string, codigo_qualificacao_socio string"}


class LiveTables:
    """``read(name)`` gives ``bronze_companies``, ``bronze_partners``, ``silver_companies``, ``silver_partners`` or ``gold``."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        others = {"fetches": "archive string, url string, fetched_at timestamp"}
        for dataset in DATASETS:
            others[f"bronze_{dataset}"] = f"snapshot string, {positional_schema(FIELDS)}"
            others[f"silver_{dataset}"] = f"snapshot string, {_SILVER[dataset]}"
        self._spark, self._gold = spark, GoldTables(spark, root, ["snapshot"], keep=keep, others=others)
        self._tables = self._gold.tables
        self.read = self._tables.read

    def _newer(self, fetches: DataFrame) -> DataFrame:
        """The latest fetch of each address, if it is later than the one already read."""
        latest = Window.partitionBy("url").orderBy(F.desc("fetched_at"))
        times = fetches.select("url", "fetched_at").withColumn("n", F.row_number().over(latest)).where("n = 1")
        known = self.read("fetches").select("url", F.col("fetched_at").alias("known"))
        return (times.join(known, "url", "left").where("known is null or fetched_at > known")
                .select(F.substring(F.sha2("url", 256), 1, 32).alias("archive"), "url", "fetched_at").checkpoint())

    def add(self, fetches: DataFrame, batch: int) -> None:
        """Take in one batch of fetches (``url``, ``fetched_at``, ``content``)."""
        if self._tables.progress is not None and int(self._tables.progress) >= batch:
            return
        newer = self._newer(fetches)
        archives = [r["archive"] for r in newer.select("archive").collect()]
        if archives:
            self._replace(fetches.join(bounded_broadcast(newer, MAX_BROADCAST_ARCHIVES), ["url", "fetched_at"], "left_semi"),
                          newer, archives)
        self._tables.commit(str(batch))

    def _replace(self, fetches: DataFrame, newer: DataFrame, archives: list[str]) -> None:
        landing = LandingFolder(f"{work_root(self._spark)}/landing")
        files = land(fetches, landing.path, tuple(DATASETS.values())).select("member", "path").distinct().collect()
        months = bounded_broadcast(newer.select(F.col("archive").alias("bucket"), snapshot_of("url").alias("snapshot")),
                                   MAX_BROADCAST_ARCHIVES)
        changes = {}
        for dataset, suffix in DATASETS.items():
            paths = sorted(literal_path(f["path"]) for f in files if f["member"].endswith(suffix))
            # Members lie in a folder named like the archive's bucket.
            place = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("bucket")
            records = (read_delimited(self._spark, paths, width=FIELDS).select("*", place).join(months, "bucket") if paths
                       else self._spark.createDataFrame([], f"snapshot string, {positional_schema(FIELDS)}, bucket string"))
            count, counts = _COUNTS[dataset]
            before = self.read(f"bronze_{dataset}", archives)
            bronze = self._tables.replace(f"bronze_{dataset}", records, archives)
            typed = bronze.select("snapshot", *(f.column() for f in _LAYOUTS[dataset]), "bucket")
            self._tables.replace(f"silver_{dataset}", typed, archives)
            changes[dataset] = difference(count(bronze, ["snapshot"]), count(before, ["snapshot"]), counts)
        self._gold.apply(**changes)
        self._tables.replace("fetches", newer.withColumn("bucket", F.col("archive")), archives)
        landing.remove()


def start_live_refresh(spark: SparkSession, source: str, root: str, source_options: dict | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start taking in fetches as they land at ``source`` (Parquet files); return the query.

    Tables and checkpoint live under ``root``; read them with :class:`LiveTables`.
    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default
    processes what is there and stops.
    """
    tables = LiveTables(spark, f"{root}/tables")

    def add(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            tables.add(batch, number)
        finally:
            batch.unpersist()

    return (spark.readStream.schema(FETCHES).options(**(source_options or {})).parquet(source).writeStream
            .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(add)
            .trigger(**(trigger or {"availableNow": True})).start())


def run_live_refresh(spark: SparkSession, source: str, root: str, source_options: dict | None = None) -> DataFrame:
    """Take in every fetch available at ``source``; return the gold rows of all months."""
    start_live_refresh(spark, source, root, source_options).awaitTermination()
    return LiveTables(spark, f"{root}/tables").read("gold")
