"""Ready-to-run registry jobs over a folder of tables.

Every function here takes ``(spark, folder)``: ``folder`` holds the registry
tables as Parquet (``company_raw``, ``partner_raw``, ``landing_archives``).
Each returns a lazy DataFrame; jobs that write tables do so before returning
and return what they stored.  Written tables and landing files go under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import functions as qf
from quarry.functions import lenient_int, locale_decimal, locale_number, replace_text
from quarry.operators.components import connected_components
from quarry.operators.layout import apply_layout
from quarry.operators.rollup import rollup_children
from quarry.plans import registry as reg
from quarry.plans import reports
from quarry.session import fresh_path, table_path
from quarry.sources.tables import read_table, store, write_table


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, folder, "company_raw"), read_source(spark, folder, "partner_raw")


# ---------------------------------------------------------------- layout and parsing

def apply_company_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Company fields named by position, values verbatim, surplus fields dropped."""
    return apply_layout(read_source(spark, folder, "company_raw"), reg.COMPANY_LAYOUT_TEXT,
                        "company_raw")


def _distinct_parsed(df: DataFrame, column: str, parse, out: str) -> DataFrame:
    return df.select(F.col(column).alias("raw")).distinct().select(
        "raw", parse(F.col("raw")).alias(out))


def lenient_int_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct coded text and its lenient integer reading, per source column."""
    company, partner = _raw(spark, folder)

    def per_source(df: DataFrame, table: str, column: str) -> DataFrame:
        return _distinct_parsed(df, column, lenient_int, "value").select(
            F.lit(f"{table}.{column}").alias("source"), "raw", "value")

    return (per_source(company, "company_raw", "_c2")
            .unionByName(per_source(company, "company_raw", "_c3"))
            .unionByName(per_source(partner, "partner_raw", "_c1")))


def replace_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct share-capital text with its decimal commas turned into dots."""
    return _distinct_parsed(read_source(spark, folder, "company_raw"), "_c4",
                            replace_text, "replaced")


def locale_number_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct share-capital text read as a 32-bit float."""
    return _distinct_parsed(read_source(spark, folder, "company_raw"), "_c4",
                            locale_number, "value")


def locale_decimal_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct share-capital text read as exact money, decimal(18,2)."""
    return _distinct_parsed(read_source(spark, folder, "company_raw"), "_c4",
                            locale_decimal, "value")


# ---------------------------------------------------------------- silver and gold


def gold_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold indicators, replace the gold table, return its rows."""
    company, partner = _raw(spark, folder)
    path = table_path(spark, "registry", "gold")
    return store(reg.gold_from_raw(company, partner), path)


def gold_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Full typed company record plus the three indicators, per company row."""
    return reg.gold_wide_from_raw(*_raw(spark, folder))


# ---------------------------------------------------------------- building blocks

def _partners(spark: SparkSession, folder: str) -> DataFrame:
    return reg.silver_partners(read_source(spark, folder, "partner_raw"))


def count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Named partners per exact partner key (NULL keys one group)."""
    return _partners(spark, folder).groupBy("cnpj").agg(
        qf.count_present("nome_socio").alias("named_partners"))


def any_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact partner key: whether any partner row is foreign."""
    partners = read_source(spark, folder, "partner_raw")
    return partners.groupBy(F.col("_c0").alias("cnpj")).agg(
        qf.any_match(reg.is_foreign_text("_c1")).alias("has_foreign"))


def group_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact partner key, in one pass: rows, named rows and the foreign flag."""
    partners = read_source(spark, folder, "partner_raw").select(
        F.col("_c0").alias("cnpj"), "_c1", "_c2")
    return rollup_children(partners, ["cnpj"], {
        "rows": F.count(F.lit(1)),
        "named_partners": qf.count_present("_c2"),
        "has_foreign": qf.any_match(reg.is_foreign_text("_c1")),
    })


def partner_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The gold rollup per exact partner key: named count and foreign flag."""
    return reg.partner_rollup_raw(read_source(spark, folder, "partner_raw"))


def _enriched(spark: SparkSession, folder: str, fill: bool) -> DataFrame:
    company, partner = _raw(spark, folder)
    companies = company.select(F.col("_c0").alias("cnpj"), F.col("_c5").alias("cod_porte"))
    return reg.enrich_companies(companies, reg.partner_rollup_raw(partner), fill=fill)


def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each company row with its partner rollup, NULL where it has no partners."""
    return _enriched(spark, folder, fill=False)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Each company row with its partner rollup, 0 and false where it has none."""
    return _enriched(spark, folder, fill=True)


def predicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Plain three-valued size predicate per company row (NULL stays NULL)."""
    return read_source(spark, folder, "company_raw").select(
        F.col("_c0").alias("cnpj"), F.col("_c5").alias("cod_porte"),
        qf.equals_text("_c5", reg.SMALL_SIZE_CODE).alias("is_small"))


def null_safe_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner row: foreign or not, unknown and malformed types not foreign."""
    return read_source(spark, folder, "partner_raw").select(
        F.col("_c0").alias("cnpj"), F.col("_c1").alias("tipo_raw"),
        reg.is_foreign_text("_c1").alias("is_foreign"))


def target_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per company row: named-partner count and the target flag."""
    enriched = _enriched(spark, folder, fill=True)
    return enriched.select(
        "cnpj", "cod_porte", "qtde_socios",
        reg.target_rule(F.col("cod_porte"), F.col("qtde_socios")).alias("doc_alvo"))


# ---------------------------------------------------------------- previews


# ---------------------------------------------------------------- table round trips

def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write partner_raw then company_raw to one fresh path; read back the second."""
    company, partner = _raw(spark, folder)
    path = fresh_path(spark, "overwrite")
    write_table(partner, path)
    write_table(company, path)
    return read_table(spark, path)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store partner_raw as a table at a fresh path and read its current version."""
    path = fresh_path(spark, "scan")
    write_table(read_source(spark, folder, "partner_raw"), path)
    return read_table(spark, path)


# ---------------------------------------------------------------- reports

def _report(fn, *tables):
    """Wrap report ``fn`` (over DataFrames) as a job over the tables of a folder."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(*(read_source(spark, folder, t) for t in tables))
    run.__name__ = run.__qualname__ = fn.__name__
    run.__doc__ = f"{fn.__doc__}\n\nReads {', '.join(tables)} from ``folder``."
    return run


target_companies = _report(reports.target_companies, "company_raw", "partner_raw")
foreign_partner_companies = _report(reports.foreign_partner_companies, "company_raw",
                                    "partner_raw")
companies_without_partners = _report(reports.companies_without_partners, "company_raw",
                                     "partner_raw")
orphan_partner_keys = _report(reports.orphan_partner_keys, "company_raw", "partner_raw")
duplicate_company_keys = _report(reports.duplicate_company_keys, "company_raw")
duplicate_partner_rows = _report(reports.duplicate_partner_rows, "partner_raw")
partner_count_histogram = _report(reports.partner_count_histogram, "company_raw",
                                  "partner_raw")
top_partner_companies = _report(reports.top_partner_companies, "company_raw", "partner_raw")
indicators_by_size = _report(reports.indicators_by_size, "company_raw", "partner_raw")
indicators_by_legal_form = _report(reports.indicators_by_legal_form, "company_raw",
                                   "partner_raw")
capital_by_size = _report(reports.capital_by_size, "company_raw")
cast_rejects = _report(reports.cast_rejects, "company_raw", "partner_raw")
key_profile = _report(reports.key_profile, "company_raw", "partner_raw")
heavy_partner_keys = _report(reports.heavy_partner_keys, "partner_raw")
partner_type_counts = _report(reports.partner_type_counts, "partner_raw")
shared_partner_people = _report(reports.shared_partner_people, "partner_raw")
gold_totals = _report(reports.gold_totals, "company_raw", "partner_raw")
approx_partner_count_quantiles = _report(reports.approx_partner_count_quantiles,
                                         "company_raw", "partner_raw")
approx_distinct_partner_documents = _report(reports.approx_distinct_partner_documents,
                                            "partner_raw")


def company_groups_shared_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of companies linked through shared partners, any chain length."""
    company, partner = _raw(spark, folder)
    return reports.company_groups(company, partner, connected_components)
partner_entry_years = _report(reports.partner_entry_years, "partner_raw")
foreign_partner_countries = _report(reports.foreign_partner_countries, "company_raw",
                                    "partner_raw")
partner_entry_span = _report(reports.partner_entry_span, "company_raw", "partner_raw")
indicators_by_officer_role = _report(reports.indicators_by_officer_role, "company_raw",
                                     "partner_raw")
closest_companies = _report(reports.closest_companies, "company_raw", "partner_raw")
company_cores = _report(reports.company_cores, "company_raw", "partner_raw")
