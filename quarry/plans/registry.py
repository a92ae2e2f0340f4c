"""The company-registry refresh: bronze -> silver -> gold -> serving table.

Companies and the partners listed for them arrive as headerless ``;`` text.
Bronze keeps every field as a string named by position; silver names and types
the fields from the layouts below; gold gives each company row three
indicators:

* ``qtde_socios`` - how many named partners the company lists (partner rows
  with a non-NULL name; repeated rows each count);
* ``flag_socio_estrangeiro`` - whether any partner, named or not, is foreign
  (partner type 3);
* ``doc_alvo`` - whether the company is a target: size code exactly ``'03'``
  and more than one named partner.

Keys match as exact text: ``'412977'`` does not refer to ``'00412977'``, and a
NULL key matches nothing.  Gold has one row per company row, so repeated
company rows give repeated gold rows, and partners whose key names no company
are dropped.

The transformations here are pure ``DataFrame -> DataFrame`` functions; the
``*_step`` functions add the writes and guards of the layered job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import any_match, count_present, lenient_int, lenient_int_is
from quarry.functions import locale_decimal, locale_number, null_safe_flag
from quarry.operators.layout import Field, apply_layout
from quarry.operators.rollup import classify, enrich, rollup_children
from quarry.sources.tables import store

KEY = "cnpj"
PARTNER_COUNT = "qtde_socios"
FOREIGN_FLAG = "flag_socio_estrangeiro"
TARGET_FLAG = "doc_alvo"
SIZE = "cod_porte"

# Size code of a small company, and the partner type of a foreign partner.
SMALL_SIZE_CODE = "03"
FOREIGN_PARTNER_TYPE = 3

COMPANY_LAYOUT = (
    Field(0, "cnpj"),
    Field(1, "razao_social"),
    Field(2, "natureza_juridica", lenient_int),
    Field(3, "qualificacao_responsavel", lenient_int),
    Field(4, "capital_social", locale_number),
    Field(5, "cod_porte"),
)

# Same fields with share capital as exact money instead of a 32-bit float.
COMPANY_LAYOUT_DECIMAL = COMPANY_LAYOUT[:4] + (
    Field(4, "capital_social", locale_decimal),) + COMPANY_LAYOUT[5:]

# Names only, every value verbatim.
COMPANY_LAYOUT_TEXT = tuple(Field(f.position, f.name) for f in COMPANY_LAYOUT)

PARTNER_LAYOUT = (
    Field(0, "cnpj"),
    Field(1, "tipo_socio", lenient_int),
    Field(2, "nome_socio"),
    Field(3, "documento_socio"),
    Field(4, "codigo_qualificacao_socio"),
)

GOLD_COLUMNS = (KEY, PARTNER_COUNT, FOREIGN_FLAG, TARGET_FLAG)


# ---------------------------------------------------------------- silver

def silver_companies(bronze: DataFrame, money_as_decimal: bool = False) -> DataFrame:
    """Six named, typed company columns; every bronze row kept."""
    layout = COMPANY_LAYOUT_DECIMAL if money_as_decimal else COMPANY_LAYOUT
    return apply_layout(bronze, layout, "bronze companies")


def silver_partners(bronze: DataFrame) -> DataFrame:
    """Five named partner columns with an integer partner type; every row kept."""
    return apply_layout(bronze, PARTNER_LAYOUT, "bronze partners")


# ---------------------------------------------------------------- gold

def is_foreign(partner_type) -> F.Column:
    """Partner type 3, with unknown or malformed types counted as not foreign."""
    return null_safe_flag(partner_type == FOREIGN_PARTNER_TYPE)


def is_foreign_text(raw_type) -> F.Column:
    """:func:`is_foreign` of the raw type text, without parsing it in full."""
    raw = F.col(raw_type) if isinstance(raw_type, str) else raw_type
    return null_safe_flag(lenient_int_is(raw, FOREIGN_PARTNER_TYPE))


def partner_rollup(partners: DataFrame) -> DataFrame:
    """Per partner key: named-partner count and any-foreign flag.

    ``partners`` is silver (``cnpj``, ``tipo_socio``, ``nome_socio``...).
    NULL keys form one group; keys with no company are kept.
    """
    return rollup_children(partners, [KEY], {
        PARTNER_COUNT: count_present("nome_socio"),
        FOREIGN_FLAG: any_match(F.col("tipo_socio") == FOREIGN_PARTNER_TYPE),
    })


def partner_rollup_raw(partner_raw: DataFrame) -> DataFrame:
    """:func:`partner_rollup` straight from bronze partner rows (``_c0.._c2``)."""
    rows = partner_raw.select(F.col("_c0").alias(KEY), "_c1", "_c2")
    return rollup_children(rows, [KEY], {
        PARTNER_COUNT: count_present("_c2"),
        FOREIGN_FLAG: any_match(is_foreign_text("_c1")),
    })


def target_rule(size_code, partner_count) -> F.Column:
    """Small size code (exact text) and strictly more than one named partner."""
    return null_safe_flag((size_code == SMALL_SIZE_CODE) & (partner_count > 1))


def enrich_companies(companies: DataFrame, rollup: DataFrame,
                     fill: bool = True) -> DataFrame:
    """Attach the rollup to every company row, defaults for those without partners."""
    defaults = {PARTNER_COUNT: 0, FOREIGN_FLAG: False} if fill else None
    return enrich(companies, rollup, [KEY], defaults)


def classify_targets(enriched: DataFrame) -> DataFrame:
    """Append the target flag to companies enriched with their rollup."""
    return classify(enriched, {TARGET_FLAG: target_rule(F.col(SIZE), F.col(PARTNER_COUNT))})


def gold_wide(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Every company column plus the three indicators, one row per company row."""
    return classify_targets(enrich_companies(companies, partner_rollup(partners)))


def gold_indicators(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """The published gold table: key and the three indicators per company row."""
    return gold_wide(companies, partners).select(*GOLD_COLUMNS)


def gold_wide_from_raw(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """:func:`gold_wide` straight from bronze-shaped frames."""
    enriched = enrich_companies(silver_companies(company_raw), partner_rollup_raw(partner_raw))
    return classify_targets(enriched)


def gold_from_raw(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Gold straight from bronze-shaped frames (silver applied lazily)."""
    return gold_wide_from_raw(company_raw, partner_raw).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- layered steps


def gold_step(silver: dict[str, DataFrame], gold_path: str, fmt: str = "parquet") -> DataFrame:
    """Compute gold from the stored silver tables, replace it, return the stored rows."""
    return store(gold_indicators(silver["companies"], silver["partners"]), gold_path, fmt)
