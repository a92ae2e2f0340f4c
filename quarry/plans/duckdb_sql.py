"""Independent SQL statements of what the registry jobs return, for DuckDB.

Each constant states one job's result over the raw tables registered as views
(``company_raw``, ``partner_raw``), in a second engine with different cast
rules.  The test suite runs them in DuckDB and compares the rows with the
Spark jobs.  DuckDB rounds ``'3.7'`` to 4 and reads ``'1e2'`` as an integer,
so the lenient readings are spelled out with the same accepted shapes as the
Spark functions.
"""

from __future__ import annotations


def lenient_int_sql(v: str) -> str:
    """DuckDB expression: integer part of trimmed ``v``, NULL for other text."""
    return (rf"(CASE WHEN regexp_full_match({v}, '\s*[+-]?(\d+|\d*\.\d*)\s*') "
            rf"THEN TRY_CAST(regexp_replace({v}, '^\s*([+-]?)(\d*)(\.\d*)?\s*$', '\1' || '0' || '\2') "
            rf"AS INTEGER) END)")


def locale_number_sql(v: str, dtype: str = "FLOAT") -> str:
    """DuckDB expression: decimal-comma number as ``dtype``; 'NaN' for floats."""
    dotted = f"replace({v}, ',', '.')"
    nan = (rf"WHEN regexp_full_match({v}, '\s*NaN\s*') THEN 'NaN'::{dtype} "
           if dtype in ("FLOAT", "DOUBLE") else "")
    return (rf"(CASE WHEN regexp_full_match({dotted}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
            rf"THEN TRY_CAST(trim({dotted}) AS {dtype}) {nan}END)")


_FOREIGN = f"coalesce({lenient_int_sql('_c1')} = 3, false)"

PARTNER_ROLLUP = f"""
SELECT _c0 AS cnpj, count(_c2) AS qtde_socios, bool_or({_FOREIGN}) AS flag_socio_estrangeiro
FROM partner_raw GROUP BY _c0
"""

# One row per company row: the published indicators plus raw size and legal form.
_GOLD_ROWS = f"""
SELECT c._c0 AS cnpj, c._c2 AS legal_form_raw, c._c3 AS officer_role_raw, c._c5 AS cod_porte,
       coalesce(p.qtde_socios, 0) AS qtde_socios,
       coalesce(p.flag_socio_estrangeiro, false) AS flag_socio_estrangeiro,
       coalesce(c._c5 = '03' AND coalesce(p.qtde_socios, 0) > 1, false) AS doc_alvo
FROM company_raw c LEFT JOIN ({PARTNER_ROLLUP}) p ON c._c0 = p.cnpj
"""

GOLD_INDICATORS = f"""
SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM ({_GOLD_ROWS})
"""

GOLD_WIDE = f"""
SELECT c._c0 AS cnpj, c._c1 AS razao_social,
       {lenient_int_sql('c._c2')} AS natureza_juridica,
       {lenient_int_sql('c._c3')} AS qualificacao_responsavel,
       {locale_number_sql('c._c4')} AS capital_social, c._c5 AS cod_porte,
       coalesce(p.qtde_socios, 0) AS qtde_socios,
       coalesce(p.flag_socio_estrangeiro, false) AS flag_socio_estrangeiro,
       coalesce(c._c5 = '03' AND coalesce(p.qtde_socios, 0) > 1, false) AS doc_alvo
FROM company_raw c LEFT JOIN ({PARTNER_ROLLUP}) p ON c._c0 = p.cnpj
"""

SILVER_COMPANIES = f"""
SELECT _c0 AS cnpj, _c1 AS razao_social, {lenient_int_sql('_c2')} AS natureza_juridica,
       {lenient_int_sql('_c3')} AS qualificacao_responsavel,
       {locale_number_sql('_c4')} AS capital_social, _c5 AS cod_porte
FROM company_raw
"""

SILVER_COMPANIES_DECIMAL = f"""
SELECT _c0 AS cnpj, _c1 AS razao_social, {lenient_int_sql('_c2')} AS natureza_juridica,
       {lenient_int_sql('_c3')} AS qualificacao_responsavel,
       {locale_number_sql('_c4', 'DECIMAL(18,2)')} AS capital_social, _c5 AS cod_porte
FROM company_raw
"""

SILVER_PARTNERS = f"""
SELECT _c0 AS cnpj, {lenient_int_sql('_c1')} AS tipo_socio, _c2 AS nome_socio,
       _c3 AS documento_socio, _c4 AS codigo_qualificacao_socio
FROM partner_raw
"""

APPLY_LAYOUT = """
SELECT _c0 AS cnpj, _c1 AS razao_social, _c2 AS natureza_juridica,
       _c3 AS qualificacao_responsavel, _c4 AS capital_social, _c5 AS cod_porte
FROM company_raw
"""

LENIENT_INT_VALUES = f"""
SELECT 'company_raw._c2' AS source, raw, {lenient_int_sql('raw')} AS value
FROM (SELECT DISTINCT _c2 AS raw FROM company_raw)
UNION ALL
SELECT 'company_raw._c3', raw, {lenient_int_sql('raw')} FROM (SELECT DISTINCT _c3 AS raw FROM company_raw)
UNION ALL
SELECT 'partner_raw._c1', raw, {lenient_int_sql('raw')} FROM (SELECT DISTINCT _c1 AS raw FROM partner_raw)
"""

REPLACE_TEXT_VALUES = """
SELECT raw, replace(raw, ',', '.') AS replaced FROM (SELECT DISTINCT _c4 AS raw FROM company_raw)
"""

LOCALE_NUMBER_VALUES = f"""
SELECT raw, {locale_number_sql('raw')} AS value FROM (SELECT DISTINCT _c4 AS raw FROM company_raw)
"""

LOCALE_DECIMAL_VALUES = f"""
SELECT raw, {locale_number_sql('raw', 'DECIMAL(18,2)')} AS value
FROM (SELECT DISTINCT _c4 AS raw FROM company_raw)
"""

COUNT_NON_NULL = """
SELECT _c0 AS cnpj, count(_c2) AS named_partners FROM partner_raw GROUP BY _c0
"""

ANY_MATCH = f"""
SELECT _c0 AS cnpj, bool_or({_FOREIGN}) AS has_foreign FROM partner_raw GROUP BY _c0
"""

GROUP_MEASURES = f"""
SELECT _c0 AS cnpj, count(*) AS rows, count(_c2) AS named_partners,
       bool_or({_FOREIGN}) AS has_foreign
FROM partner_raw GROUP BY _c0
"""

LEFT_ENRICH = f"""
SELECT c._c0 AS cnpj, c._c5 AS cod_porte, p.qtde_socios, p.flag_socio_estrangeiro
FROM company_raw c LEFT JOIN ({PARTNER_ROLLUP}) p ON c._c0 = p.cnpj
"""

FILL_DEFAULTS = f"""
SELECT c._c0 AS cnpj, c._c5 AS cod_porte, coalesce(p.qtde_socios, 0) AS qtde_socios,
       coalesce(p.flag_socio_estrangeiro, false) AS flag_socio_estrangeiro
FROM company_raw c LEFT JOIN ({PARTNER_ROLLUP}) p ON c._c0 = p.cnpj
"""

PREDICATE_FLAGS = """
SELECT _c0 AS cnpj, _c5 AS cod_porte, _c5 = '03' AS is_small FROM company_raw
"""

NULL_SAFE_FLAG = f"""
SELECT _c0 AS cnpj, _c1 AS tipo_raw, {_FOREIGN} AS is_foreign FROM partner_raw
"""

TARGET_RULE = f"""
SELECT cnpj, cod_porte, qtde_socios, doc_alvo FROM ({_GOLD_ROWS})
"""

REQUIRE_ROWS = """
SELECT 'company_raw' AS table_name, count(*) AS records FROM company_raw
UNION ALL SELECT 'partner_raw', count(*) FROM partner_raw
"""

TABLE_OVERWRITE = "SELECT * FROM company_raw"

TABLE_SCAN = "SELECT * FROM partner_raw"

TARGET_COMPANIES = f"""
SELECT cnpj, max(qtde_socios) AS qtde_socios FROM ({_GOLD_ROWS})
WHERE doc_alvo AND cnpj IS NOT NULL GROUP BY cnpj
"""

FOREIGN_PARTNER_COMPANIES = f"""
SELECT p._c0 AS cnpj, count(*) AS foreign_partners FROM partner_raw p
WHERE {_FOREIGN} AND p._c0 IN (SELECT _c0 FROM company_raw WHERE _c0 IS NOT NULL)
GROUP BY p._c0
"""

COMPANIES_WITHOUT_PARTNERS = """
SELECT DISTINCT _c0 AS cnpj FROM company_raw c
WHERE _c0 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner_raw p WHERE p._c0 = c._c0)
"""

ORPHAN_PARTNER_KEYS = """
SELECT _c0 AS cnpj, count(*) AS partner_rows, count(_c2) AS named_rows FROM partner_raw p
WHERE _c0 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_raw c WHERE c._c0 = p._c0)
GROUP BY _c0
"""

DUPLICATE_COMPANY_KEYS = """
SELECT _c0 AS cnpj, count(*) AS rows,
       count(DISTINCT (_c0, _c1, _c2, _c3, _c4, _c5, _c6)) AS variants
FROM company_raw WHERE _c0 IS NOT NULL GROUP BY _c0 HAVING count(*) > 1
"""

DUPLICATE_PARTNER_ROWS = """
SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, count(*) AS copies FROM partner_raw
GROUP BY ALL HAVING count(*) > 1
"""

PARTNER_COUNT_HISTOGRAM = f"""
SELECT qtde_socios, count(*) AS companies FROM ({_GOLD_ROWS}) GROUP BY qtde_socios
"""

TOP_PARTNER_COMPANIES = """
WITH keys AS (SELECT DISTINCT _c0 AS cnpj FROM company_raw WHERE _c0 IS NOT NULL),
     counts AS (SELECT _c0 AS cnpj, count(_c2) AS n FROM partner_raw GROUP BY _c0),
     ranked AS (SELECT k.cnpj, coalesce(c.n, 0) AS qtde_socios FROM keys k
                LEFT JOIN counts c ON k.cnpj = c.cnpj)
SELECT CAST(row_number() OVER (ORDER BY qtde_socios DESC, cnpj ASC) AS INTEGER) AS rank,
       cnpj, qtde_socios
FROM ranked ORDER BY rank LIMIT 100
"""

INDICATORS_BY_SIZE = f"""
SELECT cod_porte, count(*) AS companies, sum(qtde_socios) AS partners,
       count_if(flag_socio_estrangeiro) AS with_foreign, count_if(doc_alvo) AS targets
FROM ({_GOLD_ROWS}) GROUP BY cod_porte
"""

INDICATORS_BY_LEGAL_FORM = f"""
SELECT {lenient_int_sql('legal_form_raw')} AS natureza_juridica, count(*) AS companies,
       sum(qtde_socios) AS partners, count_if(flag_socio_estrangeiro) AS with_foreign
FROM ({_GOLD_ROWS}) GROUP BY 1
"""

GOLD_TOTALS = f"""
SELECT count(*) AS companies, sum(qtde_socios) AS partners,
       count_if(qtde_socios = 0) AS without_partners,
       count_if(flag_socio_estrangeiro) AS with_foreign, count_if(doc_alvo) AS targets
FROM ({_GOLD_ROWS})
"""

CAPITAL_BY_SIZE = f"""
WITH v AS (SELECT _c5 AS cod_porte, {locale_number_sql('_c4')} AS capital FROM company_raw),
     ok AS (SELECT cod_porte, CASE WHEN NOT isnan(capital) THEN capital END AS capital FROM v)
SELECT cod_porte, count(*) AS companies, count(capital) AS with_capital,
       sum(CAST(capital AS DOUBLE)) AS capital_sum, max(capital) AS capital_max
FROM ok GROUP BY cod_porte
"""

PARTNER_TYPE_COUNTS = f"""
SELECT {lenient_int_sql('_c1')} AS tipo_socio, count(*) AS rows, count(_c2) AS named
FROM partner_raw GROUP BY 1
"""

CAST_REJECTS = f"""
SELECT source, raw, count(*) AS rows FROM (
  SELECT 'company_raw._c2' AS source, _c2 AS raw FROM company_raw
   WHERE _c2 IS NOT NULL AND {lenient_int_sql('_c2')} IS NULL
  UNION ALL SELECT 'company_raw._c3', _c3 FROM company_raw
   WHERE _c3 IS NOT NULL AND {lenient_int_sql('_c3')} IS NULL
  UNION ALL SELECT 'company_raw._c4', _c4 FROM company_raw
   WHERE _c4 IS NOT NULL AND {locale_number_sql('_c4')} IS NULL
  UNION ALL SELECT 'partner_raw._c1', _c1 FROM partner_raw
   WHERE _c1 IS NOT NULL AND {lenient_int_sql('_c1')} IS NULL
) GROUP BY source, raw
"""

KEY_PROFILE = """
SELECT 'company_raw' AS table_name, count(*) AS rows, count_if(_c0 IS NULL) AS null_keys,
       count_if(_c0 IS NOT NULL AND NOT regexp_full_match(_c0, '[0-9]{8}')) AS malformed_keys,
       count(DISTINCT _c0) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_raw)) AS repeated_rows
FROM company_raw
UNION ALL
SELECT 'partner_raw', count(*), count_if(_c0 IS NULL),
       count_if(_c0 IS NOT NULL AND NOT regexp_full_match(_c0, '[0-9]{8}')),
       count(DISTINCT _c0),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM partner_raw))
FROM partner_raw
"""

HEAVY_PARTNER_KEYS = """
SELECT _c0 AS cnpj, count(*) AS rows, count(*) / (SELECT count(*) FROM partner_raw) AS share
FROM partner_raw WHERE _c0 IS NOT NULL GROUP BY _c0
HAVING count(*) >= 0.01 * (SELECT count(*) FROM partner_raw)
"""

SHARED_PARTNER_PEOPLE = """
SELECT _c2 AS nome_socio, _c3 AS documento_socio, count(DISTINCT _c0) AS companies,
       count(*) AS rows
FROM partner_raw WHERE _c2 IS NOT NULL AND _c3 IS NOT NULL
GROUP BY _c2, _c3 HAVING count(DISTINCT _c0) >= 2
"""

PREVIEW_SILVER_COMPANIES = f"""
SELECT * FROM ({SILVER_COMPANIES})
ORDER BY cnpj NULLS FIRST, razao_social NULLS FIRST, natureza_juridica NULLS FIRST,
         qualificacao_responsavel NULLS FIRST, capital_social NULLS FIRST, cod_porte NULLS FIRST
LIMIT 5
"""

PREVIEW_GOLD = f"""
SELECT * FROM ({GOLD_INDICATORS})
ORDER BY cnpj NULLS FIRST, qtde_socios NULLS FIRST, flag_socio_estrangeiro NULLS FIRST,
         doc_alvo NULLS FIRST
LIMIT 10
"""

PARTNER_ENTRY_YEARS = """
SELECT year(CASE WHEN regexp_full_match(_c5, '[0-9]{8}') THEN try_strptime(_c5, '%Y%m%d') END)
         AS entry_year,
       count(*) AS rows, count(_c2) AS named
FROM partner_raw GROUP BY 1
"""

FOREIGN_PARTNER_COUNTRIES = f"""
SELECT _c6 AS country, count(*) AS rows, count(DISTINCT _c0) AS companies
FROM partner_raw p
WHERE {_FOREIGN} AND _c0 IN (SELECT _c0 FROM company_raw WHERE _c0 IS NOT NULL)
GROUP BY _c6
"""

PARTNER_ENTRY_SPAN = """
WITH d AS (SELECT _c0 AS cnpj,
                  CAST(CASE WHEN regexp_full_match(_c5, '[0-9]{8}')
                            THEN try_strptime(_c5, '%Y%m%d') END AS DATE) AS d
           FROM partner_raw)
SELECT cnpj, min(d) AS first_entry, max(d) AS last_entry, count(d) AS dated_rows,
       count_if(d IS NULL) AS undated_rows
FROM d WHERE cnpj IN (SELECT _c0 FROM company_raw WHERE _c0 IS NOT NULL)
GROUP BY cnpj
"""

INDICATORS_BY_OFFICER_ROLE = f"""
SELECT {lenient_int_sql('officer_role_raw')} AS qualificacao_responsavel, count(*) AS companies,
       sum(qtde_socios) AS partners, count_if(flag_socio_estrangeiro) AS with_foreign,
       count_if(doc_alvo) AS targets
FROM ({_GOLD_ROWS}) GROUP BY 1
"""
