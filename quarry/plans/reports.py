"""Analyst reports over the raw registry tables.

Each report takes the bronze-shaped frames (``_c0..._c6`` strings) and returns
a small result.  They share three rules with the gold job: keys compare as
exact text, partner type is read leniently (``'03'`` and ``'3.7'`` are type
3), and a company's named-partner count is the number of partner rows with a
non-NULL name under exactly its key.

Scale notes.  The partner table is skewed: one key can hold a large share of
all rows.  Every report therefore aggregates partner rows before any join or
distinct (partial aggregation collapses a hot key map-side), anti/semi joins
run against already-distinct key sets, and nothing collects a group into one
task.  Global totals use scalar subqueries, not cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import count_present, lenient_int, locale_number
from quarry.operators.closest_sets import closest_sets
from quarry.operators.common_members import common_members
from quarry.operators.cores import core_clusters, core_numbers
from quarry.plans import registry as reg
from quarry.session import work_root, written

RAW_COLUMNS = [f"_c{i}" for i in range(7)]


def _named_counts(partner_raw: DataFrame) -> DataFrame:
    """Per exact partner key: named-partner count."""
    return partner_raw.groupBy(F.col("_c0").alias("cnpj")).agg(
        count_present("_c2").alias("qtde_socios"))


def _company_keys(company_raw: DataFrame) -> DataFrame:
    """Distinct non-NULL company keys."""
    return company_raw.where(F.col("_c0").isNotNull()).select(
        F.col("_c0").alias("cnpj")).distinct()


def gold(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Gold rows with the company's raw size, legal-form and officer-role text alongside."""
    companies = company_raw.select(
        F.col("_c0").alias("cnpj"), F.col("_c2").alias("legal_form_raw"),
        F.col("_c3").alias("officer_role_raw"), F.col("_c5").alias("cod_porte"))
    return reg.classify_targets(reg.enrich_companies(companies, reg.partner_rollup_raw(partner_raw)))


# ---------------------------------------------------------------- key reports

def target_companies(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Distinct target keys with their named-partner counts.

    A target needs more than one named partner, so the rollup is cut to those
    keys first and semi-joined to the small-size companies: no company row is
    multiplied and no distinct over the whole gold table is needed.
    """
    small = company_raw.where((F.col("_c5") == reg.SMALL_SIZE_CODE) & F.col("_c0").isNotNull())
    counts = _named_counts(partner_raw).where(F.col("qtde_socios") > 1)
    return counts.join(small, counts["cnpj"] == small["_c0"], "left_semi")


def foreign_partner_companies(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Companies with foreign partners and how many foreign partner rows each has."""
    foreign = (partner_raw.where(reg.is_foreign_text("_c1"))
               .groupBy(F.col("_c0").alias("cnpj"))
               .agg(F.count(F.lit(1)).alias("foreign_partners")))
    companies = company_raw.select("_c0")
    return foreign.join(companies, foreign["cnpj"] == companies["_c0"], "left_semi")


def companies_without_partners(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Distinct company keys that no partner row refers to."""
    partner_keys = partner_raw.select(F.col("_c0").alias("cnpj")).distinct()
    return _company_keys(company_raw).join(partner_keys, "cnpj", "left_anti")


def orphan_partner_keys(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Partner keys matching no company, with their row and named-row counts."""
    per_key = (partner_raw.where(F.col("_c0").isNotNull())
               .groupBy(F.col("_c0").alias("cnpj"))
               .agg(F.count(F.lit(1)).alias("partner_rows"),
                    count_present("_c2").alias("named_rows")))
    return per_key.join(_company_keys(company_raw), "cnpj", "left_anti")


def duplicate_company_keys(company_raw: DataFrame) -> DataFrame:
    """Company keys held by more than one row, and how many distinct rows they have.

    Two aggregations: first by the whole row (NULLs equal), then by key.
    """
    by_row = company_raw.where(F.col("_c0").isNotNull()).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    return (by_row.groupBy(F.col("_c0").alias("cnpj"))
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") > 1))


def duplicate_partner_rows(partner_raw: DataFrame) -> DataFrame:
    """Whole partner records that occur more than once, with their copy count."""
    return (partner_raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def heavy_partner_keys(partner_raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Partner keys holding at least ``share`` of all partner rows."""
    total = partner_raw.select(F.count(F.lit(1))).scalar()
    return (partner_raw.where(F.col("_c0").isNotNull())
            .groupBy(F.col("_c0").alias("cnpj")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= F.lit(share) * total)
            .select("cnpj", "rows", (F.col("rows") / total).cast("double").alias("share")))


def key_profile(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Per table: rows, NULL keys, malformed keys, distinct keys, repeated rows."""
    def profile(name: str, df: DataFrame) -> DataFrame:
        by_row = df.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        key = F.col("_c0")
        return by_row.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(key.isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(key.isNotNull() & ~key.rlike(r"^[0-9]{8}\z"), F.col("n"))
                  .otherwise(0)).alias("malformed_keys"),
            F.count_distinct(key).alias("distinct_keys"),
            (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        ).select(F.lit(name).alias("table_name"), "*")
    return profile("company_raw", company_raw).unionByName(profile("partner_raw", partner_raw))


# ---------------------------------------------------------------- distributions

def partner_count_histogram(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """How many company rows have each named-partner count (0 included)."""
    return (gold(company_raw, partner_raw).groupBy("qtde_socios")
            .agg(F.count(F.lit(1)).alias("companies")))


def top_partner_companies(company_raw: DataFrame, partner_raw: DataFrame,
                          n: int = 100) -> DataFrame:
    """The ``n`` distinct companies with most named partners (ties by key)."""
    ranked = (_company_keys(company_raw).join(_named_counts(partner_raw), "cnpj", "left")
              .select("cnpj", F.coalesce("qtde_socios", F.lit(0)).alias("qtde_socios"))
              .orderBy(F.col("qtde_socios").desc(), F.col("cnpj").asc())
              .limit(n))
    # The window sees only the n rows left after the limit.
    order = Window.orderBy(F.col("qtde_socios").desc(), F.col("cnpj").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "cnpj", "qtde_socios")


def _indicator_totals(df: DataFrame, group: str) -> DataFrame:
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("qtde_socios").alias("partners"),
        F.count_if("flag_socio_estrangeiro").alias("with_foreign"),
        F.count_if("doc_alvo").alias("targets"))


def indicators_by_size(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Gold indicator totals per raw size code (exact text, NULL its own group)."""
    return _indicator_totals(gold(company_raw, partner_raw), "cod_porte")


def indicators_by_legal_form(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Gold indicator totals per parsed legal-form code (NULL its own group)."""
    g = gold(company_raw, partner_raw).withColumn(
        "natureza_juridica", lenient_int("legal_form_raw"))
    return _indicator_totals(g, "natureza_juridica").drop("targets")


def indicators_by_officer_role(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Gold indicator totals per parsed responsible-officer role code (NULL one group)."""
    g = gold(company_raw, partner_raw).withColumn(
        "qualificacao_responsavel", lenient_int("officer_role_raw"))
    return _indicator_totals(g, "qualificacao_responsavel")


def gold_totals(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """One row of totals over the gold rows, for a quick check of a refresh."""
    return gold(company_raw, partner_raw).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("qtde_socios").cast("bigint").alias("partners"),
        F.count_if(F.col("qtde_socios") == 0).alias("without_partners"),
        F.count_if("flag_socio_estrangeiro").alias("with_foreign"),
        F.count_if("doc_alvo").alias("targets"))


def capital_by_size(company_raw: DataFrame) -> DataFrame:
    """Share-capital count, sum and maximum per raw size code (NaN left out)."""
    capital = locale_number("_c4")
    valid = F.when(capital.isNotNull() & ~F.isnan(capital), capital)
    return (company_raw.select(F.col("_c5").alias("cod_porte"), valid.alias("capital"))
            .groupBy("cod_porte").agg(
                F.count(F.lit(1)).alias("companies"),
                F.count("capital").alias("with_capital"),
                F.sum(F.col("capital").cast("double")).alias("capital_sum"),
                F.max("capital").alias("capital_max")))


def partner_type_counts(partner_raw: DataFrame) -> DataFrame:
    """Partner rows and named rows per parsed partner type (NULL one group)."""
    return (partner_raw.groupBy(lenient_int("_c1").alias("tipo_socio"))
            .agg(F.count(F.lit(1)).alias("rows"), count_present("_c2").alias("named")))


def cast_rejects(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Present raw values that do not parse, per source column, with row counts.

    Each table is scanned once: its checked columns are unpivoted into
    ``(source, raw, rejected)`` entries, filtered, and counted together.
    """
    def entries(table: str, df: DataFrame, checks) -> DataFrame:
        items = [F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(c).alias("raw"),
                          (F.col(c).isNotNull() & parse(c).isNull()).alias("rejected"))
                 for c, parse in checks]
        return df.select(F.inline(F.array(*items))).where("rejected").drop("rejected")

    company = entries("company_raw", company_raw,
                      [("_c2", lenient_int), ("_c3", lenient_int), ("_c4", locale_number)])
    partner = entries("partner_raw", partner_raw, [("_c1", lenient_int)])
    return (company.unionByName(partner).groupBy("source", "raw")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- shared partners

def shared_partner_people(partner_raw: DataFrame) -> DataFrame:
    """Partners (name, document) listed under two or more distinct company keys."""
    people = partner_raw.where(F.col("_c2").isNotNull() & F.col("_c3").isNotNull())
    # Pre-aggregate by (person, key) so a person's repeated rows shrink map-side.
    per_key = people.groupBy("_c2", "_c3", "_c0").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy(F.col("_c2").alias("nome_socio"),
                            F.col("_c3").alias("documento_socio"))
            .agg(F.count("_c0").alias("companies"), F.sum("n").alias("rows"))
            .where(F.col("companies") >= 2))


# ---------------------------------------------------------------- approximate

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_partner_count_quantiles(company_raw: DataFrame, partner_raw: DataFrame,
                                   quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the named-partner count over all company rows.

    ``percentile_approx`` keeps a mergeable sketch per task (relative rank
    error ``1 / accuracy``) and always returns a value that occurs in the data.
    """
    values = F.percentile_approx("qtde_socios", list(quantiles), accuracy)
    row = gold(company_raw, partner_raw).agg(values.alias("v"))
    pairs = F.arrays_zip(F.array(*(F.lit(float(q)) for q in quantiles)).alias("quantile"),
                         F.col("v").alias("value"))
    return row.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("value").cast("bigint"))


def approx_distinct_partner_documents(partner_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct partner documents, overall and per parsed partner type.

    One pass: ``rollup`` produces the per-type rows and the grand total from
    the same HyperLogLog++ sketches.
    """
    typed = partner_raw.select(lenient_int("_c1").alias("tipo_socio"), "_c3")
    return (typed.rollup("tipo_socio")
            .agg(F.approx_count_distinct("_c3", rsd).alias("documents"),
                 F.grouping("tipo_socio").alias("g"))
            .select(F.when(F.col("g") == 1, "all").otherwise("type").alias("scope"),
                    "tipo_socio", "documents"))


def company_groups(company_raw: DataFrame, partner_raw: DataFrame,
                   components) -> DataFrame:
    """Companies clustered through shared partners (name and document), any chain.

    Each partner is turned into a star, not a clique: every company of the
    partner is linked to the smallest company key of that partner, which keeps
    the edge count linear in the partner rows however many companies one person
    sits in.  ``components`` labels the resulting graph.

    A company with very many partners, a person in very many companies and a very
    large group are all hot join keys.  What they join is either not aggregated or
    checkpointed first, so that adaptive execution can split them.
    """
    work_root(company_raw.sparkSession)  # makes sure a checkpoint folder is set
    keys = company_raw.where(F.col("_c0").isNotNull()).select(F.col("_c0").alias("id"))
    person = ["name", "doc"]
    # Distinct (person, company) pairs first: repeated rows collapse map-side
    # before the join that drops keys naming no company.
    listed = (partner_raw.where(F.col("_c2").isNotNull() & F.col("_c3").isNotNull())
              .select(F.col("_c2").alias("name"), F.col("_c3").alias("doc"),
                      F.col("_c0").alias("id"))
              .distinct().join(keys, "id", "left_semi").checkpoint())
    hub = listed.groupBy(*person).agg(F.min("id").alias("hub")).checkpoint()
    edges = listed.join(hub, person).select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    labels = components(keys, edges).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labels.join(sizes, "component").select(
        F.col("id").alias("cnpj"), F.col("component").alias("group_id"), "group_size")


# ---------------------------------------------------------------- partner attributes

def entry_date(raw) -> F.Column:
    """A partner's entry date from ``YYYYMMDD`` text; NULL when missing or not a date."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def partner_entry_years(partner_raw: DataFrame) -> DataFrame:
    """Partner rows per year of entry (NULL year: missing or invalid date)."""
    return (partner_raw.groupBy(F.year(entry_date("_c5")).alias("entry_year"))
            .agg(F.count(F.lit(1)).alias("rows"), count_present("_c2").alias("named")))


def foreign_partner_countries(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Foreign partner rows per country code, and how many companies they sit in.

    Only partner rows whose key names a company count; the country code is
    taken verbatim (NULL its own group).
    """
    per_company = (partner_raw.where(reg.is_foreign_text("_c1"))
                   .groupBy("_c0", F.col("_c6").alias("country")).agg(F.count(F.lit(1)).alias("rows")))
    listed = per_company.join(company_raw.select("_c0"), "_c0", "left_semi")
    return listed.groupBy("country").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("companies"))


def partner_entry_span(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """Per company key: first and last valid partner entry date, dated and undated rows.

    Only partner rows whose key names a company count.  A date is valid when
    ``_c5`` is an existing ``YYYYMMDD`` day; ``'00000000'``, other text and
    NULL count as undated.
    """
    dated = partner_raw.select(F.col("_c0").alias("cnpj"), entry_date("_c5").alias("d"))
    per_key = dated.groupBy("cnpj").agg(
        F.min("d").alias("first_entry"), F.max("d").alias("last_entry"),
        F.count("d").alias("dated_rows"),
        F.count_if(F.col("d").isNull()).alias("undated_rows"))
    return per_key.join(_company_keys(company_raw), "cnpj", "left_semi")


def _partner_sets(company_raw: DataFrame, partner_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id`` (a company's key) and ``member`` (a partner's name and document) of every partner row, and the ``id`` of all companies."""
    return (partner_raw.where("_c0 is not null and _c2 is not null and _c3 is not null")
            .select(F.col("_c0").alias("id"), F.struct("_c2", "_c3").alias("member")),
            _company_keys(company_raw).select(F.col(reg.KEY).alias("id")))


def closest_companies(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """For every company the other one whose partners are most nearly the same."""
    return closest_sets(*_partner_sets(company_raw, partner_raw)).withColumnRenamed("id", reg.KEY)


def company_cores(company_raw: DataFrame, partner_raw: DataFrame) -> DataFrame:
    """How deep every company lies in a network of shared partners, and its cluster at that depth.

    A company has core k if it belongs to a group in which every company has k partners of
    the group, and every partner sits in k of its companies.  Core 0 means no partners.
    """
    # A partner of a single company gives it core 1 and ties it to no other.
    partners = common_members(*_partner_sets(company_raw, partner_raw))
    shared = partners.where("member is not null")
    # Numbers follow the order of the keys, and companies come before partners, so a cluster's lowest number is its smallest company.
    companies = (shared.select("id").distinct().orderBy("id")
                 .select("id", F.monotonically_increasing_id().alias("src")).transform(written, "company_cores"))
    people = (shared.select("member").distinct()
              .select("member", (F.monotonically_increasing_id() + F.lit(1 << 62)).alias("dst")).transform(written, "company_cores"))
    edges = shared.join(companies, "id").join(people, "member").select("src", "dst").transform(written, "company_cores")
    cores = core_numbers(edges)
    smallest = companies.select(F.col("id").alias("cluster_id"), F.col("src").alias("cluster"))
    placed = (core_clusters(edges, cores).join(cores, "id").withColumnRenamed("id", "src").join(companies, "src")
              .join(smallest, "cluster").select("id", "core", "cluster_id"))
    with_partners = partners.select("id").distinct().join(placed, "id", "left").select(
        F.col("id").alias(reg.KEY), F.coalesce("core", F.lit(1)).alias("core"), "cluster_id")
    return _company_keys(company_raw).join(with_partners, reg.KEY, "left").select(
        reg.KEY, F.coalesce("core", F.lit(0)).cast("int").alias("core"), F.coalesce("cluster_id", reg.KEY).alias("cluster_id"))
