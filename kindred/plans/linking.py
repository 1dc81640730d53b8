"""Linking jobs: seed customers to customer keys, enterprises and firmographics.

The chain is seed list -> customer dimension (source and zero-padded id) ->
enterprise crosswalk (customer key to enterprise key) -> firmographics (text key
``A`` + enterprise key). Duplicate keys fan out along the chain; the enriched
table is reduced to one row per enterprise with a deterministic "first" rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import code_prefix, key_digits, prefixed_key, zero_pad
from kindred.operators.aggregates import dedupe_keep_first
from kindred.sources.io import read_table
from kindred.sources.schemas import FIRMOGRAPHIC_COLUMNS

ENRICHED_COLUMNS = ["CustomerEnterpriseKey", "CustomerKey", "source", "sourcesystemid"] + FIRMOGRAPHIC_COLUMNS


def seed_customer_keys(seeds: DataFrame, dim: DataFrame, id_width: int = 6) -> DataFrame:
    """Resolve seed rows to customer keys by (source, zero-padded id), compared exactly.

    One row per (seed row, matching dimension row); unmatched seeds are left out.
    Columns: source, sourcesystemid (padded), CustomerKey.
    """
    s = seeds.select(F.col("source").alias("_seed_source"), zero_pad("sourcesystemid", id_width).alias("_seed_id"))
    d = dim.select(F.col("Source").alias("_dim_source"), F.col("SourceSystemID").alias("_dim_id"), "CustomerKey")
    joined = s.join(d, (F.col("_seed_source") == F.col("_dim_source")) & (F.col("_seed_id") == F.col("_dim_id")))
    return joined.select(
        F.col("_seed_source").alias("source"), F.col("_seed_id").alias("sourcesystemid"), "CustomerKey"
    )


def _links_by_customer(links: DataFrame) -> DataFrame:
    return links.select(F.col("CustomerKey_DimCustomer").alias("CustomerKey"), "CustomerEnterpriseKey")


def seed_enterprise_keys(seeds: DataFrame, dim: DataFrame, links: DataFrame, keep_unlinked: bool = True) -> DataFrame:
    """Attach text enterprise keys (``A`` + digits) to resolved seed customers.

    Every crosswalk row of a customer adds a row; with ``keep_unlinked`` a customer
    without one is kept once with a null key.
    """
    keys = seed_customer_keys(seeds, dim)
    joined = keys.join(_links_by_customer(links), "CustomerKey", "left" if keep_unlinked else "inner")
    return joined.select(
        "source", "sourcesystemid", "CustomerKey", prefixed_key("CustomerEnterpriseKey").alias("CustomerEnterpriseKey")
    )


def enrich_seed_customers(
    seeds: DataFrame,
    dim: DataFrame,
    links: DataFrame,
    firmographics: DataFrame,
    sic_chars: int = 4,
    naics_chars: int = 6,
) -> DataFrame:
    """One firmographic row per enterprise reached by a seed customer.

    SIC codes are cut to ``sic_chars`` and NAICS codes to ``naics_chars``. Of all rows
    for an enterprise the first by customer key, then ABI number, then the other
    attributes (ascending, nulls last) is kept.
    """
    reached = seed_enterprise_keys(seeds, dim, links, keep_unlinked=False)
    joined = reached.join(firmographics, "CustomerEnterpriseKey", "left")
    coarse = joined.withColumns({
        "BE_Primary_SIC_Code": code_prefix("BE_Primary_SIC_Code", sic_chars),
        "BE_NAICS_Code8": code_prefix("BE_NAICS_Code8", naics_chars),
    })
    order = ["CustomerKey", "BE_ABI_Number"] + [c for c in FIRMOGRAPHIC_COLUMNS if c != "BE_ABI_Number"]
    first = dedupe_keep_first(coarse.select(*ENRICHED_COLUMNS), ["CustomerEnterpriseKey"], order)
    return first.select(*ENRICHED_COLUMNS)


def unmatched_seeds(seeds: DataFrame, dim: DataFrame, links: DataFrame, id_width: int = 6) -> DataFrame:
    """Seed values that reach no enterprise, with the stage that lost them.

    ``no_customer``: no dimension row matches; ``no_enterprise``: none of the
    matching customers has a crosswalk row. One row per distinct raw (source,
    sourcesystemid), null ids grouped together. Columns: source, sourcesystemid,
    reason, n_rows.
    """
    values = seeds.groupBy("source", "sourcesystemid").agg(F.count(F.lit(1)).alias("n_rows"))
    padded = values.select("source", "sourcesystemid", zero_pad("sourcesystemid", id_width).alias("_padded"))
    d = dim.select(F.col("Source").alias("_dim_source"), F.col("SourceSystemID").alias("_dim_id"), "CustomerKey")
    linked = (
        links.select(F.col("CustomerKey_DimCustomer").alias("CustomerKey")).distinct().withColumn("_linked", F.lit(True))
    )
    reach = (
        padded.join(d, (F.col("source") == F.col("_dim_source")) & (F.col("_padded") == F.col("_dim_id")))
        .join(linked, "CustomerKey", "left")
        .groupBy("source", "sourcesystemid")
        .agg(F.max(F.coalesce(F.col("_linked"), F.lit(False))).alias("_any_linked"))
    )
    # A null id never matches, so it finds no row in ``reach`` and is reported as no_customer.
    flagged = values.join(reach, ["source", "sourcesystemid"], "left")
    reason = (
        F.when(F.col("_any_linked").isNull(), F.lit("no_customer"))
        .when(~F.col("_any_linked"), F.lit("no_enterprise"))
    )
    return flagged.select("source", "sourcesystemid", reason.alias("reason"), "n_rows").where(F.col("reason").isNotNull())


FUNNEL_STAGES = ["seed_rows", "matched_rows", "customers", "enterprises", "enterprises_with_firmographics"]


def seed_match_funnel(seeds: DataFrame, dim: DataFrame, links: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Seeds surviving each linking stage, per seed source as written.

    Stages: seed_rows, matched_rows, customers, enterprises,
    enterprises_with_firmographics; every stage row is present (n = 0 when none
    survive). Columns: source, stage, n.
    """
    values = seeds.groupBy("source", "sourcesystemid").agg(F.count(F.lit(1)).alias("_rows"))
    seed_rows = values.groupBy("source").agg(F.sum("_rows").alias("seed_rows"))
    matched = seed_customer_keys(values.select("source", "sourcesystemid"), dim)
    padded = values.select("source", "_rows", zero_pad("sourcesystemid").alias("_padded"))
    matched_vals = matched.select(F.col("source").alias("_ms"), F.col("sourcesystemid").alias("_mid")).distinct()
    matched_rows = (
        padded.join(matched_vals, (F.col("source") == F.col("_ms")) & (F.col("_padded") == F.col("_mid")), "left_semi")
        .groupBy("source")
        .agg(F.sum("_rows").alias("matched_rows"))
    )
    customers = matched.groupBy("source").agg(F.countDistinct("CustomerKey").alias("customers"))
    ents = matched.select("source", "CustomerKey").distinct().join(_links_by_customer(links), "CustomerKey").select(
        "source", prefixed_key("CustomerEnterpriseKey").alias("CustomerEnterpriseKey")
    ).distinct()
    enterprises = ents.groupBy("source").agg(F.count(F.lit(1)).alias("enterprises"))
    firmo_keys = firmographics.select("CustomerEnterpriseKey").distinct()
    with_firmo = (
        ents.join(firmo_keys, "CustomerEnterpriseKey", "left_semi")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("enterprises_with_firmographics"))
    )
    wide = seed_rows
    for part in (matched_rows, customers, enterprises, with_firmo):
        wide = wide.join(part, "source", "left")
    stages = F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("n")) for s in FUNNEL_STAGES
    ])
    return wide.select("source", F.inline(stages))


def enterprise_representative_customer(links: DataFrame) -> DataFrame:
    """One customer per enterprise: the smallest linked customer key, and how many distinct customers link to it."""
    return links.groupBy("CustomerEnterpriseKey").agg(
        F.min("CustomerKey_DimCustomer").alias("CustomerKey"),
        F.countDistinct("CustomerKey_DimCustomer").alias("n_customers"),
    )


def crosswalk_conflicts(links: DataFrame) -> DataFrame:
    """Customers linked to two or more distinct enterprises, with the sorted enterprise list."""
    pairs = links.select("CustomerKey_DimCustomer", "CustomerEnterpriseKey").distinct()
    return (
        pairs.groupBy("CustomerKey_DimCustomer")
        .agg(
            F.count(F.lit(1)).alias("n_enterprises"),
            F.array_sort(F.collect_list("CustomerEnterpriseKey")).alias("enterprise_keys"),
        )
        .where(F.col("n_enterprises") >= 2)
    )


def dimension_duplicate_ids(dim: DataFrame) -> DataFrame:
    """(Source, SourceSystemID) pairs held by two or more customer keys, with the sorted keys."""
    pairs = dim.select("Source", "SourceSystemID", "CustomerKey").distinct()
    return (
        pairs.groupBy("Source", "SourceSystemID")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_list("CustomerKey")).alias("customer_keys"))
        .where(F.col("n_keys") >= 2)
    )


def firmographics_first_per_enterprise(firmographics: DataFrame) -> DataFrame:
    """One firmographic row per exact enterprise key: first by ABI number, then the other columns in table order."""
    order = ["BE_ABI_Number"] + [c for c in FIRMOGRAPHIC_COLUMNS if c != "BE_ABI_Number"]
    first = dedupe_keep_first(firmographics.select("CustomerEnterpriseKey", *FIRMOGRAPHIC_COLUMNS),
                              ["CustomerEnterpriseKey"], order, count_col="n_rows")
    return first.select("CustomerEnterpriseKey", "n_rows", *FIRMOGRAPHIC_COLUMNS)


def af_candidates(prospects: DataFrame, group: str = "AF") -> DataFrame:
    """Candidate rows of one customer group, compared exactly (case and spaces matter)."""
    return prospects.where(F.col("CustomerGroup") == F.lit(group))


def representative_customers(enterprise_keys: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest linked customer key per numeric enterprise key in ``enterprise_keys`` (column ``_ek``).

    The crosswalk is first reduced to the requested enterprises with a semi-join.
    """
    wanted = links.join(
        enterprise_keys.select(F.col("_ek").alias("CustomerEnterpriseKey")).distinct(),
        "CustomerEnterpriseKey",
        "left_semi",
    )
    return wanted.groupBy(F.col("CustomerEnterpriseKey").alias("_ek")).agg(
        F.min("CustomerKey_DimCustomer").alias("CustomerKey")
    )


def candidate_contact_lookup(prospects: DataFrame, links: DataFrame, dim: DataFrame, group: str = "AF") -> DataFrame:
    """Dimension rows of the representative customer of each candidate enterprise, each at most once."""
    eks = af_candidates(prospects, group).select(key_digits("CustomerEnterpriseKey").alias("_ek")).where(
        F.col("_ek").isNotNull()
    )
    reps = representative_customers(eks, links).select("CustomerKey")
    return dim.join(reps, "CustomerKey", "left_semi")


def candidates_already_seeds(prospects: DataFrame, enriched: DataFrame, group: str = "AF") -> DataFrame:
    """Candidate enterprises already reached by a seed customer, with their candidate row counts."""
    counts = af_candidates(prospects, group).groupBy("CustomerEnterpriseKey").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(enriched.select("CustomerEnterpriseKey"), "CustomerEnterpriseKey", "left_semi")


# Jobs over a folder of Parquet tables -------------------------------------------------------


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def seed_customer_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_customer_keys(*_t(spark, root, "seed_customers", "dim_customers"))


def seed_enterprise_keys_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_enterprise_keys(*_t(spark, root, "seed_customers", "dim_customers", "enterprise_links"))


def enrich_seed_customers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrich_seed_customers(*_t(spark, root, "seed_customers", "dim_customers", "enterprise_links", "firmographics"))


def unmatched_seeds_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_seeds(*_t(spark, root, "seed_customers", "dim_customers", "enterprise_links"))


def seed_match_funnel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_match_funnel(*_t(spark, root, "seed_customers", "dim_customers", "enterprise_links", "firmographics"))


def enterprise_representative_customer_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enterprise_representative_customer(*_t(spark, root, "enterprise_links"))


def crosswalk_conflicts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return crosswalk_conflicts(*_t(spark, root, "enterprise_links"))


def dimension_duplicate_ids_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return dimension_duplicate_ids(*_t(spark, root, "dim_customers"))


def firmographics_first_per_enterprise_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return firmographics_first_per_enterprise(*_t(spark, root, "firmographics"))


def candidate_contact_lookup_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return candidate_contact_lookup(*_t(spark, root, "prospects", "enterprise_links", "dim_customers"))


def candidates_already_seeds_from_tables(spark: SparkSession, root: str) -> DataFrame:
    seeds, dim, links, firmo, prospects = _t(
        spark, root, "seed_customers", "dim_customers", "enterprise_links", "firmographics", "prospects"
    )
    return candidates_already_seeds(prospects, enrich_seed_customers(seeds, dim, links, firmo))


# Reference SQL (DuckDB dialect) stating what each linking job returns ---------------------

_PAD = "CASE WHEN length(s.sourcesystemid) >= 6 THEN s.sourcesystemid ELSE lpad(s.sourcesystemid, 6, '0') END"

SEED_CUSTOMER_KEYS_SQL = f"""
SELECT s.source AS source, {_PAD} AS sourcesystemid, d.CustomerKey AS CustomerKey
FROM seed_customers s JOIN dim_customers d
  ON s.source = d.Source AND {_PAD} = d.SourceSystemID
"""

SEED_ENTERPRISE_KEYS_SQL = f"""
WITH k AS ({SEED_CUSTOMER_KEYS_SQL})
SELECT k.source, k.sourcesystemid, k.CustomerKey,
       'A' || CAST(l.CustomerEnterpriseKey AS VARCHAR) AS CustomerEnterpriseKey
FROM k LEFT JOIN enterprise_links l ON l.CustomerKey_DimCustomer = k.CustomerKey
"""

_FIRMO_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in ["BE_ABI_Number"] + [c for c in FIRMOGRAPHIC_COLUMNS if c != "BE_ABI_Number"]
)
_FIRMO_SELECT = ", ".join(
    {"BE_Primary_SIC_Code": "substr(f.BE_Primary_SIC_Code, 1, 4) AS BE_Primary_SIC_Code",
     "BE_NAICS_Code8": "substr(f.BE_NAICS_Code8, 1, 6) AS BE_NAICS_Code8"}.get(c, f"f.{c}")
    for c in FIRMOGRAPHIC_COLUMNS
)

ENRICH_SEED_CUSTOMERS_SQL = f"""
WITH e AS ({SEED_ENTERPRISE_KEYS_SQL}),
j AS (
  SELECT e.CustomerEnterpriseKey, e.CustomerKey, e.source, e.sourcesystemid, {_FIRMO_SELECT}
  FROM e LEFT JOIN firmographics f ON f.CustomerEnterpriseKey = e.CustomerEnterpriseKey
  WHERE e.CustomerEnterpriseKey IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerEnterpriseKey
                               ORDER BY CustomerKey ASC NULLS LAST, {_FIRMO_ORDER}) AS rn
  FROM j
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

UNMATCHED_SEEDS_SQL = f"""
WITH v AS (SELECT source, sourcesystemid, count(*) AS n_rows FROM seed_customers s GROUP BY ALL),
m AS (
  SELECT s.source, s.sourcesystemid,
         bool_or(EXISTS (SELECT 1 FROM enterprise_links l WHERE l.CustomerKey_DimCustomer = d.CustomerKey)) AS any_linked
  FROM v s JOIN dim_customers d ON s.source = d.Source AND {_PAD} = d.SourceSystemID
  GROUP BY ALL
)
SELECT v.source, v.sourcesystemid,
       CASE WHEN m.any_linked IS NULL THEN 'no_customer' ELSE 'no_enterprise' END AS reason, v.n_rows
FROM v LEFT JOIN m ON v.source = m.source AND v.sourcesystemid = m.sourcesystemid
WHERE m.any_linked IS NULL OR NOT m.any_linked
"""

SEED_MATCH_FUNNEL_SQL = f"""
WITH k AS ({SEED_CUSTOMER_KEYS_SQL}),
ent AS (
  SELECT DISTINCT k.source, 'A' || CAST(l.CustomerEnterpriseKey AS VARCHAR) AS ek
  FROM k JOIN enterprise_links l ON l.CustomerKey_DimCustomer = k.CustomerKey
),
src AS (SELECT source, count(*) AS seed_rows FROM seed_customers GROUP BY source),
mr AS (
  SELECT s.source, count(*) AS matched_rows FROM seed_customers s
  WHERE EXISTS (SELECT 1 FROM dim_customers d WHERE s.source = d.Source AND {_PAD} = d.SourceSystemID)
  GROUP BY s.source
),
cu AS (SELECT source, count(DISTINCT CustomerKey) AS customers FROM k GROUP BY source),
en AS (SELECT source, count(*) AS enterprises FROM ent GROUP BY source),
ef AS (
  SELECT source, count(*) AS ewf FROM ent
  WHERE ek IN (SELECT CustomerEnterpriseKey FROM firmographics) GROUP BY source
),
wide AS (
  SELECT src.source, seed_rows, coalesce(matched_rows, 0) AS matched_rows, coalesce(customers, 0) AS customers,
         coalesce(enterprises, 0) AS enterprises, coalesce(ewf, 0) AS ewf
  FROM src LEFT JOIN mr USING (source) LEFT JOIN cu USING (source) LEFT JOIN en USING (source)
  LEFT JOIN ef USING (source)
)
SELECT source, 'seed_rows' AS stage, seed_rows AS n FROM wide
UNION ALL SELECT source, 'matched_rows', matched_rows FROM wide
UNION ALL SELECT source, 'customers', customers FROM wide
UNION ALL SELECT source, 'enterprises', enterprises FROM wide
UNION ALL SELECT source, 'enterprises_with_firmographics', ewf FROM wide
"""

ENTERPRISE_REPRESENTATIVE_CUSTOMER_SQL = """
SELECT CustomerEnterpriseKey, min(CustomerKey_DimCustomer) AS CustomerKey,
       count(DISTINCT CustomerKey_DimCustomer) AS n_customers
FROM enterprise_links GROUP BY CustomerEnterpriseKey
"""

CROSSWALK_CONFLICTS_SQL = """
SELECT CustomerKey_DimCustomer, count(DISTINCT CustomerEnterpriseKey) AS n_enterprises,
       list_sort(list(DISTINCT CustomerEnterpriseKey)) AS enterprise_keys
FROM enterprise_links GROUP BY CustomerKey_DimCustomer
HAVING count(DISTINCT CustomerEnterpriseKey) >= 2
"""

DIMENSION_DUPLICATE_IDS_SQL = """
SELECT Source, SourceSystemID, count(DISTINCT CustomerKey) AS n_keys,
       list_sort(list(DISTINCT CustomerKey)) AS customer_keys
FROM dim_customers GROUP BY Source, SourceSystemID
HAVING count(DISTINCT CustomerKey) >= 2
"""

FIRMOGRAPHICS_FIRST_PER_ENTERPRISE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerEnterpriseKey ORDER BY {_FIRMO_ORDER}) AS rn,
         count(*) OVER (PARTITION BY CustomerEnterpriseKey) AS n_rows
  FROM firmographics
)
SELECT CustomerEnterpriseKey, n_rows, {", ".join(FIRMOGRAPHIC_COLUMNS)} FROM r WHERE rn = 1
"""

CANDIDATE_CONTACT_LOOKUP_SQL = """
WITH ek AS (
  SELECT DISTINCT CAST(substr(CustomerEnterpriseKey, 2) AS BIGINT) AS ek FROM prospects
  WHERE CustomerGroup = 'AF' AND regexp_full_match(CustomerEnterpriseKey, 'A[0-9]{1,18}')
),
rep AS (
  SELECT min(CustomerKey_DimCustomer) AS CustomerKey FROM enterprise_links
  WHERE CustomerEnterpriseKey IN (SELECT ek FROM ek) GROUP BY CustomerEnterpriseKey
)
SELECT * FROM dim_customers WHERE CustomerKey IN (SELECT CustomerKey FROM rep)
"""

CANDIDATES_ALREADY_SEEDS_SQL = f"""
WITH e AS ({ENRICH_SEED_CUSTOMERS_SQL})
SELECT CustomerEnterpriseKey, count(*) AS n_rows FROM prospects
WHERE CustomerGroup = 'AF' AND CustomerEnterpriseKey IN (SELECT CustomerEnterpriseKey FROM e)
GROUP BY CustomerEnterpriseKey
"""


def enrich_job(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Read the seed list with ids as text, enrich it and write the enriched table (Parquet)."""
    enriched = enrich_seed_customers_from_tables(spark, root)
    enriched.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)
