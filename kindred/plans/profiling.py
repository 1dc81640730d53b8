"""Profiling and feature jobs: value counts, density, rare values, the fitted layout, matrices.

Seeds are the enriched seed enterprises (:func:`kindred.plans.linking.enrich_seed_customers`);
candidates are the AF rows of the prospect list with SIC cut to four characters
and NAICS to six, as for seeds. The encoding is fitted once on seeds
(:class:`kindred.operators.features.FeatureSpec`) and reused for candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import code_prefix
from kindred.operators.aggregates import histogram, null_profile, stack_columns, value_counts
from kindred.operators.features import (
    AGE_FEATURE,
    AGE_SOURCE,
    ENCODED_COLUMNS,
    ENCODING_RULES,
    LAYOUT_SCHEMA,
    NUMERIC_FEATURES,
    ONE_HOT_SCHEMA,
    FeatureSpec,
    below_share_col,
    share_fraction,
    to_long,
)
from kindred.plans.linking import ENRICH_SEED_CUSTOMERS_SQL, af_candidates, enrich_seed_customers
from kindred.sources.io import present, read_table
from kindred.sources.schemas import FIRMOGRAPHIC_COLUMNS, FIRMOGRAPHIC_DOUBLES, FIRMOGRAPHIC_STRINGS, REVENUE_COLUMNS

KEY = "CustomerEnterpriseKey"
CANDIDATE_REQUIRED = ["BE_Company_Name", "CustomerKey_y"] + REVENUE_COLUMNS
TRAINING_REQUIRED = ["BE_Company_Name"]


def prepare_candidates(prospects: DataFrame, group: str = "AF", sic_chars: int = 4, naics_chars: int = 6) -> DataFrame:
    """Candidate rows of ``group`` with industry codes coarsened as for seeds."""
    return af_candidates(prospects, group).withColumns({
        "BE_Primary_SIC_Code": code_prefix("BE_Primary_SIC_Code", sic_chars),
        "BE_NAICS_Code8": code_prefix("BE_NAICS_Code8", naics_chars),
    })


def seed_value_counts(enriched: DataFrame) -> DataFrame:
    """Rows per value of the 19 encoded attributes among seed enterprises, with share of all rows."""
    return value_counts(enriched, ENCODED_COLUMNS)


def prospect_value_counts(candidates: DataFrame) -> DataFrame:
    """Rows per value of the 19 encoded attributes among candidates, with share of all candidate rows."""
    return value_counts(candidates, ENCODED_COLUMNS)


def seed_null_profile(enriched: DataFrame, density: float = 0.5) -> DataFrame:
    """Non-null counts of every firmographic column and whether it is dense enough to keep."""
    return null_profile(enriched, FIRMOGRAPHIC_COLUMNS).select(
        "column", "rows", "non_null", (~below_share_col(F.col("non_null"), density, F.col("rows"))).alias("kept")
    )


def rare_value_collapse(enriched: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each value of the kept attributes with its count and its label after rare-value relabelling."""
    if not spec.rules:
        return enriched.sparkSession.createDataFrame([], "column string, value string, n bigint, collapsed string")
    counts = value_counts(enriched, [fr.rule.column for fr in spec.rules], with_share=False)
    collapsed = F.col("value")
    for fr in spec.rules:
        r = fr.rule
        if r.min_share is not None and r.label is not None:
            rare = (F.col("column") == r.column) & below_share_col(F.col("n"), r.min_share, spec.rows)
            collapsed = F.when(rare, F.lit(r.label)).otherwise(collapsed)
    return counts.select("column", "value", "n", collapsed.alias("collapsed"))


def one_hot_layout(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """Indicator columns of each kept attribute: category, name and 1-based ordinal."""
    return spark.createDataFrame(spec.one_hot_rows(), ONE_HOT_SCHEMA)


def feature_layout(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """The fitted model-feature layout, one row per feature in order."""
    return spark.createDataFrame(spec.layout_rows(), LAYOUT_SCHEMA)


def training_matrix(enriched: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Complete seed enterprises as (CustomerEnterpriseKey, features array)."""
    return spec.transform(enriched, [KEY], TRAINING_REQUIRED)


def candidate_matrix(candidates: DataFrame, spec: FeatureSpec, keys: list[str] | None = None) -> DataFrame:
    """Complete candidates encoded with the seed layout (never refitted)."""
    return spec.transform(candidates, keys or [KEY], CANDIDATE_REQUIRED)


def training_feature_matrix(enriched: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Long form of the training matrix: CustomerEnterpriseKey, feature, value."""
    return to_long(training_matrix(enriched, spec), [KEY], spec.feature_names)


def candidate_feature_matrix(candidates: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Long form of the candidate matrix; repeated enterprise rows repeat."""
    return to_long(candidate_matrix(candidates, spec), [KEY], spec.feature_names)


def seed_vs_prospect_profile(enriched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Share of each attribute value among seeds and among candidates, and their ratio (lift)."""
    s = seed_value_counts(enriched).select("column", "value", F.col("share").alias("seed_share"))
    p = prospect_value_counts(candidates).select("column", "value", F.col("share").alias("prospect_share"))
    both = s.join(p, ["column", "value"], "full")
    seed_share = F.coalesce(F.col("seed_share"), F.lit(0.0))
    prospect_share = F.coalesce(F.col("prospect_share"), F.lit(0.0))
    return both.select(
        "column",
        "value",
        seed_share.alias("seed_share"),
        prospect_share.alias("prospect_share"),
        F.when(prospect_share > 0, seed_share / prospect_share).alias("lift"),
    )


def feature_layout_diff(spark: SparkSession, seed_spec: FeatureSpec, candidate_spec: FeatureSpec) -> DataFrame:
    """Features present in only one of the seed-fitted and candidate-fitted layouts."""
    a, b = set(seed_spec.feature_names), set(candidate_spec.feature_names)
    rows = [(f, f in a, f in b) for f in sorted(a ^ b)]
    return spark.createDataFrame(rows, "feature string, in_seed boolean, in_candidate boolean")


def candidate_completeness_report(candidates: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows missing each column the complete-row rule needs, complete rows and all rows, in one pass."""
    required = list(dict.fromkeys(CANDIDATE_REQUIRED + spec.required_columns))
    complete = F.lit(True)
    for c in required:
        complete = complete & present(candidates, c)
    aggs = [F.count(F.lit(1)).alias("_all"), F.count(F.when(complete, 1)).alias("_complete")] + [
        F.count(F.when(~present(candidates, c), 1)).alias(f"_m{i}") for i, c in enumerate(required)
    ]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(required)],
        F.struct(F.lit("complete").alias("column"), F.col("_complete").alias("n_missing")),
        F.struct(F.lit("all_rows").alias("column"), F.col("_all").alias("n_missing")),
    )
    return candidates.agg(*aggs).select(F.inline(rows))


def approx_attribute_cardinality(firmographics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct values per firmographic text column.

    The columns are stacked into (column, value) pairs and estimated per column,
    so each task keeps one sketch per column instead of one very wide buffer.
    """
    stacked = stack_columns(firmographics, list(FIRMOGRAPHIC_STRINGS))
    return stacked.groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_revenue_quantiles(candidates: DataFrame, levels: list[float] | None = None,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of candidates' total revenue (rank error at most n / accuracy)."""
    levels = levels or QUANTILE_LEVELS
    vals = candidates.where(present(candidates, "Total_Rev"))
    q = vals.agg(F.percentile_approx("Total_Rev", levels, accuracy).alias("_q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("q"), F.col("_q").alias("value")))
    )


def prospect_revenue_histogram(candidates: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of candidates' total revenue."""
    return histogram(candidates, "Total_Rev", bins)


# Jobs over a folder of Parquet tables -------------------------------------------------------


def load_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched seed enterprises from the tables under ``root``."""
    return enrich_seed_customers(*[
        read_table(spark, root, n) for n in ("seed_customers", "dim_customers", "enterprise_links", "firmographics")
    ])


def load_candidates(spark: SparkSession, root: str) -> DataFrame:
    return prepare_candidates(read_table(spark, root, "prospects"))


def fit_seed_spec(spark: SparkSession, root: str) -> tuple[DataFrame, FeatureSpec]:
    """Enriched seeds (materialised once) and the layout fitted on them."""
    enriched = load_enriched(spark, root).persist()
    return enriched, FeatureSpec.fit(enriched)


def seed_value_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_value_counts(load_enriched(spark, root))


def prospect_value_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return prospect_value_counts(load_candidates(spark, root))


def seed_null_profile_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_null_profile(load_enriched(spark, root))


def rare_value_collapse_from_tables(spark: SparkSession, root: str) -> DataFrame:
    enriched, spec = fit_seed_spec(spark, root)
    return rare_value_collapse(enriched, spec)


def one_hot_layout_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return one_hot_layout(spark, fit_seed_spec(spark, root)[1])


def feature_spec_fit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return feature_layout(spark, fit_seed_spec(spark, root)[1])


def training_feature_matrix_from_tables(spark: SparkSession, root: str) -> DataFrame:
    enriched, spec = fit_seed_spec(spark, root)
    return training_feature_matrix(enriched, spec)


def candidate_feature_matrix_from_tables(spark: SparkSession, root: str) -> DataFrame:
    _, spec = fit_seed_spec(spark, root)
    return candidate_feature_matrix(load_candidates(spark, root), spec)


def seed_vs_prospect_profile_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return seed_vs_prospect_profile(load_enriched(spark, root), load_candidates(spark, root))


def feature_layout_diff_from_tables(spark: SparkSession, root: str) -> DataFrame:
    _, seed_spec = fit_seed_spec(spark, root)
    candidate_spec = FeatureSpec.fit(load_candidates(spark, root))
    return feature_layout_diff(spark, seed_spec, candidate_spec)


def candidate_completeness_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    _, spec = fit_seed_spec(spark, root)
    return candidate_completeness_report(load_candidates(spark, root), spec)


def approx_attribute_cardinality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_attribute_cardinality(read_table(spark, root, "firmographics"))


def approx_revenue_quantiles_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_revenue_quantiles(load_candidates(spark, root))


def prospect_revenue_histogram_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return prospect_revenue_histogram(load_candidates(spark, root))


# Reference SQL (DuckDB dialect) --------------------------------------------------------------
#
# The layout SQL is generated from the same rule table as the Spark code, for a
# base relation ``b`` of modelled rows (seeds or candidates).


_ENC = ", ".join(ENCODED_COLUMNS)
_CANDIDATES_SQL = (
    "SELECT * REPLACE (substr(BE_Primary_SIC_Code, 1, 4) AS BE_Primary_SIC_Code, "
    "substr(BE_NAICS_Code8, 1, 6) AS BE_NAICS_Code8) FROM prospects WHERE CustomerGroup = 'AF'"
)


# NaN is tested on its text: Parquet statistics leave NaN out, and a test folded from them can miss it.
def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan%')" if c in FIRMOGRAPHIC_DOUBLES else f"({c} IS NOT NULL)"


def _rules_values() -> str:
    rows = []
    for i, r in enumerate(ENCODING_RULES):
        if r.min_share is None:
            rows.append(f"('{r.column}', '{r.prefix}', {i + 1}, NULL, NULL, NULL)")
        else:
            num, den = share_fraction(r.min_share)
            rows.append(f"('{r.column}', '{r.prefix}', {i + 1}, {num}, {den}, '{r.label}')")
    return "rules(col, prefix, ord, num, den, label) AS (VALUES " + ", ".join(rows) + ")"


def _layout_ctes(base: str) -> str:
    """CTEs over base rows ``b``: tot, prof, kept, rules, vc, rc (collapse), oh (one-hot), layout."""
    prof = " UNION ALL ".join(
        f"SELECT '{c}' AS col, count(*) FILTER (WHERE {_present_sql(c)}) AS nn FROM b" for c in FIRMOGRAPHIC_COLUMNS
    )
    numeric = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, 'numeric' AS kind, '{c}' AS source_column, CAST(NULL AS VARCHAR) AS category, "
        f"0 AS grp, {i} AS ord FROM kept WHERE col = '{c}'"
        for i, c in enumerate(NUMERIC_FEATURES)
    )
    age = (
        f"SELECT '{AGE_FEATURE}', 'age', '{AGE_SOURCE}', CAST(NULL AS VARCHAR), 1, 0 FROM kept WHERE col = '{AGE_SOURCE}'"
    )
    return f"""
b AS ({base}),
tot AS (SELECT count(*) AS rows FROM b),
prof AS ({prof}),
kept AS (SELECT col FROM prof, tot WHERE 2 * nn >= rows),
{_rules_values()},
vc AS (
  SELECT "column" AS col, value, count(*) AS n
  FROM (UNPIVOT (SELECT {_ENC} FROM b) ON {_ENC} INTO NAME "column" VALUE value) GROUP BY ALL
),
rc AS (
  SELECT vc.col, vc.value, vc.n, r.prefix, r.ord,
         CASE WHEN r.num IS NOT NULL AND vc.n * r.den < r.num * tot.rows THEN r.label ELSE vc.value END AS collapsed,
         r.num IS NOT NULL AND vc.n * r.den < r.num * tot.rows AS rare, r.label, r.num
  FROM vc JOIN rules r USING (col) JOIN kept USING (col) CROSS JOIN tot
),
cats AS (
  SELECT col, collapsed AS category, min(prefix) AS prefix, min(ord) AS rule_ord,
         row_number() OVER (PARTITION BY col ORDER BY collapsed) AS rn
  FROM rc GROUP BY col, collapsed
),
oh AS (SELECT col, category, prefix || category AS name, CAST(rn - 1 AS INTEGER) AS ordinal, rule_ord FROM cats WHERE rn > 1),
feats AS (
  {numeric}
  UNION ALL {age}
  UNION ALL SELECT name, 'dummy', col, category, 2, rule_ord * 100000 + ordinal FROM oh
),
layout AS (
  SELECT CAST(row_number() OVER (ORDER BY grp, ord) AS INTEGER) AS position, feature, kind, source_column, category
  FROM feats
)"""


SEED_LAYOUT_CTES = _layout_ctes(ENRICH_SEED_CUSTOMERS_SQL)

SEED_VALUE_COUNTS_SQL = f"""
WITH b AS ({ENRICH_SEED_CUSTOMERS_SQL})
SELECT "column", value, count(*) AS n, count(*) / (SELECT count(*) FROM b) AS share
FROM (UNPIVOT (SELECT {_ENC} FROM b) ON {_ENC} INTO NAME "column" VALUE value) GROUP BY ALL
"""

PROSPECT_VALUE_COUNTS_SQL = SEED_VALUE_COUNTS_SQL.replace(ENRICH_SEED_CUSTOMERS_SQL, _CANDIDATES_SQL)

SEED_NULL_PROFILE_SQL = f"""
WITH b AS ({ENRICH_SEED_CUSTOMERS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {_present_sql(c)}) AS non_null, "
    f"2 * count(*) FILTER (WHERE {_present_sql(c)}) >= count(*) AS kept FROM b"
    for c in FIRMOGRAPHIC_COLUMNS
)

RARE_VALUE_COLLAPSE_SQL = f"WITH {SEED_LAYOUT_CTES} SELECT col AS \"column\", value, n, collapsed FROM rc"

ONE_HOT_LAYOUT_SQL = f"WITH {SEED_LAYOUT_CTES} SELECT col AS \"column\", category, name, ordinal FROM oh"

FEATURE_SPEC_FIT_SQL = f"WITH {SEED_LAYOUT_CTES} SELECT * FROM layout"


def _numeric_value_sql(alias: str) -> str:
    cases = " ".join(f"WHEN '{c}' THEN {alias}.{c}" for c in NUMERIC_FEATURES)
    return f"CASE l.source_column {cases} END"


def _matrix_sql(complete_extra: list[str], candidate_side: bool) -> str:
    required = " AND ".join(
        [_present_sql(c) if c in FIRMOGRAPHIC_COLUMNS else f"({c} IS NOT NULL AND NOT lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"
         if c not in ("BE_Company_Name", "CustomerKey_y") else f"({c} IS NOT NULL)" for c in complete_extra]
        + [f"('{c}' NOT IN (SELECT col FROM kept) OR {_present_sql(c)})" for c in NUMERIC_FEATURES + [AGE_SOURCE]]
    )
    source = f"({_CANDIDATES_SQL})" if candidate_side else "b"
    if candidate_side:
        # Values frequent among seeds stay; others take the rule's label when it has one.
        collapse = """
        CASE WHEN EXISTS (SELECT 1 FROM rc WHERE rc.col = u."column" AND rc.value = u.value AND NOT rc.rare)
             THEN u.value
             WHEN (SELECT num FROM rules WHERE rules.col = u."column") IS NOT NULL
             THEN (SELECT label FROM rules WHERE rules.col = u."column")
             ELSE u.value END"""
    else:
        collapse = '(SELECT collapsed FROM rc WHERE rc.col = u."column" AND rc.value = u.value)'
    return f"""
WITH {SEED_LAYOUT_CTES},
c AS (SELECT row_number() OVER () AS _rid, * FROM {source} WHERE {required}),
u AS (UNPIVOT (SELECT _rid, {_ENC} FROM c) ON {_ENC} INTO NAME "column" VALUE value),
cc AS (SELECT u._rid, u."column" AS col, {collapse} AS collapsed FROM u)
SELECT c.CustomerEnterpriseKey, l.feature,
       CASE l.kind
         WHEN 'numeric' THEN {_numeric_value_sql('c')}
         WHEN 'age' THEN CAST(2019 - c.{AGE_SOURCE} AS DOUBLE)
         ELSE CASE WHEN cc.collapsed IS NOT NULL THEN 1.0 ELSE 0.0 END
       END AS value
FROM c CROSS JOIN layout l
LEFT JOIN cc ON cc._rid = c._rid AND cc.col = l.source_column AND cc.collapsed = l.category
"""


TRAINING_FEATURE_MATRIX_SQL = _matrix_sql(["BE_Company_Name"], candidate_side=False)

CANDIDATE_FEATURE_MATRIX_SQL = _matrix_sql(["BE_Company_Name", "CustomerKey_y"] + REVENUE_COLUMNS, candidate_side=True)

SEED_VS_PROSPECT_PROFILE_SQL = f"""
WITH s AS ({SEED_VALUE_COUNTS_SQL}), p AS ({PROSPECT_VALUE_COUNTS_SQL})
SELECT coalesce(s."column", p."column") AS "column", coalesce(s.value, p.value) AS value,
       coalesce(s.share, 0.0) AS seed_share, coalesce(p.share, 0.0) AS prospect_share,
       CASE WHEN coalesce(p.share, 0.0) > 0 THEN coalesce(s.share, 0.0) / p.share END AS lift
FROM s FULL OUTER JOIN p ON s."column" = p."column" AND s.value = p.value
"""

_COMPLETE_REQUIRED = ["BE_Company_Name", "CustomerKey_y"] + REVENUE_COLUMNS


def _missing_sql(c: str) -> str:
    if c in ("BE_Company_Name", "CustomerKey_y"):
        return f"({c} IS NULL)"
    return f"({c} IS NULL OR lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


CANDIDATE_COMPLETENESS_REPORT_SQL = f"""
WITH {SEED_LAYOUT_CTES}, p AS ({_CANDIDATES_SQL}),
req AS (
  SELECT col, ord FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_COMPLETE_REQUIRED))}) t(col, ord)
  UNION ALL
  SELECT col, 100 + ord FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC_FEATURES + [AGE_SOURCE]))})
    t(col, ord) WHERE col IN (SELECT col FROM kept)
),
m AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, count(*) FILTER (WHERE {_missing_sql(c)}) AS n FROM p"
                      for c in _COMPLETE_REQUIRED + NUMERIC_FEATURES + [AGE_SOURCE])}
),
flags AS (
  SELECT {", ".join(f"{_missing_sql(c)} AS m_{i}" for i, c in enumerate(_COMPLETE_REQUIRED + NUMERIC_FEATURES + [AGE_SOURCE]))}
  FROM p
)
SELECT m.col AS "column", m.n AS n_missing FROM m JOIN req USING (col)
UNION ALL
SELECT 'complete', count(*) FILTER (WHERE NOT ({" OR ".join(
    f"m_{i}" for i in range(len(_COMPLETE_REQUIRED)))}
    {"".join(f" OR (m_{len(_COMPLETE_REQUIRED) + j} AND '{c}' IN (SELECT col FROM kept))"
             for j, c in enumerate(NUMERIC_FEATURES + [AGE_SOURCE]))})) FROM flags
UNION ALL
SELECT 'all_rows', count(*) FROM p
"""

PROSPECT_REVENUE_HISTOGRAM_SQL = f"""
WITH vals AS (SELECT Total_Rev AS x FROM ({_CANDIDATES_SQL}) WHERE Total_Rev IS NOT NULL AND NOT lower(CAST(Total_Rev AS VARCHAR)) LIKE '%nan%'),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals
),
e AS (SELECT i, CASE WHEN i = 10 THEN hi ELSE i * ((hi - lo) / 10) + lo END AS edge FROM s, range(0, 11) t(i)),
b AS (SELECT l.i + 1 AS bin, l.edge AS lower, u.edge AS upper FROM e l JOIN e u ON u.i = l.i + 1),
a AS (SELECT vals.x, 1 + (SELECT count(*) FROM b WHERE b.bin > 1 AND vals.x >= b.lower) AS bin FROM vals)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper, count(a.x) AS n
FROM b LEFT JOIN a ON a.bin = b.bin GROUP BY b.bin, b.lower, b.upper
"""

CANDIDATE_LAYOUT_CTES = _layout_ctes(_CANDIDATES_SQL)

FEATURE_LAYOUT_DIFF_SQL = f"""
WITH seed AS (WITH {SEED_LAYOUT_CTES} SELECT feature FROM layout),
cand AS (WITH {CANDIDATE_LAYOUT_CTES} SELECT feature FROM layout)
SELECT coalesce(s.feature, c.feature) AS feature, s.feature IS NOT NULL AS in_seed, c.feature IS NOT NULL AS in_candidate
FROM seed s FULL OUTER JOIN cand c ON s.feature = c.feature
WHERE s.feature IS NULL OR c.feature IS NULL
"""
