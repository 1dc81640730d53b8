"""Checks of the candidate ranking: would it have found later customers, and how much do the rare-value shares matter."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import code_prefix, prefixed_key
from kindred.operators.features import ENCODING_RULES, AttributeProfile, EncodingRule, FeatureSpec
from kindred.operators.windows import row_index, row_index_within
from kindred.plans.linking import firmographics_first_per_enterprise
from kindred.plans.modelling import ForestParams, SeedModel, fit_models
from kindred.plans.profiling import KEY, load_enriched, prepare_candidates
from kindred.session import cut_lineage
from kindred.sources.io import read_table
from kindred.sources.schemas import FIRMOGRAPHIC_COLUMNS

# Back-test of the ranking -----------------------------------------------------------------------


def first_purchases(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Date key of the first invoice line of each enterprise, over all its customers: CustomerEnterpriseKey, first_purchase."""
    by_customer = lines.groupBy("CustomerKey").agg(F.min("InvoiceDateKey").alias("first_purchase"))
    linked = links.select(F.col("CustomerKey_DimCustomer").alias("CustomerKey"), prefixed_key("CustomerEnterpriseKey").alias(KEY))
    return linked.join(by_customer, "CustomerKey").groupBy(KEY).agg(F.min("first_purchase").alias("first_purchase"))


def ranking_backtest(lines: DataFrame, links: DataFrame, firmographics: DataFrame, cutoff: int = 20180320, bands: int = 10,
                     params: ForestParams = ForestParams()) -> DataFrame:
    """Rank businesses by a model of those that bought before ``cutoff``, and count who has bought since.

    Encoding and forest are fitted on enterprises whose first purchase lies before the cut-off date; no
    later purchase has a part in them. All others are scored and cut into ``bands`` of equal size, larger ones
    first. A ranking that works puts later customers in the first bands. Columns: band, n, n_won, min_score, max_score.
    """
    rows = firmographics_first_per_enterprise(firmographics).withColumns({
        "BE_Primary_SIC_Code": code_prefix("BE_Primary_SIC_Code", 4), "BE_NAICS_Code8": code_prefix("BE_NAICS_Code8", 6)})
    rows = cut_lineage(rows.join(first_purchases(lines, links), KEY, "left"), "backtest-rows")
    earlier = F.coalesce(F.col("first_purchase") < cutoff, F.lit(False))
    model = SeedModel.fit(rows.where(earlier).drop("first_purchase"), params)
    ranked = model.forest.score(model.spec.transform(rows.where(~earlier), [KEY, "first_purchase"], ["BE_Company_Name"]))
    ranked = cut_lineage(ranked.select(KEY, "score", F.col("first_purchase").isNotNull().alias("won"), (-F.col("score")).alias("_below")), "backtest-scores")
    size, larger = divmod(ranked.count(), bands)
    place, edge = F.col("_place"), larger * (size + 1)
    band = F.when(place < edge, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - edge) / max(size, 1)))
    return row_index(ranked, ["_below", KEY], "_place").groupBy((band + 1).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("n_won"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def ranking_backtest_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The back-test over the tables under ``root``."""
    return ranking_backtest(*[read_table(spark, root, n) for n in ("invoice_lines", "enterprise_links", "firmographics")])


LATER_CUSTOMERS_SQL = """
WITH f AS (
  SELECT 'A' || CAST(l.CustomerEnterpriseKey AS VARCHAR) AS k, min(i.InvoiceDateKey) AS first_purchase
  FROM enterprise_links l JOIN invoice_lines i ON i.CustomerKey = l.CustomerKey_DimCustomer GROUP BY 1
)
SELECT DISTINCT f.k AS CustomerEnterpriseKey FROM f JOIN firmographics g ON g.CustomerEnterpriseKey = f.k WHERE first_purchase >= 20180320
"""


# Study of the rare-value shares -------------------------------------------------------------------


def scaled_rules(rules: list[EncodingRule], factor: float) -> list[EncodingRule]:
    """The rules with every rare-value share multiplied by ``factor`` (in decimal, so that 3 times 0.1 is 0.3)."""
    scaled = lambda share: float(Decimal(str(share)) * Decimal(str(factor)))
    return [r if r.min_share is None else replace(r, min_share=scaled(r.min_share)) for r in rules]


def rare_threshold_study(enriched: DataFrame, candidates: DataFrame, factors: tuple[float, ...] = (0.5, 1.0, 2.0, 5.0),
                         threshold: float = 0.0, rules: list[EncodingRule] = ENCODING_RULES, params: ForestParams = ForestParams()) -> DataFrame:
    """What the model and its best candidates would be with other rare-value shares.

    The seeds are enriched and counted once; every layout comes from these counts, and all forests grow in one job.
    For each factor: n_features; n_unlike, the training rows scored at or below ``threshold``; n_scored, the
    enterprises scored (the best row of each); n_top, a tenth of them; and n_shared, how many of these
    best ones are also among those of factor 1.
    """
    spark = enriched.sparkSession
    enriched = cut_lineage(enriched, "study-seeds")
    profile = AttributeProfile.measure(enriched, scaled_rules(rules, min(factors + (1.0,))), FIRMOGRAPHIC_COLUMNS)
    specs = {repr(float(f)): FeatureSpec.from_profile(profile, scaled_rules(rules, f)) for f in dict.fromkeys(factors + (1.0,))}
    models = fit_models({f: (enriched, spec) for f, spec in specs.items()}, params)
    if not models:
        raise ValueError("the seeds have fewer than two complete rows")
    tagged = lambda f, rows: rows.select(F.lit(f).alias("f"), KEY, "score")
    unlike = reduce(DataFrame.unionByName, [tagged(f, m.training_scores()) for f, m in models.items()])
    unlike = unlike.groupBy("f").agg(F.count_if(F.col("score") <= threshold).alias("n_unlike"))
    scores = reduce(DataFrame.unionByName, [tagged(f, m.score(candidates)) for f, m in models.items()])
    best = scores.groupBy("f", KEY).agg((-F.max("score")).alias("_below"))
    ranked = row_index_within(best, ["f"], ["_below", KEY], "place", start=1)
    sizes = ranked.groupBy("f").agg(F.count(F.lit(1)).alias("n_scored")).withColumn("n_top", F.ceil(F.col("n_scored") / 10))
    top = ranked.join(sizes, "f").where(F.col("place") <= F.col("n_top")).select("f", KEY)
    shared = top.join(top.where(F.col("f") == "1.0").select(KEY), KEY, "left_semi").groupBy("f").agg(F.count(F.lit(1)).alias("n_shared"))
    asked = spark.createDataFrame([(repr(float(f)), float(f), len(specs[repr(float(f))].features)) for f in factors], "f string, factor double, n_features long")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return asked.join(unlike, "f", "left").join(sizes, "f", "left").join(shared, "f", "left").select(
        "factor", "n_features", *map(zero, ("n_unlike", "n_scored", "n_top", "n_shared")))


def rare_threshold_study_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The study over the seeds and candidates under ``root``."""
    return rare_threshold_study(load_enriched(spark, root), prepare_candidates(read_table(spark, root, "prospects")))
