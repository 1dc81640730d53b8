"""Modelling jobs: the customer-likeness forest, candidate scores, balancing and the contact list.

The encoding (:class:`~kindred.operators.features.FeatureSpec`) and the isolation
forest are fitted once on the complete seed enterprises (:class:`SeedModel`) and
reused for every scored table, so training and candidate features line up. The
enriched seeds and the training matrix are checkpointed in the shared work
folder: they feed several actions, and a lost executor then recomputes from the
checkpoint rather than from the raw extracts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.codes import key_digits
from kindred.operators.aggregates import histogram
from kindred.operators.features import EncodingRule, FeatureSpec, to_long
from kindred.operators.iforest import IsolationForestModel, fit_forests, fit_isolation_forest, predict, pseudo_label
from kindred.operators.smote import approx_neighbors, class_counts, exact_neighbors, minority_label, smote
from kindred.operators.windows import row_index
from kindred.plans.contacts import clean_contacts, spreadsheet_safe
from kindred.plans.linking import enrich_seed_customers, representative_customers
from kindred.plans.profiling import KEY, candidate_matrix, prepare_candidates, training_matrix
from kindred.session import cut_lineage
from kindred.sources.io import csv_sink, present, read_table


@dataclass
class ForestParams:
    trees: int = 100
    max_samples: int = 100
    seed: int = 158563


@dataclass
class SeedModel:
    """Everything fitted on seed enterprises: the enriched rows, the layout, the matrix and the forest."""

    enriched: DataFrame
    spec: FeatureSpec
    training: DataFrame
    forest: IsolationForestModel

    @classmethod
    def fit(cls, enriched: DataFrame, params: ForestParams = ForestParams(), density: float = 0.5,
            as_of_year: int = 2019, rules: list[EncodingRule] | None = None) -> "SeedModel":
        enriched = cut_lineage(enriched)
        spec = FeatureSpec.fit(enriched, rules, density=density, as_of_year=as_of_year)
        training = cut_lineage(training_matrix(enriched, spec))
        forest = fit_isolation_forest(training, KEY, trees=params.trees, max_samples=params.max_samples,
                                      seed=params.seed)
        return cls(enriched, spec, training, forest)

    def training_scores(self) -> DataFrame:
        """Training rows with their forest score: CustomerEnterpriseKey, features, score."""
        return self.forest.score(self.training)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Complete candidates scored with the seed layout and forest: CustomerEnterpriseKey, score."""
        return self.forest.score(candidate_matrix(candidates, self.spec)).select(KEY, "score")


def fit_models(seeds: dict[str, tuple[DataFrame, FeatureSpec]], params: ForestParams = ForestParams()) -> dict[str, SeedModel]:
    """A model for each name, from its enriched seeds and layout; all forests grow in one job.

    A name with fewer than two complete training rows has no model.
    """
    rows = [training_matrix(enriched, spec).select(F.lit(name).alias("model"), KEY, "features") for name, (enriched, spec) in seeds.items()]
    training = cut_lineage(reduce(DataFrame.unionByName, rows), "training")
    forests = fit_forests(training, "model", KEY, trees=params.trees, max_samples=params.max_samples, seed=params.seed)
    return {name: SeedModel(*seeds[name], training.where(F.col("model") == name).drop("model"), forest) for name, forest in forests.items()}


def iforest_scores(model: SeedModel) -> DataFrame:
    return model.training_scores().select(KEY, "score")


def iforest_predictions(model: SeedModel) -> DataFrame:
    return model.training_scores().select(KEY, "score", predict().alias("prediction"))


def pseudo_labels(model: SeedModel) -> DataFrame:
    return model.training_scores().select(KEY, "score", pseudo_label().alias("result"))


def top_scored(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest scores, ties by enterprise key; a distributed top-k, then ranks on k rows."""
    top = scores.orderBy(F.desc("score"), F.asc(KEY)).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc(KEY))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "score")


def balanced_rows(model: SeedModel, k: int = 5, seed: int = 12, threshold: float = 0.0) -> DataFrame:
    """Seed feature rows labelled by the forest (1 if scored above ``threshold``) plus synthetic minority rows.

    Columns: row_id, features, result, synthetic. Original rows are numbered by
    enterprise key from 0; synthetic rows follow.
    """
    scored = model.training_scores().select(
        KEY, "features", pseudo_label(threshold=threshold).alias("result"), key_digits(KEY).alias("_ord")
    )
    scored = cut_lineage(scored)
    balanced = smote(scored, KEY, "result", "features", k=k, seed=seed, order_col="_ord")
    originals = row_index(
        balanced.where(~F.col("synthetic")).join(scored.select(KEY, "_ord"), KEY), ["_ord", KEY], "row_id"
    )
    n = scored.count()
    synthetic = balanced.where(F.col("synthetic")).withColumn("row_id", F.col("_sid") + F.lit(n))
    return originals.select("row_id", "features", "result", "synthetic").unionByName(
        synthetic.select("row_id", "features", "result", "synthetic")
    )


def balanced_training_set(model: SeedModel, k: int = 5, seed: int = 12, rows: DataFrame | None = None) -> DataFrame:
    """Long form of :func:`balanced_rows`: row_id, feature, value, result, synthetic."""
    rows = rows if rows is not None else balanced_rows(model, k, seed)
    return to_long(rows, ["row_id", "result", "synthetic"], model.spec.feature_names).select(
        "row_id", "feature", "value", "result", "synthetic"
    )


def balanced_wide(model: SeedModel, rows: DataFrame) -> DataFrame:
    """Wide form of :func:`balanced_rows` for export: index, one column per feature, result."""
    names = model.spec.feature_names
    return rows.select(
        F.col("row_id").alias("index"), *[F.col("features")[i].alias(n) for i, n in enumerate(names)], "result"
    )


def contact_list(scores: DataFrame, links: DataFrame, dim: DataFrame) -> DataFrame:
    """Scored candidates with the cleaned contact fields of one representative customer each.

    Dimension rows are fetched only for the representatives of scored
    enterprises (a semi-join), cleaned as the contact table is, and every column
    but the score is wrapped as ="value". ``scores`` is read by several branches
    of the plan, so pass a materialised table (see :func:`kindred.session.cut_lineage`).
    """
    keyed = scores.withColumn("_ek", key_digits(KEY))
    reps = representative_customers(keyed.select("_ek").where(F.col("_ek").isNotNull()), links)
    needed = dim.join(reps.select("CustomerKey"), "CustomerKey", "left_semi")
    rows = keyed.join(reps, "_ek").join(needed, "CustomerKey", "left")
    clean = clean_contacts(rows, keep=[KEY, "score"])
    return spreadsheet_safe(clean, exclude=["score"])


def seed_candidate_scores(scores: DataFrame, enriched: DataFrame) -> DataFrame:
    """Scores of candidates that are already seed enterprises, with their standing among all candidates.

    ``position`` is the 0-based place in the list ordered by score (highest first,
    ties by key) and ``top_share`` = (position + 1) / scored rows: a forest that
    models existing customers well puts them near the top.
    """
    n = scores.count()
    ordered = row_index(scores.withColumn("_neg", -F.col("score")), ["_neg", KEY], "position").drop("_neg")
    seeds = enriched.select(KEY).distinct()
    return ordered.join(seeds, KEY, "left_semi").select(
        KEY, "score", "position", ((F.col("position") + 1) / F.lit(max(n, 1))).alias("top_share")
    )


def score_band_revenue(model: SeedModel, candidates: DataFrame, bands: int = 10) -> DataFrame:
    """Candidate revenue by score band (equal-count bands, 1 = most customer-like).

    Band edges are approximate quantiles of the score (``bands - 1`` numbers reach
    the driver); each band reports rows, score range, total and mean revenue and
    the share of rows with positive revenue.
    """
    from pyspark.ml.feature import Bucketizer

    scored = cut_lineage(model.forest.score(candidate_matrix(candidates, model.spec, keys=[KEY, "Total_Rev"])),
                         "banded-scores")
    cuts = sorted(set(scored.approxQuantile("score", [i / bands for i in range(1, bands)], 0.001)))
    splits = [-float("inf")] + cuts + [float("inf")]
    banded = Bucketizer(splits=splits, inputCol="score", outputCol="_b").transform(scored)
    return banded.groupBy((F.lit(len(splits) - 1) - F.col("_b")).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("Total_Rev").alias("revenue"),
        F.avg("Total_Rev").alias("mean_revenue"),
        F.avg(F.when(F.col("Total_Rev") > 0, 1.0).otherwise(0.0)).alias("share_with_revenue"),
    )


def main_warehouse(lines: DataFrame) -> DataFrame:
    """Each customer's main warehouse: the one with most invoice lines (ties: smallest key).

    Lines are counted per (customer, warehouse) with map-side partial sums, then
    the first by (-lines, warehouse) is kept per customer, again as an aggregate.
    """
    per_pair = lines.groupBy("CustomerKey", "WarehouseKey").agg(F.count(F.lit(1)).alias("_n"))
    best = per_pair.groupBy("CustomerKey").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("WarehouseKey").alias("_wk"))).alias("_best")
    )
    return best.select("CustomerKey", F.col("_best._wk").alias("WarehouseKey"))


def score_by_warehouse_state(scores: DataFrame, links: DataFrame, lines: DataFrame,
                             warehouses: DataFrame) -> DataFrame:
    """Candidate scores by the state of the warehouse that serves each candidate's linked customer.

    Per warehouse state: candidate rows, mean, minimum and maximum score, and the
    share scoring above 0. Candidates without a linked customer, or whose customer has
    no sales, are reported under a null state. Lines are counted per customer and
    warehouse before anything is joined, so a customer with very many lines is a few rows.
    """
    keyed = scores.withColumn("_ek", key_digits(KEY))
    reps = representative_customers(keyed.select("_ek").where(F.col("_ek").isNotNull()), links)
    served = main_warehouse(lines).join(warehouses.select("WarehouseKey", "WarehouseState"), "WarehouseKey")
    rows = keyed.join(reps, "_ek", "left").join(served.select("CustomerKey", "WarehouseState"), "CustomerKey", "left")
    return rows.groupBy("WarehouseState").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg(F.when(F.col("score") > 0, 1.0).otherwise(0.0)).alias("share_above_zero"),
    )


# Neighbours and oversampling of the candidate list ------------------------------------------

SMOTE_FEATURES = {
    "BE_Location_Employee_Count": "employee_count",
    "BE_Location_Sales_Volume_Actual": "sales_volume",
    "BE_Square_Footage": "square_footage",
}


def labelled_prospects(prospects: DataFrame) -> DataFrame:
    """Prospects with a unique enterprise key and all three size features, labelled by positive revenue."""
    once = prospects.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select(KEY)
    rows = prospects.join(once, KEY, "left_semi")
    complete = F.lit(True)
    for c in SMOTE_FEATURES:
        complete = complete & present(rows, c)
    label = F.when(present(rows, "Total_Rev") & (F.col("Total_Rev") > 0), 1).otherwise(0)
    return rows.where(complete).select(
        KEY, F.array(*[F.col(c) for c in SMOTE_FEATURES]).alias("features"), label.alias("label")
    )


def _minority(rows: DataFrame, k: int) -> DataFrame:
    """Rows of the rarer label, written once: the search reads them several times."""
    rows = cut_lineage(rows, "labelled-prospects")
    counts = class_counts(rows, "label")
    minority = minority_label(counts)
    if counts.get(minority, 0) <= k:
        raise ValueError(f"the minority label has {counts.get(minority, 0)} rows; at least {k + 1} are needed")
    return rows.where(F.col("label") == minority)


def minority_neighbors(prospects: DataFrame, k: int = 5) -> DataFrame:
    """Exact k nearest minority neighbours of every minority prospect."""
    return exact_neighbors(_minority(labelled_prospects(prospects), k), KEY, "features", k)


def minority_neighbors_approx(prospects: DataFrame, k: int = 5) -> DataFrame:
    """Approximate k nearest minority neighbours (exact distances) for large minority classes."""
    return approx_neighbors(_minority(labelled_prospects(prospects), k), KEY, "features", k)


def smote_balance(prospects: DataFrame, k: int = 5, seed: int = 12) -> DataFrame:
    """Prospect rows plus synthetic minority rows until both revenue labels are equally frequent."""
    rows = cut_lineage(labelled_prospects(prospects).withColumn("_ord", key_digits(KEY)))
    out = smote(rows, KEY, "label", "features", k=k, seed=seed, order_col="_ord")
    return out.select(
        KEY, *[F.col("features")[i].alias(n) for i, n in enumerate(SMOTE_FEATURES.values())], "label", "synthetic"
    )


# Jobs over a folder of Parquet tables -------------------------------------------------------


def load_seed_model(spark: SparkSession, root: str, params: ForestParams = ForestParams()) -> SeedModel:
    enriched = enrich_seed_customers(*[
        read_table(spark, root, n) for n in ("seed_customers", "dim_customers", "enterprise_links", "firmographics")
    ])
    return SeedModel.fit(enriched, params)


def _candidate_scores(spark: SparkSession, root: str, model: SeedModel, reused: bool = True) -> DataFrame:
    """Candidate scores; written once when several actions or plan branches read them,
    so the forest scores each candidate only once."""
    scores = model.score(prepare_candidates(read_table(spark, root, "prospects")))
    return cut_lineage(scores, "candidate-scores") if reused else scores


def iforest_fit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_seed_model(spark, root).forest.node_table(spark)


def iforest_score_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return iforest_scores(load_seed_model(spark, root))


def iforest_predict_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return iforest_predictions(load_seed_model(spark, root))


def pseudo_label_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return pseudo_labels(load_seed_model(spark, root))


def training_score_histogram_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return histogram(cut_lineage(iforest_scores(load_seed_model(spark, root)), "training-scores"), "score")


def score_candidates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return _candidate_scores(spark, root, load_seed_model(spark, root), reused=False)


def candidate_score_histogram_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_candidate_scores(spark, root, load_seed_model(spark, root)), "score")


def top_scored_prospects_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top_scored(_candidate_scores(spark, root, load_seed_model(spark, root)))


def balanced_training_set_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return balanced_training_set(load_seed_model(spark, root))


def contact_list_from_tables(spark: SparkSession, root: str) -> DataFrame:
    model = load_seed_model(spark, root)
    return contact_list(
        _candidate_scores(spark, root, model), read_table(spark, root, "enterprise_links"),
        read_table(spark, root, "dim_customers"),
    )


def minority_neighbors_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return minority_neighbors(read_table(spark, root, "prospects"))


def minority_neighbors_approx_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return minority_neighbors_approx(read_table(spark, root, "prospects"))


def smote_balance_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return smote_balance(read_table(spark, root, "prospects"))


# Reference SQL (DuckDB dialect) --------------------------------------------------------------


def _nan_sql(c: str) -> str:
    # NaN is tested on its text: Parquet statistics leave NaN out, and a test folded from them can miss it.
    return f"lower(CAST({c} AS VARCHAR)) LIKE '%nan%'"


_LABELLED_PROSPECTS_SQL = f"""
once AS (SELECT CustomerEnterpriseKey FROM prospects GROUP BY CustomerEnterpriseKey HAVING count(*) = 1),
r AS (
  SELECT CustomerEnterpriseKey AS k, BE_Location_Employee_Count AS a, BE_Location_Sales_Volume_Actual AS b,
         BE_Square_Footage AS c,
         CASE WHEN Total_Rev IS NOT NULL AND NOT {_nan_sql('Total_Rev')} AND Total_Rev > 0 THEN 1 ELSE 0 END AS label
  FROM prospects
  WHERE CustomerEnterpriseKey IN (SELECT CustomerEnterpriseKey FROM once)
    AND {" AND ".join(f"{c} IS NOT NULL AND NOT {_nan_sql(c)}" for c in SMOTE_FEATURES)}
),
cnt AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM r),
mr AS (SELECT r.* FROM r, cnt WHERE r.label = CASE WHEN n1 < n0 THEN 1 ELSE 0 END)"""

MINORITY_NEIGHBORS_SQL = f"""
WITH {_LABELLED_PROSPECTS_SQL},
pairs AS (
  SELECT x.k, y.k AS nk, sqrt(pow(x.a - y.a, 2) + pow(x.b - y.b, 2) + pow(x.c - y.c, 2)) AS d
  FROM mr x JOIN mr y ON x.k <> y.k
),
ranked AS (SELECT k, nk, d, row_number() OVER (PARTITION BY k ORDER BY d, nk) AS rn FROM pairs)
SELECT k AS CustomerEnterpriseKey, CAST(rn AS INTEGER) AS rank, nk AS neighbor_key, d AS distance
FROM ranked WHERE rn <= 5
"""


def seed_candidate_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    model = load_seed_model(spark, root)
    return seed_candidate_scores(_candidate_scores(spark, root, model), model.enriched)


def score_band_revenue_from_tables(spark: SparkSession, root: str) -> DataFrame:
    model = load_seed_model(spark, root)
    return score_band_revenue(model, prepare_candidates(read_table(spark, root, "prospects")))


def score_by_warehouse_state_from_tables(spark: SparkSession, root: str) -> DataFrame:
    model = load_seed_model(spark, root)
    return score_by_warehouse_state(
        _candidate_scores(spark, root, model), read_table(spark, root, "enterprise_links"),
        read_table(spark, root, "invoice_lines"), read_table(spark, root, "warehouses"),
    )


# Jobs that write their results ----------------------------------------------------------------


def score_candidates_job(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Score the candidates under ``root`` and write enterprise key and score as a headed CSV folder."""
    scores = _candidate_scores(spark, root, load_seed_model(spark, root))
    csv_sink(scores, output_dir)
    return scores


def balanced_training_job(spark: SparkSession, root: str, output_dir: str, k: int = 5, seed: int = 12) -> DataFrame:
    """Write the balanced training table (index, one column per feature, result) as a headed CSV folder.

    Keys and scores are left out, as the external modelling tool expects.
    """
    model = load_seed_model(spark, root)
    rows = cut_lineage(balanced_rows(model, k, seed), "balanced-rows")
    csv_sink(balanced_wide(model, rows), output_dir, index_col="index")
    return balanced_training_set(model, rows=rows)


def contact_list_job(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Write the spreadsheet-safe contact list with a 0-based index, most customer-like first."""
    contacts = cut_lineage(contact_list_from_tables(spark, root), "contact-list")
    ordered = contacts.withColumn("_order", -F.col("score"))
    indexed = row_index(ordered, ["_order"] + list(contacts.columns), "index").drop("_order")
    csv_sink(indexed, output_dir, index_col="index", quote_all=True)
    return contacts
