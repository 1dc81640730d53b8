"""The back-test of the ranking and the study of rare-value shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kindred.operators.features import ENCODING_RULES
from kindred.plans import studies
from kindred.plans.modelling import SeedModel
from kindred.plans.profiling import load_enriched, prepare_candidates
from kindred.sources.io import read_table
from tests.oracle import duck


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [read_table(spark, sf001, n) for n in ("invoice_lines", "enterprise_links", "firmographics")]


def test_backtest_counts_later_customers_and_learns_nothing_from_them(spark, sf001, tables):
    lines, links, firmographics = tables
    found = studies.ranking_backtest(*tables).toPandas().sort_values("band")
    assert found["band"].tolist() == list(range(1, 11))
    assert found["n"].max() - found["n"].min() <= 1 and found["n"].is_monotonic_decreasing
    assert (found["min_score"].values[:-1] >= found["max_score"].values[1:]).all()
    later = {k for (k,) in duck(sf001).sql(studies.LATER_CUSTOMERS_SQL).fetchall()}
    assert 0 < found["n_won"].sum() <= len(later)  # incomplete ones are not ranked
    before = studies.ranking_backtest(lines.where("InvoiceDateKey < 20180320"), links, firmographics).toPandas().sort_values("band")
    assert before["n_won"].sum() == 0
    assert before[["n", "min_score", "max_score"]].values.tolist() == found[["n", "min_score", "max_score"]].values.tolist()


def test_bands_of_few_rows(spark, tables):
    lines, links, firmographics = tables
    lines = lines.where("InvoiceDateKey < 20180320")
    bought = studies.first_purchases(lines, links)
    others = firmographics.join(bought, "CustomerEnterpriseKey", "left_anti").where("BE_Company_Name is not null").limit(7)
    found = studies.ranking_backtest(lines, links, others.unionByName(firmographics.join(bought, "CustomerEnterpriseKey", "left_semi").select(others.columns))).toPandas()
    assert (found["n"] == 1).all() and sorted(found["band"]) == list(range(1, len(found) + 1)) and 0 < len(found) < 8


def test_threshold_study_equals_separate_fits(spark, sf001):
    enriched, candidates = load_enriched(spark, sf001), prepare_candidates(read_table(spark, sf001, "prospects"))
    found = studies.rare_threshold_study(enriched, candidates, factors=(0.5, 1.0, 3.0), threshold=0.02).toPandas().set_index("factor")
    assert found.loc[1.0, "n_shared"] == found.loc[1.0, "n_top"] == -(-found.loc[1.0, "n_scored"] // 10)
    assert found["n_features"].is_monotonic_decreasing and found["n_features"].nunique() > 1
    best = {}
    for factor in (1.0, 3.0):
        model = SeedModel.fit(enriched, rules=studies.scaled_rules(ENCODING_RULES, factor))
        assert found.loc[factor, "n_features"] == len(model.spec.features)
        assert found.loc[factor, "n_unlike"] == model.training_scores().where("score <= 0.02").count()
        scores = model.score(candidates).groupBy("CustomerEnterpriseKey").agg(F.max("score").alias("s")).toPandas().sort_values(["s", "CustomerEnterpriseKey"], ascending=[False, True])
        assert found.loc[factor, "n_scored"] == len(scores)
        best[factor] = set(scores["CustomerEnterpriseKey"][: -(-len(scores) // 10)])
    assert found.loc[3.0, "n_shared"] == len(best[1.0] & best[3.0])


def test_shares_are_scaled_in_decimal():
    assert {r.min_share for r in studies.scaled_rules(ENCODING_RULES, 3)} == {None, 0.03, 0.3}
