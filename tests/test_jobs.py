"""End-to-end jobs whose values depend on random draws: counts, rules and invariants that are fixed."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest

from kindred.plans import modelling, profiling, prospecting, sales
from kindred.sources.io import read_table
from tests.oracle import canonical, duck


@pytest.fixture(scope="module")
def model(spark, sf001):
    return modelling.load_seed_model(spark, sf001)


def test_training_scores_and_rules(model):
    s = modelling.pseudo_labels(model).join(modelling.iforest_predictions(model), ["CustomerEnterpriseKey", "score"])
    pdf = s.toPandas()
    assert len(pdf) == model.training.count()
    assert pdf["score"].between(-0.5, 0.5, inclusive="neither").all()
    assert ((pdf["score"] > 0) == (pdf["result"] == 1)).all()
    assert ((pdf["score"] < 0) == (pdf["prediction"] == -1)).all()


def test_candidate_scores_cover_complete_candidates(spark, sf001, model):
    scores = modelling.score_candidates_from_tables(spark, sf001)
    matrix = profiling.candidate_feature_matrix_from_tables(spark, sf001)
    n_features = len(model.spec.features)
    assert scores.count() * n_features == matrix.count()
    assert scores.count() > 0


def test_scores_are_repeatable(spark, sf001):
    a = canonical(modelling.score_candidates_from_tables(spark, sf001).toPandas())
    b = canonical(modelling.score_candidates_from_tables(spark, sf001).toPandas())
    assert a == b


def test_histograms_sum_to_rows(spark, sf001):
    h = modelling.training_score_histogram_from_tables(spark, sf001).toPandas()
    assert list(h["bin"]) == list(range(1, 11))
    assert h["n"].sum() == modelling.iforest_score_from_tables(spark, sf001).count()
    c = modelling.candidate_score_histogram_from_tables(spark, sf001).toPandas()
    assert c["n"].sum() == modelling.score_candidates_from_tables(spark, sf001).count()


def test_top_scored(spark, sf001):
    top = modelling.top_scored_prospects_from_tables(spark, sf001).toPandas()
    scores = modelling.score_candidates_from_tables(spark, sf001).toPandas()
    assert len(top) == min(100, len(scores))
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    best = scores.sort_values(["score", "CustomerEnterpriseKey"], ascending=[False, True]).head(len(top))
    assert list(best["CustomerEnterpriseKey"]) == list(top["CustomerEnterpriseKey"])


def test_contact_list_rows_and_wrapping(spark, sf001):
    cl = modelling.contact_list_from_tables(spark, sf001).toPandas()
    scores = modelling.score_candidates_from_tables(spark, sf001).toPandas()
    assert 0 < len(cl) <= len(scores)
    for c in cl.columns:
        if c != "score":
            assert cl[c].str.startswith('="').all() and cl[c].str.endswith('"').all()
    # Each listed enterprise maps to its smallest linked customer key.
    con = duck(sf001)
    reps = dict(con.execute("SELECT 'A' || CustomerEnterpriseKey, min(CustomerKey_DimCustomer) FROM enterprise_links "
                            "GROUP BY 1").fetchall())
    for ek, ck in zip(cl["CustomerEnterpriseKey"], cl["CustomerKey"]):
        assert ck == f'="{reps[ek[2:-1]]}"'


def test_prospecting_run_writes_all_results(spark, sf001, scratch_dir):
    tables = [read_table(spark, sf001, n)
              for n in ("seed_customers", "dim_customers", "enterprise_links", "firmographics", "prospects")]
    res = prospecting.run_prospecting(*tables, output_dir=scratch_dir)
    assert glob.glob(os.path.join(scratch_dir, "candidate_scores", "part-*"))
    assert glob.glob(os.path.join(scratch_dir, "contact_list", "part-*"))
    # So few rows are unlike customers at this scale that the table cannot be balanced: the run leaves a note instead.
    assert glob.glob(os.path.join(scratch_dir, "balanced_training_set_error", "part-*"))
    assert not os.path.exists(os.path.join(scratch_dir, "balanced_training_set"))
    # The run's results equal the stand-alone jobs: the forest's draws are hashes, so refits agree.
    assert canonical(res.contact_list.toPandas()) == canonical(modelling.contact_list_from_tables(spark, sf001).toPandas())
    assert canonical(res.scores.toPandas()) == canonical(modelling.score_candidates_from_tables(spark, sf001).toPandas())


def test_balanced_training_set_at_larger_scale(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    long = modelling.balanced_training_set_from_tables(spark, root)
    per_row = long.groupBy("row_id", "result", "synthetic").count().toPandas()
    assert per_row["count"].nunique() == 1
    counts = per_row.groupby("result").size()
    assert counts.get(0) == counts.get(1)
    n_train = modelling.iforest_score_from_tables(spark, root).count()
    assert (~per_row["synthetic"]).sum() == n_train
    assert sorted(per_row.loc[~per_row["synthetic"], "row_id"]) == list(range(n_train))


def test_smote_balance_on_prospects(spark, sf001):
    out = modelling.smote_balance_from_tables(spark, sf001).toPandas()
    assert (out["label"] == 0).sum() == (out["label"] == 1).sum()
    assert out.loc[out["synthetic"], "CustomerEnterpriseKey"].isna().all()


def test_approx_neighbors_recall_on_prospects(spark, sf001):
    exact = {(r[0], r[2]) for r in modelling.minority_neighbors_from_tables(spark, sf001).collect()}
    approx = modelling.minority_neighbors_approx_from_tables(spark, sf001).collect()
    got = {(r[0], r[2]) for r in approx}
    assert len(got & exact) >= 0.9 * len(exact)
    exact_d = {(r[0], r[2]): r[3] for r in modelling.minority_neighbors_from_tables(spark, sf001).collect()}
    for r in approx:
        if (r[0], r[2]) in exact_d:
            assert abs(r[3] - exact_d[(r[0], r[2])]) < 1e-6


def test_approximate_counts_within_five_percent(spark, sf001):
    con = duck(sf001)
    est = {r[0]: r[1] for r in profiling.approx_attribute_cardinality_from_tables(spark, sf001).collect()}
    for col, n in est.items():
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM firmographics").fetchone()[0]
        assert abs(n - exact) <= 0.05 * exact
    est = {r[0]: r[1] for r in sales.approx_distinct_customers_by_warehouse_from_tables(spark, sf001).collect()}
    exact = dict(con.execute("SELECT WarehouseKey, count(DISTINCT CustomerKey) FROM invoice_lines "
                             "WHERE InvoiceDateKey >= 20180320 GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for k, n in est.items():
        assert abs(n - exact[k]) <= 0.05 * exact[k]


def test_approx_quantiles_rank_error(spark, sf001):
    q = profiling.approx_revenue_quantiles_from_tables(spark, sf001).collect()
    vals = np.sort(duck(sf001).execute(
        "SELECT Total_Rev FROM prospects WHERE CustomerGroup = 'AF' AND Total_Rev IS NOT NULL").df()["Total_Rev"]
        .dropna().to_numpy())
    n = len(vals)
    for level, v in q:
        ranks = np.flatnonzero(vals == v) + 1
        assert any(abs(r - level * n) <= 0.01 * n for r in ranks)


def test_seed_candidate_scores(spark, sf001):
    got = modelling.seed_candidate_scores_from_tables(spark, sf001).toPandas()
    scores = modelling.score_candidates_from_tables(spark, sf001).toPandas()
    assert got["top_share"].between(0, 1, inclusive="right").all()
    ordered = scores.sort_values(["score", "CustomerEnterpriseKey"], ascending=[False, True]).reset_index(drop=True)
    for ek, pos in zip(got["CustomerEnterpriseKey"], got["position"]):
        assert ordered.loc[pos, "CustomerEnterpriseKey"] == ek


def test_score_band_revenue(spark, sf001):
    bands = modelling.score_band_revenue_from_tables(spark, sf001).toPandas().sort_values("band")
    assert bands["n"].sum() == modelling.score_candidates_from_tables(spark, sf001).count()
    assert (bands["min_score"].diff().dropna() < 0).all()


def test_main_warehouse_picks_the_busiest(spark):
    lines = spark.createDataFrame(
        [(1, 10), (1, 10), (1, 20), (2, 30), (2, 40), (3, 50)] + [(9, 60)] * 50,
        "CustomerKey long, WarehouseKey long",
    )
    got = {r[0]: r[1] for r in modelling.main_warehouse(lines).collect()}
    assert got == {1: 10, 2: 30, 3: 50, 9: 60}


def test_score_by_warehouse_state(spark, sf001):
    out = modelling.score_by_warehouse_state_from_tables(spark, sf001).toPandas()
    scores = modelling.score_candidates_from_tables(spark, sf001)
    assert out["n"].sum() == scores.count()  # candidates without a linked customer or sales included
    assert out["share_above_zero"].between(0, 1).all()


def test_write_jobs(spark, sf001, scratch_dir):
    from kindred.sources.io import csv_scan

    scores = modelling.score_candidates_job(spark, sf001, os.path.join(scratch_dir, "scores"))
    back = csv_scan(spark, os.path.join(scratch_dir, "scores"))
    assert back.columns == ["CustomerEnterpriseKey", "score"] and back.count() == scores.count()
    contacts = modelling.contact_list_job(spark, sf001, os.path.join(scratch_dir, "contacts"))
    listed = csv_scan(spark, os.path.join(scratch_dir, "contacts"))
    assert listed.columns[0] == "index" and listed.count() == contacts.count()
    indexes = sorted(int(r[0]) for r in listed.select("index").collect())
    assert indexes == list(range(contacts.count()))
    # Leading zeros survive the wrapper: ids read back as ="000123".
    assert listed.where(listed["SourceSystemID"].startswith('="0')).count() > 0
