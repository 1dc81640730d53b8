"""Scores by customer segment, forests that grow together, and numbering within groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators.iforest import fit_forests, fit_isolation_forest
from kindred.operators.windows import row_index_within
from kindred.plans.linking import enrich_seed_customers
from kindred.plans.modelling import SeedModel
from kindred.plans.profiling import KEY, prepare_candidates
from kindred.plans.segments import SEGMENTS, segment_prospecting, segment_seeds, with_score_rank
from kindred.sources.io import read_table


def test_forests_grown_together_equal_separate_ones(spark):
    rng = np.random.default_rng(3)
    rows = [(g, f"{g}{i}", rng.normal(size=width).tolist()) for g, n, width in (("a", 300, 3), ("b", 40, 5), ("c", 1, 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k string, features array<double>")
    together = fit_forests(df, "g", "k", trees=10, max_samples=64, seed=2)
    assert set(together) == {"a", "b"}
    for g, forest in together.items():
        alone = fit_isolation_forest(df.where(F.col("g") == g), "k", trees=10, max_samples=64, seed=2)
        assert sorted(forest.nodes, key=str) == sorted(alone.nodes, key=str) and forest.sample_size == alone.sample_size


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 50])
def test_numbering_within_groups(spark, rows_per_bucket):
    # One group has most of the rows; another has no name.
    rows = [("big" if i % 10 else (None if i % 20 else "small"), i * 37 % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    found = row_index_within(df, ["g"], ["v"], "n", start=1, rows_per_bucket=rows_per_bucket).collect()
    for g in ("big", "small", None):
        own = sorted(v for name, v in rows if name == g)
        assert sorted((r["n"], r["v"]) for r in found if r["g"] == g) == list(enumerate(own, 1))


def test_equal_scores_share_a_rank(spark):
    rows = [("a", "x", 0.5), ("a", "y", 0.5), ("a", "z", 0.1), ("b", "x", 0.2)]
    ranked = with_score_rank(spark.createDataFrame(rows, f"segment string, {KEY} string, score double"), "segment")
    assert sorted(tuple(r) for r in ranked.collect()) == [("a", "x", 0.5, 1), ("a", "y", 0.5, 1), ("a", "z", 0.1, 3), ("b", "x", 0.2, 1)]


def test_each_segment_is_scored_by_its_own_customers(spark, sf001):
    lines, dim, links, firmographics, prospects = (
        read_table(spark, sf001, n) for n in ("invoice_lines", "dim_customers", "enterprise_links", "firmographics", "prospects"))
    seeds = segment_seeds(lines)
    found = segment_prospecting(seeds.where("segment <> 'INDUSTRIAL'"), dim, links, firmographics, prospects).toPandas()
    assert set(found["segment"]) == set(SEGMENTS) - {"INDUSTRIAL"}  # a segment without customers gives no rows
    for segment, rows in found.groupby("segment"):
        own = seeds.where(F.col("segment") == segment).drop("segment")
        alone = SeedModel.fit(enrich_seed_customers(own, dim, links, firmographics)).score(prepare_candidates(prospects)).toPandas()
        assert sorted(zip(rows[KEY], rows["score"].round(9))) == sorted(zip(alone[KEY], alone["score"].round(9)))
        assert (rows["score_rank"] == rows["score"].rank(method="min", ascending=False)).all()
