"""Isolation forest: exact scores of a hand-built tree, outliers score lowest, repeatable fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators.iforest import (
    IsolationForestModel,
    average_path_length,
    fit_isolation_forest,
    grow_tree,
    predict,
    pseudo_label,
)


def test_average_path_length():
    assert average_path_length([1])[0] == 0.0
    assert average_path_length([2])[0] == 1.0
    assert math.isclose(average_path_length([100])[0], 8.364671, abs_tol=1e-6)


def test_hand_built_tree_scores_exactly():
    # Root splits feature 0 at 0.5; left is a leaf of 3 rows at depth 1, right a leaf of 1 row.
    nodes = [(0, 1, 0, 0, 0.5, 4), (0, 2, 1, -1, None, 3), (0, 3, 1, -1, None, 1)]
    model = IsolationForestModel.from_nodes(nodes, trees=1, sample_size=4, depth_limit=2, n_features=1, seed=0)
    X = np.array([[0.1], [0.9]])
    h = np.array([1 + average_path_length([3])[0], 1.0])
    want = 0.5 - 2.0 ** (-h / average_path_length([4])[0])
    assert np.allclose(model.decision(X), want)


def test_grow_tree_respects_depth_and_sizes():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(64, 3))
    nodes = grow_tree(X, 0, 1, 6)
    leaves = [n for n in nodes if n[3] == -1]
    assert sum(n[5] for n in leaves) == 64
    assert max(n[2] for n in nodes) <= 6


def _blob(spark, n=300, outliers=5):
    rng = np.random.default_rng(42)
    rows = [(f"r{i:04d}", [float(x) for x in rng.normal(size=4)]) for i in range(n)]
    rows += [(f"o{i}", [float(x) for x in 8 + rng.normal(size=4)]) for i in range(outliers)]
    return spark.createDataFrame(rows, "k string, features array<double>")


def test_outliers_score_lowest_and_scores_are_bounded(spark):
    df = _blob(spark)
    model = fit_isolation_forest(df, "k", trees=50, max_samples=64, seed=7)
    scored = model.score(df).select("k", "score", predict().alias("p"), pseudo_label().alias("r")).toPandas()
    assert scored["score"].between(-0.5, 0.5, inclusive="neither").all()
    lowest = set(scored.nsmallest(5, "score")["k"])
    assert lowest == {f"o{i}" for i in range(5)}
    assert (scored.loc[scored["k"].str.startswith("o"), "p"] == -1).all()


def test_fit_is_partition_independent(spark):
    df = _blob(spark)
    a = fit_isolation_forest(df.repartition(1), "k", trees=20, max_samples=50, seed=3)
    b = fit_isolation_forest(df.repartition(7), "k", trees=20, max_samples=50, seed=3)
    assert sorted(a.nodes) == sorted(b.nodes)


def test_equal_features_equal_scores(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("c", [5.0, 0.0]), ("d", [3.0, 3.0])],
                               "k string, features array<double>")
    model = fit_isolation_forest(df, "k", trees=10, max_samples=100, seed=1)
    s = {r["k"]: r["score"] for r in model.score(df).collect()}
    assert s["a"] == s["b"]


def test_too_few_rows(spark):
    df = spark.createDataFrame([("a", [1.0])], "k string, features array<double>")
    with pytest.raises(ValueError):
        fit_isolation_forest(df, "k")


def test_zero_score_rules(spark):
    df = spark.createDataFrame([(0.0,), (-0.1,), (0.2,)], "score double")
    got = [tuple(r) for r in df.select(predict(), pseudo_label()).collect()]
    assert got == [(1, 0), (-1, 0), (1, 1)]
    assert df.where(F.col("score") == 0).count() == 1


def test_trees_draw_from_the_whole_table(spark):
    from kindred.operators.iforest import tree_samples

    drawn = tree_samples(spark.range(40_000).withColumnRenamed("id", "k"), "k", 40_000, 20, 64, 3).collect()
    assert {t: sum(r["tree_id"] == t for r in drawn) for t in range(20)} == dict.fromkeys(range(20), 64)
    # Draws of 20 * 64 rows from a pool of that size would repeat more than a third of them.
    assert len({r["k"] for r in drawn}) > 0.95 * 20 * 64
