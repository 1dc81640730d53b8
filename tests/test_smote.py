"""Nearest minority neighbours against brute force, approximate recall, and SMOTE balancing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import neighbors
from kindred.operators.neighbors import exact_neighbors
from kindred.operators.smote import approx_neighbors, smote


def _points(spark, n=400, d=3, dupes=30):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(n, d)) * np.array([10.0, 1000.0, 1.0])[:d]
    rows = [(f"k{i:04d}", [float(v) for v in X[i]]) for i in range(n)]
    # A group of identical points: ties at distance 0 are ordered by key.
    rows += [(f"d{i:03d}", [1.0, 2.0, 3.0][:d]) for i in range(dupes)]
    return spark.createDataFrame(rows, "k string, features array<double>"), rows


def _brute(rows, k):
    keys = np.array([r[0] for r in rows])
    X = np.array([r[1] for r in rows])
    out = {}
    for i, key in enumerate(keys):
        d = np.sqrt(((X - X[i]) ** 2).sum(axis=1))
        order = sorted((d[j], keys[j]) for j in range(len(keys)) if j != i)[:k]
        out[key] = [nk for _, nk in order]
    return out


def test_exact_neighbors_match_brute_force(spark):
    df, rows = _points(spark)
    got = {}
    for r in exact_neighbors(df, "k", k=5, block_rows=100).collect():
        got.setdefault(r["k"], []).append((r["rank"], r["neighbor_key"]))
    got = {k: [n for _, n in sorted(v)] for k, v in got.items()}
    assert got == _brute(rows, 5)


def test_exact_neighbors_with_ties_everywhere(spark):
    # Points on a small grid: most distances occur many times, and some points hold more rows than there are neighbours.
    rows = [(f"g{i:04d}", [float(i * i % 7), float(i % 5), float(i % 3)]) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, features array<double>").repartition(4)
    got = {}
    for r in exact_neighbors(df, "k", k=5, block_rows=8).collect():
        got.setdefault(r["k"], []).append((r["rank"], r["neighbor_key"]))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == _brute(rows, 5)


def test_exact_neighbors_with_fewer_rows_than_neighbours(spark):
    rows = [("a", [0.0]), ("b", [0.0]), ("c", [2.0])]
    got = exact_neighbors(spark.createDataFrame(rows, "k string, features array<double>"), "k", k=5, block_rows=1)
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, "b", 0.0), ("a", 2, "c", 2.0), ("b", 1, "a", 0.0), ("b", 2, "c", 2.0), ("c", 1, "a", 2.0), ("c", 2, "b", 2.0)]


def test_most_cells_are_not_visited(spark, monkeypatch):
    df, _ = _points(spark, n=3000)
    written = {}
    store = neighbors.cut_lineage
    monkeypatch.setattr(neighbors, "cut_lineage", lambda df, name: written.setdefault(name, store(df, name)))
    exact_neighbors(df, "k", k=5, block_rows=50).count()
    cells = written["points"].select("cell").distinct().count()
    visits = written["neighbours-inside"].agg(F.avg(F.size("visits"))).first()[0]
    assert cells > 50 and visits < cells / 10


def test_approx_neighbors_recall(spark):
    df, rows = _points(spark, dupes=0)
    exact = {(k, n) for k, ns in _brute(rows, 5).items() for n in ns}
    got = approx_neighbors(df, "k", k=5, partition_rows=100).collect()
    pairs = {(r["k"], r["neighbor_key"]) for r in got}
    assert all(r["k"] != r["neighbor_key"] for r in got)
    assert len(pairs & exact) >= 0.9 * len(exact)


def test_smote_balances_and_interpolates(spark):
    rng = np.random.default_rng(1)
    rows = [(f"a{i:03d}", [float(x) for x in rng.normal(size=2)], 1) for i in range(40)]
    rows += [(f"b{i:03d}", [float(x) for x in 5 + rng.normal(size=2)], 0) for i in range(12)]
    df = spark.createDataFrame(rows, "k string, features array<double>, label int")
    out = smote(df, "k", "label", k=5, seed=12).toPandas()
    assert (out["label"] == 0).sum() == (out["label"] == 1).sum() == 40
    assert (~out["synthetic"]).sum() == 52
    minority = np.array([r[1] for r in rows if r[2] == 0])
    lo, hi = minority.min(axis=0), minority.max(axis=0)
    for f in out.loc[out["synthetic"], "features"]:
        assert np.all(f >= lo - 1e-9) and np.all(f <= hi + 1e-9)


def test_smote_balanced_input_unchanged(spark):
    rows = [(f"k{i}", [float(i)], i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, features array<double>, label int")
    assert smote(df, "k", "label").where(F.col("synthetic")).count() == 0


def test_smote_small_minority_is_an_error(spark):
    rows = [(f"k{i}", [float(i)], 1) for i in range(20)] + [(f"m{i}", [float(i)], 0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, features array<double>, label int")
    with pytest.raises(ValueError):
        smote(df, "k", "label")


def test_neighbors_of_no_rows(spark):
    empty = spark.createDataFrame([], "k string, features array<double>")
    assert exact_neighbors(empty, "k").count() == 0
    assert approx_neighbors(empty, "k").count() == 0
