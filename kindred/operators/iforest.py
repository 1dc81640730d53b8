"""Isolation forest on Spark: distributed sampling and growth, broadcast scoring.

Fitting (after Liu, Ting and Zhou, 2008, with the defaults of the common
library implementation):

* each of ``trees`` trees sees ``m = min(max_samples, rows)`` distinct rows;
* at a node a random non-constant feature is chosen and a threshold drawn
  uniformly between its minimum and maximum; values <= threshold go left;
* growth stops at depth ``ceil(log2 m)``, at one row, or when all rows are equal.

Each tree draws its ``m`` rows from the whole table: the ``m`` smallest hashes of
(tree, row). A row only goes to trees for which its hash is small enough to matter,
so a few times ``trees * m`` pairs are ranked, whatever the table's size. Trees grow
in parallel, one ``applyInPandas`` group per tree. Every draw is a hash of
(seed, purpose, key), so a recomputed task draws the same rows and splits.

The fitted forest is a node table of at most ``trees * 2**(depth+1)`` rows,
broadcast to score Arrow batches level by level with no shuffle:
``score = 0.5 - 2 ** (-mean(h) / c(m))`` where ``h`` is the leaf depth plus
``c(leaf size)``. Scores lie in (-0.5, 0.5); higher means more typical.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.session import ship_package, uniform

EULER_GAMMA = 0.5772156649
FEATURE_EPS = 1e-7

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), False),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("size", T.LongType(), False),
])


def average_path_length(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n items."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(X: np.ndarray, tree_id: int, seed: int, depth_limit: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``X``; nodes are numbered 1, children 2i and 2i+1."""
    rng = np.random.default_rng([int(seed), int(tree_id)])
    rows: list[tuple] = []
    stack = [(1, np.arange(X.shape[0]), 0)]
    while stack:
        node, idx, depth = stack.pop()
        if depth >= depth_limit or idx.size <= 1:
            rows.append((tree_id, node, depth, -1, None, int(idx.size)))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi - lo > FEATURE_EPS)
        if candidates.size == 0:
            rows.append((tree_id, node, depth, -1, None, int(idx.size)))
            continue
        f = int(rng.choice(candidates))
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr >= hi[f]:
            thr = float(lo[f])
        left = sub[:, f] <= thr
        rows.append((tree_id, node, depth, f, thr, int(idx.size)))
        stack.append((2 * node + 1, idx[~left], depth + 1))
        stack.append((2 * node, idx[left], depth + 1))
    return rows


@dataclass
class IsolationForestModel:
    """A fitted forest: dense per-tree node arrays plus the parameters that scoring needs."""

    trees: int
    sample_size: int
    depth_limit: int
    n_features: int
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    nodes: list[tuple]
    seed: int

    @classmethod
    def from_nodes(cls, nodes: list[tuple], trees: int, sample_size: int, depth_limit: int, n_features: int,
                   seed: int) -> "IsolationForestModel":
        width = 2 ** (depth_limit + 1)
        feature = np.full((trees, width), -1, dtype=np.int64)
        threshold = np.zeros((trees, width), dtype=np.float64)
        leaf_value = np.zeros((trees, width), dtype=np.float64)
        for tree_id, node, depth, f, thr, size in nodes:
            feature[tree_id, node] = f
            if f >= 0:
                threshold[tree_id, node] = thr
            else:
                leaf_value[tree_id, node] = depth + float(average_path_length([size])[0])
        return cls(trees, sample_size, depth_limit, n_features, feature, threshold, leaf_value, nodes, seed)

    @property
    def normaliser(self) -> float:
        return float(average_path_length([self.sample_size])[0])

    def mean_path_length(self, X: np.ndarray) -> np.ndarray:
        n = X.shape[0]
        total = np.zeros(n)
        rows = np.arange(n)
        for t in range(self.trees):
            node = np.ones(n, dtype=np.int64)
            feat, thr = self.feature[t], self.threshold[t]
            for _ in range(self.depth_limit):
                f = feat[node]
                internal = f >= 0
                if not internal.any():
                    break
                value = X[rows, np.where(internal, f, 0)]
                right = (value > thr[node]).astype(np.int64)
                node = np.where(internal, 2 * node + right, node)
            total += self.leaf_value[t][node]
        return total / self.trees

    def decision(self, X: np.ndarray) -> np.ndarray:
        """Decision value of each row of ``X``: 0.5 - 2 ** (-mean path / c(m))."""
        return 0.5 - np.power(2.0, -self.mean_path_length(X) / self.normaliser)

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def score(self, df: DataFrame, features_col: str = "features", score_col: str = "score") -> DataFrame:
        """Add ``score_col``; the forest is broadcast once and each Arrow batch is scored in NumPy."""
        ship_package(df.sparkSession)
        bc = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf(T.DoubleType())
        def _score(features: pd.Series) -> pd.Series:
            model = bc.value
            if len(features) == 0:
                return pd.Series([], dtype="float64")
            X = np.concatenate(features.to_numpy()).reshape(len(features), -1)
            return pd.Series(model.decision(X))

        return df.withColumn(score_col, _score(F.col(features_col)))


def tree_samples(keys: DataFrame, key: str, rows: Column | int, trees: int, m: Column | int, seed: int,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """``m`` of the ``rows`` keys for each tree, drawn from all of them: columns ``by``, tree_id and the key.

    With ``by``, each group has trees of its own, and ``rows`` and ``m`` may be columns that depend on the group.
    """
    m, rows = (x if isinstance(x, Column) else F.lit(x) for x in (m, rows))
    # About m + 20 * sqrt(m) rows of each tree fall under the limit: fewer than m is out of the question.
    limit = F.least(F.lit(1.0), (m + 20 * F.sqrt(m)) / rows)
    draws = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                    lambda t: F.struct(t.alias("tree_id"), uniform(seed, "tree", t, key).alias("_h"))),
        lambda d: d["_h"] <= F.col("_limit"),
    )
    keys = keys.select(*by, key, limit.alias("_limit"), m.alias("_m"))
    ranked = keys.select(*by, key, "_m", F.inline(draws)).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*by, "tree_id").orderBy("_h", key))
    )
    return ranked.where(F.col("_r") <= F.col("_m")).select(*by, "tree_id", key)


def fit_forests(
    df: DataFrame,
    by: str,
    key: str,
    features_col: str = "features",
    trees: int = 100,
    max_samples: int = 100,
    seed: int = 158563,
) -> dict[str, IsolationForestModel]:
    """Fit one isolation forest for each value of the text column ``by``, all of them in one job.

    A group's forest is the one that its rows alone would give. Keys are unique within a group. Groups
    may have feature arrays of different lengths; they are few, as every forest reaches the driver. A group
    of fewer than two rows has none.
    """
    ship_package(df.sparkSession)
    sizes = {r[0]: (r[1], r[2]) for r in df.groupBy(by).agg(F.count(F.lit(1)), F.max(F.size(features_col))).collect() if r[1] > 1}
    if not sizes:
        return {}
    drawn = {g: min(max_samples, n) for g, (n, _) in sizes.items()}
    depth = {g: int(math.ceil(math.log2(max(m, 2)))) for g, m in drawn.items()}
    of_group = lambda values: F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(by))
    base = df.select(by, key, features_col).where(F.col(by).isin(list(sizes)))
    sample = tree_samples(base, key, of_group({g: n for g, (n, _) in sizes.items()}), trees, of_group(drawn), seed, (by,)).join(base, [by, key])

    def _grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        X = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[features_col].to_numpy()])
        group = pdf[by].iloc[0]
        out = pd.DataFrame(grow_tree(X, int(pdf["tree_id"].iloc[0]), seed, depth[group]), columns=[f.name for f in NODE_SCHEMA.fields])
        return out.assign(forest=group)

    schema = T.StructType(NODE_SCHEMA.fields + [T.StructField("forest", T.StringType())])
    nodes: dict[str, list[tuple]] = {g: [] for g in sizes}
    for r in sample.groupBy(by, "tree_id").applyInPandas(_grow, schema).collect():
        nodes[r["forest"]].append(tuple(r)[:-1])
    return {g: IsolationForestModel.from_nodes(nodes[g], trees, drawn[g], depth[g], sizes[g][1], seed) for g in sizes}


def fit_isolation_forest(
    df: DataFrame,
    key: str,
    features_col: str = "features",
    trees: int = 100,
    max_samples: int = 100,
    seed: int = 158563,
) -> IsolationForestModel:
    """Fit an isolation forest on the rows of ``df`` (one row per ``key``, unique)."""
    forests = fit_forests(df.withColumn("_all", F.lit("all")), "_all", key, features_col, trees, max_samples, seed)
    if not forests:
        raise ValueError("an isolation forest needs at least two rows")
    return forests["all"]


def predict(score_col: str = "score"):
    """-1 (outlier) when the score is below 0, else +1; a score of exactly 0 is an inlier."""
    return F.when(F.col(score_col) < 0, F.lit(-1)).otherwise(F.lit(1))


def pseudo_label(score_col: str = "score", threshold: float = 0.0):
    """1 when the score is strictly above ``threshold``, else 0."""
    return F.when(F.col(score_col) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
