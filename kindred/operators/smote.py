"""Nearest minority neighbours and SMOTE oversampling on Spark.

Exact search is in :mod:`kindred.operators.neighbors`.

Approximate search (:func:`approx_neighbors`) range-partitions the rows along
a few random projections, searches each partition exactly and merges the
candidates; distances it returns are exact.

:func:`smote` appends ``x + u * (y - x)`` rows for random minority rows ``x``, one
of their k nearest minority neighbours ``y`` and one ``u`` in [0, 1) shared by
all features (Chawla et al., 2002). All draws are hashes of (seed, purpose, id),
so recomputed tasks draw the same rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.neighbors import exact_neighbors, nearest
from kindred.operators.windows import row_index
from kindred.session import ship_package, uniform

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType(), False),
    T.StructField("neighbor_key", T.StringType(), False),
    T.StructField("distance", T.DoubleType(), False),
])


class TooFewRows(ValueError):
    """A label has too few rows to be oversampled."""


def _matrix(values) -> np.ndarray:
    arr = [np.asarray(v, dtype=np.float64) for v in values]
    return np.stack(arr) if arr else np.empty((0, 0))


def local_knn(keys: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """k nearest other rows of each row by exact Euclidean distance; ties are ordered by key."""
    q, r, distance = nearest(rows, rows, keys, k + 1)
    other = q != r
    found = pd.DataFrame({"_key": keys[q[other]], "neighbor_key": keys[r[other]], "distance": distance[other]})
    return found.groupby("_key", sort=False).head(k)


def _top_k(candidates: DataFrame, key: str, k: int) -> DataFrame:
    """The k nearest candidates of each row; the rounds can meet a pair more than once."""
    w = Window.partitionBy("_key").orderBy("distance", "neighbor_key")
    return (
        candidates.dropDuplicates(["_key", "neighbor_key"])
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("_key").alias(key), F.col("rank").cast("int").alias("rank"), "neighbor_key", "distance")
    )


def approx_neighbors(df: DataFrame, key: str, features_col: str = "features", k: int = 5,
                     rounds: int = 4, partition_rows: int = 1024, seed: int = 7) -> DataFrame:
    """Approximate k nearest other rows: exact search inside range partitions of random projections."""
    ship_package(df.sparkSession)
    n, d = df.agg(F.count(F.lit(1)), F.max(F.size(features_col))).first()
    if not n:
        return _top_k(df.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA), key, k)
    parts = max(1, math.ceil(n / partition_rows))
    keyed = df.select(F.col(key).cast("string").alias("_key"), F.col(features_col).alias("_f"))
    rng = np.random.default_rng(seed)
    rounds_out = []
    for r in range(rounds):
        direction = rng.normal(size=d)
        direction = direction / (np.linalg.norm(direction) or 1.0)
        dir_lit = F.array(*[F.lit(float(x)) for x in direction])
        proj = F.aggregate(F.zip_with("_f", dir_lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        laid = keyed.withColumn("_p", proj).repartitionByRange(parts, "_p", "_key")

        def _local(batches):
            frames = list(batches)
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            keys = pdf["_key"].to_numpy()
            X = _matrix(pdf["_f"])
            yield local_knn(keys, X, k)

        rounds_out.append(laid.mapInPandas(_local, NEIGHBOR_SCHEMA))
    candidates = rounds_out[0]
    for extra in rounds_out[1:]:
        candidates = candidates.unionByName(extra)
    return _top_k(candidates, key, k)


def class_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(label_col).count().collect()}


def minority_label(counts: dict[int, int]) -> int:
    """The rarer label; label 0 on a tie."""
    c0, c1 = counts.get(0, 0), counts.get(1, 0)
    return 1 if c1 < c0 else 0


def smote(
    df: DataFrame,
    key: str,
    label_col: str,
    features_col: str = "features",
    k: int = 5,
    seed: int = 12,
    neighbors: DataFrame | None = None,
    order_col: str | None = None,
) -> DataFrame:
    """Balance two labels by appending synthetic minority rows; originals are kept unchanged.

    Output columns: key (null for synthetic rows), features, label, synthetic.
    ``order_col`` (numeric, unique per row) numbers the minority rows; a hash of
    the key is used otherwise. ``neighbors`` may pass a precomputed neighbour table.
    """
    counts = class_counts(df, label_col)
    if len(counts) < 2:
        raise TooFewRows("oversampling needs two labels")
    minority = minority_label(counts)
    n_min, n_maj = counts[minority], counts[1 - minority]
    originals = df.select(key, features_col, F.col(label_col).cast("int").alias(label_col),
                          F.lit(False).alias("synthetic"))
    if n_min == n_maj:
        return originals.withColumn("_sid", F.lit(None).cast("long"))
    if n_min <= k:
        raise TooFewRows(f"the minority label has {n_min} rows; at least {k + 1} are needed")
    n_new = n_maj - n_min
    spark = df.sparkSession
    is_min = F.col(label_col) == minority
    if order_col is None:
        mino = df.where(is_min).select(key, features_col, F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("_order"))
        order = "_order"
    else:
        mino = df.where(is_min).select(key, features_col, order_col)
        order = order_col
    indexed = row_index(mino, [order, key], "_idx").select(key, features_col, "_idx")
    nbrs = neighbors if neighbors is not None else exact_neighbors(mino.select(key, features_col), key, features_col, k)
    draws = spark.range(n_new).select(
        F.col("id").alias("_sid"),
        F.floor(uniform(seed, "row", "id") * F.lit(n_min)).cast("long").alias("_idx"),
        (F.floor(uniform(seed, "neighbor", "id") * F.lit(k)) + 1).cast("int").alias("rank"),
        uniform(seed, "gap", "id").alias("_u"),
    )
    base = draws.join(indexed, "_idx").select(
        "_sid", "rank", "_u", features_col, F.col(key).cast("string").alias("_bk")
    )
    nb = nbrs.select(F.col(key).cast("string").alias("_bk"), "rank", "neighbor_key")
    far = indexed.select(F.col(key).cast("string").alias("neighbor_key"), F.col(features_col).alias("_nf"))
    synth = base.join(nb, ["_bk", "rank"]).join(far, "neighbor_key").select(
        F.lit(None).cast(df.schema[key].dataType).alias(key),
        F.zip_with(features_col, "_nf", lambda x, y: x + F.col("_u") * (y - x)).alias(features_col),
        F.lit(minority).alias(label_col),
        F.lit(True).alias("synthetic"),
        "_sid",
    )
    return originals.withColumn("_sid", F.lit(None).cast("long")).unionByName(synth)
