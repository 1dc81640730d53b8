"""Aggregations: value counts, null profiles, first row per key, equal-width histograms.

All are single-pass hash or sort aggregations with map-side partial aggregation,
so a key that holds a large share of the rows is reduced on every mapper before
the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.columns import quoted
from kindred.sources.io import present


def stack_columns(df: DataFrame, cols: list[str], name_col: str = "column", value_col: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Long form of ``cols``: one row per (input row, column) with the value as text."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias(name_col), quoted(c).cast("string").alias(value_col)) for c in cols
    ])
    keep = keep or []
    return df.select(*[quoted(k) for k in keep], F.inline(pairs))


def value_counts(df: DataFrame, cols: list[str], with_share: bool = True) -> DataFrame:
    """Rows per non-null value of every column in ``cols``, in one pass.

    ``share`` divides by all rows, null rows included. Columns: column, value, n, share.
    """
    counts = stack_columns(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    if not with_share:
        return counts.where(F.col("value").isNotNull())
    # One total per column: a table with one row per listed column, so its size is fixed.
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    return (
        counts.where(F.col("value").isNotNull())
        .join(F.broadcast(totals), "column")
        .select("column", "value", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Row count and non-null count (NaN counts as missing) of each column, in one pass.

    Columns: column, rows, non_null.
    """
    cols = cols if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(present(df, c), F.lit(1))).alias(f"_nn{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def _sort_fields(order_by: list[str]) -> list[Column]:
    fields: list[Column] = []
    for i, c in enumerate(order_by):
        fields.append(quoted(c).isNull().alias(f"_n{i}"))
        fields.append(quoted(c).alias(f"_v{i}"))
    return fields


def dedupe_keep_first(df: DataFrame, keys: list[str], order_by: list[str], count_col: str | None = None) -> DataFrame:
    """Keep the first whole row per key by ``order_by`` ascending, nulls last.

    Expressed as ``min(struct(sort keys, other columns))`` per key: an aggregate with partial
    aggregation, so the result is deterministic and hot keys are pre-reduced.
    ``count_col`` adds the number of rows per key.
    """
    payload = [c for c in df.columns if c not in keys]
    sorted_by = {c: f"_v{i}" for i, c in enumerate(order_by)}  # these columns are in the struct already
    packed = F.struct(*_sort_fields(order_by), *[quoted(c).alias(f"_p{i}") for i, c in enumerate(payload) if c not in sorted_by])
    aggs = [F.min(packed).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*[quoted(k) for k in keys]).agg(*aggs)
    extra = [F.col(count_col)] if count_col else []
    return out.select(
        *[quoted(k) for k in keys], *extra, *[F.col("_first").getField(sorted_by.get(c, f"_p{i}")).alias(c) for i, c in enumerate(payload)]
    )


def equal_width_edges(lo: float, hi: float, bins: int = 10) -> np.ndarray:
    """Bin edges from ``lo`` to ``hi``; a zero-width range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return np.linspace(lo, hi, bins + 1)


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``col`` from its minimum to its maximum, ignoring null and NaN.

    Bin i (1..bins) covers [lower, upper); the last bin also holds the maximum.
    Every bin is returned, empty ones with n = 0. Columns: bin, lower, upper, n.
    Only the minimum and maximum reach the driver.
    """
    spark = df.sparkSession
    values = df.select(quoted(col).cast("double").alias("v"))
    values = values.where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    schema = T.StructType([
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("lower", T.DoubleType(), True),
        T.StructField("upper", T.DoubleType(), True),
    ])
    if lo is None:
        edges_rows = [(i + 1, None, None) for i in range(bins)]
        grid = spark.createDataFrame(edges_rows, schema)
        return grid.select("bin", "lower", "upper", F.lit(0).cast("long").alias("n"))
    edges = equal_width_edges(float(lo), float(hi), bins)
    bin_of = F.lit(1)
    for e in edges[1:-1]:
        bin_of = bin_of + F.when(F.col("v") >= F.lit(float(e)), 1).otherwise(0)
    counts = values.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(bins)], schema)
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy("bin")
    )
