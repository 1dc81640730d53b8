"""Consecutive row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Here
rows are first cut into range buckets of bounded size; each bucket is numbered
by its own window and shifted by the number of rows in the buckets before it.

Buckets come from approximate quantiles of the first ordering column (a binary
search per row). A value shared by very many rows would make its bucket too
large, so such a bucket is split again on the full ordering: split points are
sampled rows of that bucket, compared as structs (lexicographically, as the
final window orders them). Only bucket boundaries, samples of hot buckets and
one count per bucket reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.columns import quoted
from kindred.session import cut_lineage


def _sort_key(row: tuple) -> tuple:
    # Ascending with nulls first, as Spark orders them.
    return tuple((v is not None, v) for v in row)


def _sub_bucket(df: DataFrame, order_by: list[str], bucket: float, count: int, rows_per_bucket: int, seed: int):
    parts = math.ceil(count / rows_per_bucket)
    members = df.where(F.col("_bucket") == bucket).select(*[quoted(c) for c in order_by])
    fraction = min(1.0, 50.0 * parts / count)
    sample = sorted((tuple(r) for r in members.sample(fraction=fraction, seed=seed).collect()), key=_sort_key)
    if len(sample) < 2:
        return None
    cuts = []
    for i in range(1, parts):
        cut = sample[min(len(sample) - 1, i * len(sample) // parts)]
        if not cuts or _sort_key(cut) > _sort_key(cuts[-1]):
            cuts.append(cut)
    if not cuts:
        return None
    row = F.struct(*[quoted(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    expr = F.lit(0)
    for cut in cuts:
        lit = F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(f"_o{i}") for i, (c, v) in enumerate(zip(order_by, cut))])
        expr = expr + F.when(row >= lit, 1).otherwise(0)
    return expr


def row_index(
    df: DataFrame,
    order_by: list[str],
    index_col: str = "row_index",
    rows_per_bucket: int = 2_000_000,
    start: int = 0,
    seed: int = 17,
) -> DataFrame:
    """Add ``index_col`` numbering rows ``start, start+1, ...`` by ``order_by`` ascending.

    The first ordering column must be numeric; the full list should order rows
    totally (rows equal in every ordering column get adjacent numbers in any order).
    A table of at most ``rows_per_bucket`` rows is one bucket, numbered in one task.
    Rows whose first ordering value is null (or NaN) are numbered last.
    """
    spark = df.sparkSession
    first = order_by[0]
    proxy = "_order_proxy"
    with_proxy = df.withColumn(proxy, quoted(first).cast("double"))
    n = with_proxy.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        bucketed = with_proxy.withColumn("_bucket", F.lit(0.0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(with_proxy.approxQuantile(proxy, probs, 0.001)))
        splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
        bucketed = Bucketizer(splits=splits, inputCol=proxy, outputCol="_bucket", handleInvalid="keep").transform(
            with_proxy
        )
        # NaN already lands in the extra last bucket; null does too.
        bucketed = bucketed.withColumn("_bucket", F.coalesce(F.col("_bucket"), F.lit(float(len(splits) - 1))))
    counts = {r["_bucket"]: r["n"] for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    sub = F.lit(0)
    for b, cnt in counts.items():
        if cnt > 2 * rows_per_bucket:
            expr = _sub_bucket(bucketed, order_by, b, cnt, rows_per_bucket, seed)
            if expr is not None:
                sub = F.when(F.col("_bucket") == b, expr).otherwise(sub)
    bucketed = bucketed.withColumn("_sub", sub)
    if any(cnt > 2 * rows_per_bucket for cnt in counts.values()):
        sizes = sorted(
            ((r["_bucket"], r["_sub"]), r["n"])
            for r in bucketed.groupBy("_bucket", "_sub").agg(F.count(F.lit(1)).alias("n")).collect()
        )
    else:
        sizes = sorted(((b, 0), cnt) for b, cnt in counts.items())
    offsets, total = [], start
    for (b, s), cnt in sizes:
        offsets.append((float(b), int(s), int(total)))
        total += cnt
    offset_df = spark.createDataFrame(
        offsets,
        T.StructType([
            T.StructField("_bucket", T.DoubleType()),
            T.StructField("_sub", T.IntegerType()),
            T.StructField("_offset", T.LongType()),
        ]),
    )
    # Nulls of the first column sort last, as the bucketizer files them in the last bucket.
    ordering = [quoted(first).asc_nulls_last()] + [quoted(c).asc() for c in order_by[1:]]
    w = Window.partitionBy("_bucket", "_sub").orderBy(*ordering)
    return (
        bucketed.join(F.broadcast(offset_df), ["_bucket", "_sub"])
        .withColumn(index_col, F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_bucket", "_sub", "_offset", proxy)
    )


def row_index_within(df: DataFrame, by: list[str], order_by: list[str], index_col: str = "row_index", start: int = 0,
                     rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Number the rows of each group ``start, start+1, ...`` by ``order_by`` ascending, nulls first.

    Nulls in ``by`` form a group of their own. All rows are numbered at once, ordered by group, and each
    group then counts from its first number, so a group with most of the rows is divided over
    tasks like any other. The result is a written copy.
    """
    group = [F.col(f"_by{i}") for i in range(len(by))]
    keyed = df.withColumn("_group", F.xxhash64(*[quoted(c) for c in by]))
    numbered = cut_lineage(row_index(keyed, ["_group", *by, *order_by], "_number", rows_per_bucket), "numbered")
    first = numbered.groupBy(*[quoted(c).alias(f"_by{i}") for i, c in enumerate(by)]).agg(F.min("_number").alias("_first"))
    same = [quoted(c).eqNullSafe(g) for c, g in zip(by, group)]
    return numbered.join(first, same).select(*[quoted(c) for c in df.columns], (F.col("_number") - F.col("_first") + start).alias(index_col))
