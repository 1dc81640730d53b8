"""DataFrame operators: counts, profiles, first-per-key, histograms, row numbering, column shaping."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.operators import aggregates as A
from kindred.operators import columns as Cols
from kindred.operators import joins as J
from kindred.operators import rows as R
from kindred.operators.windows import row_index


def test_value_counts_share_includes_null_rows(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", None), (None, None)], "p string, q string")
    got = {(r["column"], r["value"]): (r["n"], r["share"]) for r in A.value_counts(df, ["p", "q"]).collect()}
    assert got == {("p", "a"): (2, 0.5), ("p", "b"): (1, 0.25), ("q", "x"): (1, 0.25)}


def test_null_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "d double, s string")
    got = {r["column"]: (r["rows"], r["non_null"]) for r in A.null_profile(df).collect()}
    assert got == {"d": (3, 1), "s": (3, 2)}


def test_dedupe_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", "b", "y"), ("k", "b", "x"), ("j", None, "w")], "key string, a string, b string"
    )
    got = {r["key"]: (r["a"], r["b"], r["n"]) for r in A.dedupe_keep_first(df, ["key"], ["a", "b"], "n").collect()}
    assert got == {"k": ("b", "x", 3), "j": (None, "w", 1)}


def test_dedupe_keep_first_is_partition_independent(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int, w int")
    a = sorted(tuple(r) for r in A.dedupe_keep_first(df.repartition(1), ["k"], ["v", "w"]).collect())
    b = sorted(tuple(r) for r in A.dedupe_keep_first(df.repartition(13), ["k"], ["v", "w"]).collect())
    assert a == b


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(None,), (float("nan"),)],
                               "v double")
    rows = A.histogram(df, "v").collect()
    assert [r["bin"] for r in rows] == list(range(1, 11))
    assert sum(r["n"] for r in rows) == 11
    assert rows[-1]["n"] == 2
    assert np.allclose([r["lower"] for r in rows], np.linspace(0, 10, 11)[:-1])


def test_histogram_single_value_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = A.histogram(df, "v").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert sum(r["n"] for r in rows) == 2 and len(rows) == 10


def test_row_index_is_consecutive_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    out = row_index(df, ["k"], "i", rows_per_bucket=300).collect()
    pairs = sorted((r["k"], r["i"]) for r in out)
    assert [i for _, i in pairs] == list(range(5000))


def test_column_ops_quote_dotted_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `web_address_www.x.example` int, c int")
    assert Cols.drop_columns(df, ["c"]).columns == ["a", "web_address_www.x.example"]
    assert Cols.drop_column_range(df, 1, 3).columns == ["a"]
    assert Cols.drop_column_prefix(df, "web").columns == ["a", "c"]
    assert Cols.rename_columns(df, prefix="p_").columns == ["p_a", "p_web_address_www.x.example", "p_c"]
    with pytest.raises(ValueError):
        Cols.drop_columns(df, ["missing"], strict=True)


def test_drop_sparse_columns_threshold_is_inclusive(spark):
    rows = [(1, 1 if i < 5 else None, 1 if i < 4 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, half int, less int")
    assert Cols.drop_sparse_columns(df, 0.5).columns == ["a", "half"]


def test_row_filters(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, None, None), ("b", "x", float("nan"))], "p string, q string, d double")
    assert R.drop_all_null_rows(df, ["p", "q"]).count() == 2
    assert R.drop_incomplete_rows(df, ["p", "d"]).count() == 1
    assert R.drop_null_keys(df, ["p"]).count() == 2
    assert R.filter_like(df, "p", "A%").count() == 1
    assert R.filter_like(df, "p", "A%", case_sensitive=True).count() == 0
    assert R.filter_like(df, "p", "a%", negate=True).count() == 1


def test_joins_refuse_case_clashes(spark):
    left = spark.createDataFrame([("AF", "1")], "source string, id string")
    right = spark.createDataFrame([("AF", "1", 7)], "Source string, sid string, k int")
    with pytest.raises(ValueError):
        J.join_composite_key(left, right, ["source", "id"], ["Source", "sid"])
    right2 = right.withColumnRenamed("Source", "src")
    assert J.join_composite_key(left, right2, ["source", "id"], ["src", "sid"]).count() == 1


def test_join_null_keys_do_not_match_unless_null_safe(spark):
    left = spark.createDataFrame([(None,), ("a",)], "x string")
    right = spark.createDataFrame([(None, 1), ("a", 2)], "y string, v int")
    assert J.join_composite_key(left, right, ["x"], ["y"]).count() == 1
    assert J.join_composite_key(left, right, ["x"], ["y"], null_safe=True).count() == 2


def test_semi_join_lookup_returns_each_row_once(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert sorted(tuple(r) for r in J.semi_join_lookup(dim, keys, "k").collect()) == [(1, "a")]


def test_below_share_is_exact():
    from kindred.operators.features import below_share

    assert not below_share(3, 0.1, 30)
    assert below_share(2, 0.1, 30)
    assert math.isclose(0.1 * 30, 3.0000000000000004)


def test_row_index_splits_a_hot_value(spark):
    # A third of the rows share one value of the first ordering column.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise((F.col("id") * 7919 % 100003).cast("double")).alias("a"),
        F.concat(F.lit("k"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("b"),
    )
    out = row_index(df, ["a", "b"], "i", rows_per_bucket=300).collect()
    ordered = sorted(((r["a"], r["b"]), r["i"]) for r in out)
    assert [i for _, i in ordered] == list(range(6000))


def test_row_index_numbers_null_order_values_last(spark):
    rows = [(None, "z")] * 3 + [(float(i), f"k{i:04d}") for i in range(900)]
    df = spark.createDataFrame(rows, "a double, b string")
    for per_bucket in (10_000, 200):
        out = row_index(df, ["a", "b"], "i", rows_per_bucket=per_bucket).collect()
        assert sorted(r["i"] for r in out) == list(range(903))
        assert sorted(r["i"] for r in out if r["a"] is None) == [900, 901, 902]
