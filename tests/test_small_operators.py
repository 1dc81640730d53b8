"""Small operators not exercised elsewhere: crosswalk and attribute joins, projections, flags, casts, dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kindred.functions import codes as K
from kindred.functions import contact as C
from kindred.operators import columns as Cols
from kindred.operators import joins as J
from kindred.operators import rows as R


def test_join_crosswalk_fans_out(spark):
    seeds = spark.createDataFrame([(1,), (2,), (3,)], "CustomerKey long")
    links = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "CustomerKey_DimCustomer long, ek long")
    got = sorted(tuple(r) for r in J.join_crosswalk(seeds, links, "CustomerKey", "CustomerKey_DimCustomer").collect())
    assert got == [(1, 10), (1, 11), (2, 20), (3, None)]


def test_join_enrich_suffixes_clashing_names(spark):
    left = spark.createDataFrame([("A1", "x")], "k string, CustomerPhone string")
    right = spark.createDataFrame([("A1", "y"), ("A2", "z")], "k string, CustomerPhone string")
    out = J.join_enrich(left, right, ["k"])
    assert out.columns == ["k", "CustomerPhone_x", "CustomerPhone_y"]
    assert [tuple(r) for r in out.collect()] == [("A1", "x", "y")]


def test_join_row_id(spark):
    keys = spark.createDataFrame([(0, "A1"), (1, "A2")], "i long, k string")
    scores = spark.createDataFrame([(1, 0.5)], "i long, score double")
    assert [tuple(r) for r in J.join_row_id(keys, scores, "i").collect()] == [(1, "A2", 0.5)]


def test_select_columns_orders_and_checks(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert Cols.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        Cols.select_columns(df, ["zz"])


def test_filters(spark):
    df = spark.createDataFrame([(2, 20180320), (7, 20180319), (None, 20190101)], "w int, d int")
    assert R.filter_in_list(df, "w", [2, 9]).count() == 1
    assert R.filter_trailing_years(df, "d", dt.date(2019, 3, 20)).count() == 2
    assert R.filter_compare(df, F.col("w") >= 2, F.col("d") > 0).count() == 2


def test_flags_casts_and_dates(spark):
    df = spark.createDataFrame([("MOBIL 1", 1990, 1234567, dt.date(2020, 2, 29)), (None, None, 5, dt.date(2019, 1, 2))],
                               "cat string, year int, id long, d date")
    got = df.select(
        K.case_flag(K.text_contains("cat", "mob")).alias("flag"),
        K.years_since("year").alias("age"),
        K.cast_text("id", 4).alias("t"),
        K.date_key_col("d").alias("k"),
    ).collect()
    assert [tuple(r) for r in got] == [(1, 29.0, "1234", 20200229), (0, None, "5", 20190102)]
    assert K.years_before(dt.date(2020, 2, 29)) == dt.date(2019, 2, 28)


def test_fill_and_scrub(spark):
    df = spark.createDataFrame([(None, " \t(920) 555-0123 x\n"), ("a", "N/A"), ("b", "12\n34")], "v string, p string")
    got = df.select(C.fill_missing("v"), C.scrub_phone("p")).collect()
    # Outer white space goes; an inner newline stays, as the phone rule keeps newlines.
    assert [tuple(r) for r in got] == [("Not Available", "9205550123x"), ("a", "NA"), ("b", "12\n34")]
