"""The seed-fitted layout: density, rare values, category order, and candidates encoded without a refit."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.features import EncodingRule, FeatureSpec, to_long

RULES = [
    EncodingRule("code", "code_", 0.10, "other_codes"),
    EncodingRule("flag", "flag_"),
    EncodingRule("solo", "solo_"),
]
SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("solo", T.StringType()),
    T.StructField("BE_Location_Employee_Count", T.DoubleType()),
    T.StructField("sparse", T.DoubleType()),
])


def _seeds(spark):
    rows = []
    for i in range(20):
        code = "10" if i < 9 else ("9" if i < 18 else ("rare" if i == 18 else None))
        rows.append((f"k{i}", code, "Y" if i % 2 else "N", "only", float(i), 1.0 if i < 9 else None))
    return spark.createDataFrame(rows, SCHEMA)


def _fit(spark):
    cols = ["code", "flag", "solo", "BE_Location_Employee_Count", "sparse"]
    return FeatureSpec.fit(_seeds(spark), rules=RULES, profiled_columns=cols)


def test_layout(spark):
    spec = _fit(spark)
    assert "sparse" not in spec.kept_columns
    # "rare" (1 of 20 rows) collapses; the null stays null; categories sort as text, first dropped.
    assert spec.feature_names == ["BE_Location_Employee_Count", "code_9", "code_other_codes", "flag_Y"]
    assert [f.kind for f in spec.features] == ["numeric", "dummy", "dummy", "dummy"]


def test_transform_and_unseen_values(spark):
    spec = _fit(spark)
    cand = spark.createDataFrame(
        [("c1", "10", "Y", "only", 1.0, None), ("c2", "new", "N", "other", 2.0, None),
         ("c3", None, None, None, 3.0, None), ("c4", "9", "Y", "only", None, None)],
        SCHEMA,
    )
    got = {r["k"]: r["features"] for r in spec.transform(cand, ["k"]).collect()}
    assert got == {
        "c1": [1.0, 0.0, 0.0, 1.0],
        "c2": [2.0, 0.0, 1.0, 0.0],
        "c3": [3.0, 0.0, 0.0, 0.0],
    }


def test_long_form(spark):
    spec = _fit(spark)
    long = to_long(spec.transform(_seeds(spark), ["k"]), ["k"], spec.feature_names)
    assert long.count() == 20 * len(spec.feature_names)
    assert set(long.columns) == {"k", "feature", "value"}


def test_collapse_rare_and_one_hot(spark):
    from kindred.operators.features import collapse_rare, one_hot

    rows = [("10",)] * 120 + [("2",)] * 1 + [("9",)] * 75 + [(None,)] * 4
    df = spark.createDataFrame(rows, "v string")
    collapsed = collapse_rare(df, "v", 0.01, "rare_label")
    got = {r[0]: r[1] for r in collapsed.groupBy("v").count().collect()}
    assert got == {"10": 120, "rare_label": 1, "9": 75, None: 4}
    encoded = one_hot(collapsed, "v", "v_")
    assert encoded.columns == ["v", "v_9", "v_rare_label"]
    nulls = encoded.where("v IS NULL").select("v_9", "v_rare_label").distinct().collect()
    assert [tuple(r) for r in nulls] == [(0, 0)]
    single = one_hot(spark.createDataFrame([("a",), ("a",)], "v string"), "v", "v_")
    assert single.columns == ["v"]


def test_rare_values_are_not_counted_one_by_one(spark, monkeypatch):
    from kindred.operators import features

    counted = []
    plain = features.value_counts
    monkeypatch.setattr(features, "value_counts", lambda df, *a, **k: counted.append(plain(df, *a, **k)) or counted[-1])
    n = 60_000  # far more distinct values than the summary follows
    value = F.when(F.col("id") % 50 == 0, "often").when(F.col("id") % 100 == 1, "just").when(F.col("id") % 200 == 3, "rare").otherwise(F.col("id").cast("string"))
    df = spark.range(n).select(value.alias("code"))
    rule = EncodingRule("code", "code_", 0.01, "other")
    profile = features.AttributeProfile.measure(df, [rule])
    assert profile.frequent(rule) == ["just", "often"] and profile.counts["code"]["just"] == n // 100
    assert counted[0].count() <= 201
    assert FeatureSpec.from_profile(profile, [rule]).feature_names == ["code_often", "code_other"]


def test_generated_code_stays_small_with_many_features(spark, capsys):
    import re

    codes = [f"c{i:03d}" for i in range(160)]
    rows = [(f"k{i}", codes[i % 160], codes[(7 * i) % 150], "only", float(i), 1.0) for i in range(1600)]
    df = spark.createDataFrame(rows, SCHEMA)
    spec = FeatureSpec.fit(df, [EncodingRule("code", "code_", 0.001, "other"), EncodingRule("flag", "flag_")],
                           profiled_columns=["code", "flag", "BE_Location_Employee_Count"])
    assert len(spec.features) > 300
    spec.transform(df, ["k"]).explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
    got = {r["k"]: r["features"] for r in spec.transform(df, ["k"]).collect()}
    for k, code, flag, _, number, _ in rows[::97]:
        on = {"code_" + code, "flag_" + flag}
        assert got[k] == [number] + [float(name in on) for name in spec.feature_names[1:]]
