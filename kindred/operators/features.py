"""Feature encoding fitted once on existing customers and applied unchanged to candidates.

:class:`FeatureSpec` captures every data-dependent decision of the encoding:
which attributes are dense enough to keep, which category values are frequent,
the order of the indicator columns and the final feature order. Fitting runs
distributed aggregations and brings back only those bounded decisions (column
counts and vocabularies); transforming is a single projection into one
``array<double>`` column, so wide layouts stay inside code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.operators.aggregates import value_counts
from kindred.operators.columns import quoted
from kindred.sources.io import present
from kindred.sources.schemas import FIRMOGRAPHIC_COLUMNS


@dataclass(frozen=True)
class EncodingRule:
    """How one categorical attribute becomes indicator columns.

    Values rarer than ``min_share`` of all rows (null rows included) are relabelled
    ``label`` before encoding; a rule without a share never collapses.
    """

    column: str
    prefix: str
    min_share: float | None = None
    label: str | None = None


# The encoded attributes in layout order: column, dummy prefix, rare share, rare label.
ENCODING_RULES: list[EncodingRule] = [
    EncodingRule("BE_ABI_Number", "abi_", 0.01, "other_abi_busiinesses"),
    EncodingRule("BE_Web_Address_URL", "web_address_", 0.01, "other_url_sites"),
    EncodingRule("BE_Metro_Micro_Indicator", "metro_ind_"),
    EncodingRule("BE_Primary_SIC_Code", "sic_codes_", 0.01, "other_sic_codes"),
    EncodingRule("BE_NAICS_Code8", "naics_codes_", 0.01, "other_naics_codes"),
    EncodingRule("BE_Location_Employment_Size_Code", "employment_size_codes_", 0.01, "other_employment_size_codes"),
    EncodingRule("BE_Location_Sales_Volume_Description", "sales_vol_desc_"),
    EncodingRule("BE_Business_Status_Code", "business_status_", 0.01, "other_business_status_codes"),
    EncodingRule("BE_Public_Private_Code", "public_private_", 0.10, "other_private_public_codes"),
    EncodingRule("BE_Asset_Size_Indicator", "asset_size_", 0.10, "other_low_asset_size_codes"),
    EncodingRule("BE_Public_Filing_Indicator", "public_filing_"),
    EncodingRule("BE_Yellow_Page_Code", "yellow_page_", 0.10, "other_yellow_page_codes"),
    EncodingRule("BE_Affluent_Neighborhood_Location_Indicator", "affluent_neighborhood_"),
    EncodingRule("BE_Big_Business_Indicator", "big_business_"),
    EncodingRule("BE_Growing_Shrinking_Indicator", "growing_shrinking_indicator_", 0.10,
                 "other_growing_shrinking_indicator_codes"),
    EncodingRule("BE_High_Income_Executive_Indicator", "high_income_"),
    EncodingRule("BE_High_Tech_Business_Indicator", "high_tech_"),
    EncodingRule("BE_Medium_Business_Entrepreneur_Indicator", "medium_business_"),
    EncodingRule("BE_Small_Business_Entrepreneur_Indicator", "small_business_"),
]
ENCODED_COLUMNS = [r.column for r in ENCODING_RULES]

NUMERIC_FEATURES = ["BE_Location_Employee_Count", "BE_Location_Sales_Volume_Actual", "BE_Square_Footage"]
AGE_SOURCE = "BE_Year_First_Appeared_in_Yellow_Pages"
AGE_FEATURE = "BE_yellow_pages_number_of_years"


def share_fraction(share: float) -> tuple[int, int]:
    """A share as an exact fraction (numerator, denominator), read from its decimal text."""
    f = Fraction(str(share))
    return f.numerator, f.denominator


def below_share(n: int, share: float, rows: int) -> bool:
    """Exactly whether ``n < share * rows`` (no binary rounding at the boundary)."""
    num, den = share_fraction(share)
    return n * den < num * rows


def below_share_col(n: Column, share: float, rows: Column | int) -> Column:
    """Column form of :func:`below_share`, in integer arithmetic."""
    num, den = share_fraction(share)
    rows_col = rows if isinstance(rows, Column) else F.lit(int(rows))
    return n.cast("long") * F.lit(den) < F.lit(num) * rows_col.cast("long")


@dataclass(frozen=True)
class AttributeProfile:
    """What a layout is decided from: rows, non-null counts per column, and counts of the values worth knowing.

    One profile serves any number of layouts, as long as no rule's share is below the one it was measured for.
    """

    rows: int
    present: dict[str, int]
    known: dict[str, int]  # non-null values of each attribute
    counts: dict[str, dict[str, int]]

    @classmethod
    def measure(cls, df: DataFrame, rules: list[EncodingRule], profiled: list[str] | None = None,
                max_categories: int | None = None) -> "AttributeProfile":
        """Profile ``df`` in two passes, without shuffling rare values.

        The first pass keeps a summary of bounded size for each attribute that has a share; it names every value
        that may be frequent. The second counts these exactly, and all values of the other attributes, whose
        vocabularies are taken to be small (``max_categories`` sets a limit beyond which that is an error).
        """
        profiled = profiled if profiled is not None else [r.column for r in rules]
        rules = [r for r in rules if r.column in profiled]
        open_, shared = [r for r in rules if not _summarised(r)], [r for r in rules if _summarised(r)]
        aggs = [F.count(F.lit(1))] + [F.count(F.when(present(df, c), 1)) for c in profiled]
        aggs += [F.count(quoted(r.column)) for r in rules] + [F.approx_count_distinct(quoted(r.column), 0.05) for r in open_]
        aggs += [_frequent_candidates(r) for r in shared]
        found = iter(df.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggs)]).first())
        rows, filled = next(found), {c: next(found) for c in profiled}
        known = {r.column: next(found) for r in rules}
        for r in open_:
            distinct = next(found)
            if max_categories is not None and distinct > max_categories:
                raise ValueError(f"about {distinct} distinct values in {r.column}, which has no rare-value rule; "
                                 "give it a share threshold before encoding")
        values = {r.column: quoted(r.column).cast("string") for r in open_}
        for r in shared:
            candidates = [x["item"] for x in next(found) or [] if x["item"] is not None]
            text = quoted(r.column).cast("string")
            values[r.column] = F.when(text.isin(candidates), text) if candidates else F.lit(None).cast("string")
        counts: dict[str, dict[str, int]] = {c: {} for c in values}
        if values:
            for r in value_counts(df.select(*[v.alias(c) for c, v in values.items()]), list(values), with_share=False).collect():
                counts[r["column"]][r["value"]] = r["n"]
        return cls(rows, filled, known, counts)

    def frequent(self, rule: EncodingRule) -> list[str]:
        """Values of the rule's attribute that are not rare, sorted."""
        counts = self.counts[rule.column]
        return sorted(v for v, n in counts.items() if rule.min_share is None or not below_share(n, rule.min_share, self.rows))


def _summarised(rule: EncodingRule) -> bool:
    """Whether a summary of a million values can tell the rule's frequent values from others."""
    return rule.min_share is not None and rule.min_share > 1e-5


def _frequent_candidates(rule: EncodingRule) -> Column:
    """Every value that a share of ``min_share`` or more of the rows has, and perhaps some that fewer have.

    The summary's counts are off by at most 3.5 rows in each ``tracked``, a twentieth of the share or less.
    """
    tracked = min(1_000_000, max(10_000, math.ceil(70 / rule.min_share)))
    top = min(100_000, math.ceil(2 / rule.min_share) + 1)
    return F.expr(f"approx_top_k(cast(`{rule.column.replace('`', '``')}` as string), {top}, {tracked})")


@dataclass(frozen=True)
class Feature:
    position: int
    feature: str
    kind: str
    source_column: str
    category: str | None = None


@dataclass
class FittedRule:
    rule: EncodingRule
    frequent: list[str]
    has_rare: bool
    categories: list[str]

    @property
    def dummies(self) -> list[str]:
        return self.categories[1:]


@dataclass
class FeatureSpec:
    """The fitted layout: kept columns, per-rule vocabularies and the ordered feature list."""

    kept_columns: list[str]
    rules: list[FittedRule]
    features: list[Feature]
    rows: int
    density: float = 0.5
    as_of_year: int = 2019
    numeric_features: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))

    # Fitting ----------------------------------------------------------------------------

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rules: list[EncodingRule] | None = None,
        density: float = 0.5,
        as_of_year: int = 2019,
        profiled_columns: list[str] | None = None,
        max_categories: int | None = None,
    ) -> "FeatureSpec":
        """Fit the layout on ``df`` (one row per modelled entity).

        What reaches the driver is one non-null count per profiled column and the vocabularies: at most
        2 / share values of an attribute with a rare-value rule, and all values of one without
        (``max_categories`` may set a limit beyond which that is an error).
        """
        rules = rules if rules is not None else ENCODING_RULES
        profiled = profiled_columns if profiled_columns is not None else FIRMOGRAPHIC_COLUMNS
        return cls.from_profile(AttributeProfile.measure(df, rules, profiled, max_categories), rules, density, as_of_year)

    @classmethod
    def from_profile(cls, profile: AttributeProfile, rules: list[EncodingRule], density: float = 0.5,
                     as_of_year: int = 2019) -> "FeatureSpec":
        """The layout that ``rules`` give for a table with this profile."""
        rows = profile.rows
        kept = [c for c, n in profile.present.items() if not below_share(n, density, rows)]
        fitted: list[FittedRule] = []
        for r in rules:
            if r.column not in kept:
                continue
            frequent = profile.frequent(r)
            has_rare = profile.known[r.column] > sum(profile.counts[r.column][v] for v in frequent)
            cats = set(frequent) | ({r.label} if has_rare and r.label is not None else set())
            fitted.append(FittedRule(r, frequent, has_rare, sorted(cats)))
        features: list[Feature] = []
        for c in NUMERIC_FEATURES:
            if c in kept:
                features.append(Feature(len(features) + 1, c, "numeric", c))
        if AGE_SOURCE in kept:
            features.append(Feature(len(features) + 1, AGE_FEATURE, "age", AGE_SOURCE))
        seen: set[str] = set()
        for fr in fitted:
            for v in fr.dummies:
                name = fr.rule.prefix + v
                if name in seen:
                    raise ValueError(f"duplicate indicator name {name!r}")
                seen.add(name)
                features.append(Feature(len(features) + 1, name, "dummy", fr.rule.column, v))
        return cls(kept, fitted, features, rows, density, as_of_year)

    # Transforming -----------------------------------------------------------------------

    @property
    def feature_names(self) -> list[str]:
        return [f.feature for f in self.features]

    @property
    def required_columns(self) -> list[str]:
        """Columns a row needs (non-null, not NaN) to be encoded."""
        out = [f.source_column for f in self.features if f.kind in ("numeric", "age")]
        return list(dict.fromkeys(out))

    def _place(self, fr: FittedRule) -> Column:
        """Place of the indicator that a row sets among those of its attribute, from 1; 0 if it sets none."""
        place = {v: i for i, v in enumerate(fr.categories)}  # the first category has no indicator
        other = place.get(fr.rule.label, 0) if fr.rule.min_share is not None and fr.rule.label is not None else 0
        value = quoted(fr.rule.column).cast("string")
        known = [x for v in fr.frequent for x in (F.lit(v), F.lit(place[v]))]
        found = F.coalesce(F.try_element_at(F.create_map(*known), value), F.lit(other)) if known else F.lit(other)
        return F.when(value.isNotNull(), found).otherwise(0)

    def complete(self, df: DataFrame, extra_required: list[str] | None = None) -> Column:
        cols = list(dict.fromkeys((extra_required or []) + self.required_columns))
        out = F.lit(True)
        for c in cols:
            out = out & present(df, c)
        return out

    def transform(self, df: DataFrame, keys: list[str], extra_required: list[str] | None = None,
                  features_col: str = "features") -> DataFrame:
        """Complete rows of ``df`` as ``keys`` plus one ``array<double>`` in layout order.

        Each attribute is looked up once for the place of its indicator, and the zeros around that are
        repeated, so the generated code does not grow with the number of categories.
        """
        numbers = [(F.lit(self.as_of_year) - quoted(f.source_column) if f.kind == "age" else quoted(f.source_column)).cast("double")
                   for f in self.features if f.kind != "dummy"]
        encoded = [fr for fr in self.rules if fr.dummies]
        rows = df.where(self.complete(df, extra_required)).select(
            *keys, F.array(*numbers).cast("array<double>").alias("_numbers"), F.array(*map(self._place, encoded)).cast("array<int>").alias("_places"))
        parts = [F.col("_numbers")]
        for i, fr in enumerate(encoded):
            at, n = F.col("_places")[i], len(fr.dummies)
            parts.append(F.when(at == 0, F.array_repeat(F.lit(0.0), n)).otherwise(
                F.concat(F.array_repeat(F.lit(0.0), at - 1), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), n - at))))
        return rows.select(*keys, F.concat(*parts).alias(features_col))

    # Describing -------------------------------------------------------------------------

    def layout_rows(self) -> list[tuple]:
        return [(f.position, f.feature, f.kind, f.source_column, f.category) for f in self.features]

    def one_hot_rows(self) -> list[tuple]:
        return [
            (fr.rule.column, v, fr.rule.prefix + v, i + 1) for fr in self.rules for i, v in enumerate(fr.dummies)
        ]


LAYOUT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("source_column", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
])

ONE_HOT_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
])


def to_long(encoded: DataFrame, keys: list[str], names: list[str], features_col: str = "features") -> DataFrame:
    """Long form of an encoded table: one row per (row, feature) with the feature's name and value."""
    name_arr = F.array(*[F.lit(n) for n in names])
    return encoded.select(*keys, F.posexplode(features_col).alias("_pos", "value")).select(
        *keys, F.element_at(name_arr, F.col("_pos") + 1).alias("feature"), "value"
    )


# Single-attribute operators ------------------------------------------------------------------


def collapse_rare(df: DataFrame, col: str, min_fraction: float, label: str, out_col: str | None = None) -> DataFrame:
    """Relabel values of ``col`` whose count is below ``min_fraction`` of all rows (nulls included).

    Null stays null. At most 2 / min_fraction values reach the driver, and rare ones are not shuffled.
    """
    rule = EncodingRule(col, "", min_fraction, label)
    frequent = AttributeProfile.measure(df, [rule]).frequent(rule)
    value = quoted(col)
    expr = F.when(value.isNull() | value.cast("string").isin(frequent), value).otherwise(F.lit(label))
    return df.withColumn(out_col or col, expr)


def one_hot(df: DataFrame, col: str, prefix: str, drop_first: bool = True, max_categories: int | None = None) -> DataFrame:
    """Add a 0/1 column ``prefix + value`` per category of ``col``, sorted as text, the first dropped.

    Null gives zeros in every indicator; a single-valued column gives none. With
    ``max_categories``, more distinct values than that are an error.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    cats = sorted(str(r[0]) for r in (values if max_categories is None else values.limit(max_categories + 1)).collect())
    if max_categories is not None and len(cats) > max_categories:
        raise ValueError(f"{col} has more than {max_categories} categories")
    keep = cats[1:] if drop_first else cats
    text = F.col(col).cast("string")
    return df.select("*", *[F.when(text == F.lit(v), 1).otherwise(0).alias(prefix + v) for v in keep])
