"""Quality rules from text statistics, with a robust test for documents unlike the rest of their source.

Everything is DataFrame functions. Centre and covariance come from the minimum covariance
determinant method: they are estimated again and again on the half of a group's rows nearest to
the last estimate, and at last on all rows that fit it, so junk does not shift the standard by
which it is judged. Rows with equal statistics count once, however often a text was copied.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import table
from kindred.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of whole texts added; a null text has no words.

    n_words; word_chars, the characters in words; n_symbols, those of ``#*$%&|<>``; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words inside a three-word
    sequence that the text holds twice or more.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(*others, body.alias("_text"), F.filter(F.split(body, SPACE), lambda w: w != "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    word = lambda i: F.get("_words", i)
    triples = F.when(F.size("_words") > 3, F.transform(F.slice("_words", 3, F.size("_words")), lambda w, i: F.xxhash64(word(i), word(i + 1), w)))
    rows = rows.select(
        *others, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), triples.alias("_triples"))
    # Texts without a repeated triple, most of them, stop here; in the others equal triples are found by sorting.
    repeats = F.size(F.array_distinct("_triples")) < F.size("_triples")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.drop("_triples")
    twin = lambda x, k: F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False))
    found = F.filter("_sorted", lambda x, k: F.when(k > 0, twin(x, k - 1)).otherwise(False) | twin(x, k + 1))
    rows = rows.withColumn("_at", F.sort_array(F.transform(found, lambda x: x["i"]))).drop("_sorted")
    covered = F.transform("_at", lambda p, k: F.when(k > 0, F.least(F.lit(3), p - F.get("_at", k - 1))).otherwise(3))
    return rows.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
    }).drop("_lines", "_at")


@dataclass(frozen=True)
class Feature:
    """A transformed statistic. ``spread`` is the least standard deviation it is taken to have, so that a
    statistic which hardly varies in a group does not make every small difference an outlier."""

    value: Column
    spread: float


def standard_features() -> list[Feature]:
    """Word length, symbols, repeated lines and repeated word sequences, in relation to the number of words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Feature(F.log((F.col("word_chars") + 1) / words), 0.06),
        Feature(F.log1p(5 * F.col("n_symbols") / words), 0.08),
        Feature(F.log1p(10 * F.col("n_dup_lines") / words), 0.08),
        Feature(F.col("n_repeat_words") / words, 0.08),
    ]


def chi_square(quantile: float, freedom: int) -> float:
    """A quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(quantile) * part**0.5) ** 3


def _inverse(frame: DataFrame, p: int) -> DataFrame:
    """Replace the positive definite matrix in columns k_i_j by its inverse, one pivot at a time."""
    for k in range(p):
        pivot, at = F.col(f"k_{k}_{k}"), lambda i, j: F.col(f"k_{i}_{j}")
        swept = {}
        for i in range(p):
            for j in range(p):
                value = at(i, j) - at(i, k) * at(k, j) / pivot
                if i == k or j == k:
                    value = at(i, j) / pivot * (-1 if j == k else 1)
                swept[f"k_{i}_{j}"] = 1 / pivot if i == j == k else value
        frame = frame.withColumns(swept)
    return frame


def outlier_distance(rows: DataFrame, features: list[Feature], by: list[str], steps: int = 4, core: float = 0.5) -> DataFrame:
    """``rows`` with ``distance`` added: the squared Mahalanobis distance from its group's robust centre.

    ``rows`` is read several times. Nulls in ``by`` form groups of their own. Distances are scaled
    so that a group's median is that of normal data, or less where the least spreads hold.
    """
    p, index = len(features), range(len(features))
    values = rows.select(*[F.col(c).alias(f"g_{i}") for i, c in enumerate(by)], *[f.value.alias(f"x_{i}") for i, f in enumerate(features)])
    values = cut_lineage(values.distinct(), "distinct-statistics")
    groups = [f"g_{i}" for i in range(len(by))]

    def joined(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
        right = right.withColumnsRenamed({g: f"_{g}" for g in groups})
        on = [F.col(a).eqNullSafe(F.col(f"_{g}")) for a, g in zip(names, groups)]
        return left.join(right, on, "left").drop(*[f"_{g}" for g in groups])

    def distance(value: list[Column]) -> Column:
        off = [v - F.col(f"m_{i}") for i, v in enumerate(value)]
        return sum((F.col(f"k_{i}_{j}") * off[i] * off[j] for i in index for j in index), F.lit(0.0))

    start = {f"m_{i}": F.percentile_approx(f"x_{i}", 0.5, 10_000) for i in index}
    start |= {f"k_{i}_{j}": F.lit(1 / features[i].spread ** 2 if i == j else 0.0) for i in index for j in index}
    estimate = cut_lineage(values.groupBy(*groups).agg(*[c.alias(n) for n, c in start.items()]), "centre")
    plain = distance([F.col(f"x_{i}") for i in index])
    scale = lambda median: F.greatest(F.lit(1.0), median / chi_square(0.5, p))
    nearest = F.percentile_approx("d", core, 10_000)
    fitting = scale(F.percentile_approx("d", 0.5, 10_000)) * chi_square(0.975, p)
    for limit in [nearest] * steps + [fitting]:
        near = joined(values, estimate, groups).withColumn("d", plain).select(*groups, *[f"x_{i}" for i in index], "d")
        limits = near.groupBy(*groups).agg(limit.alias("limit"))
        kept = joined(near, limits, groups).where("d <= limit").groupBy(*groups).agg(
            *[F.avg(f"x_{i}").alias(f"m_{i}") for i in index],
            *[(F.covar_pop(f"x_{i}", f"x_{j}") + F.lit(features[i].spread ** 2 if i == j else 0.0)).alias(f"k_{i}_{j}") for i in index for j in index])
        estimate = cut_lineage(_inverse(kept, p), "centre")
    median = joined(values, estimate, groups).groupBy(*groups).agg(F.percentile_approx(plain, 0.5, 10_000).alias("median"))
    estimate = joined(estimate, median, groups).withColumn("scale", scale(F.col("median")))
    out = joined(rows, estimate, by).withColumn("distance", distance([f.value for f in features]) / F.col("scale"))
    return out.select(*rows.columns, "distance")


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source"), quantile: float = 0.9999) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed`` for texts too short or too repetitive, ``kept`` for the rest
    unless their statistics are outliers among the documents of the same language and source."""
    rows = text_statistics(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), *by))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = cut_lineage(rows.withColumn("base_failed", failed), "statistics")
    features = standard_features()
    judged = outlier_distance(rows.where("not base_failed"), features, list(by))
    judged = judged.withColumn("kept", F.col("distance") <= chi_square(quantile, len(features)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "kept", "distance").union(rows.where("base_failed").select(*columns, F.lit(False), F.lit(None).cast("double")))


def quality_rules_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_rules(table(spark, root, "documents"))
