"""Quality scores learned from preferences: in each pair of labelled documents, the good one should score higher.

The model is Bradley-Terry: the odds that one document is preferred are the exponential of the
difference of their scores, and a score is linear in features of the text. Fitting is logistic
regression on feature differences: all labelled documents are dealt to groups, and each good one is
compared with every bad one of its group. The cut between good and bad is a quantile of the scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import NOT_SPACE, Block, blocks, span_hashes, table, word_bounds
from kindred.session import cut_lineage, recorded_copies, remove_copies, ship_package

GROUP_ROWS = 500
"""Rows of the more frequent label that are compared with the same rows of the other one."""
LEAST_RARE = 50
"""Rows of the rarer label in each group, on average; all of them, if there are fewer."""


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the text features and the ``cut``, the score where good begins."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is at the cut."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.cut, -500, 500)))


def text_features(block: Block) -> np.ndarray:
    """Per text: how common each punctuation mark, capitals, digits, line ends and repeated words are, and word length."""
    n = len(block.rows)
    bytes_ = np.zeros((n, 256))
    for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
        bytes_[i] = np.bincount(block.data[a:b], minlength=256)
    start, end, at = word_bounds(block.data, block.bounds, NOT_SPACE)
    words = span_hashes(block.data, start, end)
    of = np.repeat(np.arange(n), np.diff(at))
    again = [np.bincount(of[k:], (words[k:] == words[:-k]) & (of[k:] == of[:-k]), n) if len(words) > k else np.zeros(n) for k in (1, 2)]
    n_words = np.maximum(np.diff(at), 1)
    marks = bytes_[:, list(string.punctuation.encode())]
    capitals, digits = (bytes_[:, list(x.encode())].sum(axis=1) for x in (string.ascii_uppercase, string.digits))
    rates = np.column_stack([marks, capitals, digits, bytes_[:, 10], *again]) / n_words[:, None]
    length = np.bincount(of, end - start, n) / n_words
    return np.column_stack([np.log1p(20 * rates), np.log1p(length)])


def pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Slope and curvature of the log odds that good rows are preferred, summed over all pairs with a bad row, and the number of pairs."""
    lost = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
    slope = lost.sum(axis=1) @ good - lost.sum(axis=0) @ bad
    spread = lost * (1 - lost)
    mixed = good.T @ (spread @ bad)
    curve = (good.T * spread.sum(axis=1)) @ good + (bad.T * spread.sum(axis=0)) @ bad - mixed - mixed.T
    return slope, curve, lost.size


def comparison_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Deal rows of ``key``, ``label`` and ``features`` to groups of about ``GROUP_ROWS``: one row each, with its good and bad features.

    Every row is in a group. Rows of the rarer label are in several if need be, so that each group has some of them to compare with.
    """
    rare = min(counts, key=counts.get)
    groups = -(-max(counts.values()) // GROUP_ROWS)
    copies = min(groups, -(-LEAST_RARE * groups // counts[rare]))
    first = F.pmod(F.xxhash64("key"), F.lit(groups))
    places = F.sequence(F.lit(0), F.when(F.col("label") == rare, copies - 1).otherwise(0))
    dealt = rows.select("key", "label", "features", first.alias("first"), F.explode(places).alias("place"))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("features_hash", "ascending")])
        of = lambda label: group.filter(pc.equal(group["label"], label))["features"].combine_chunks().flatten().to_numpy().astype(np.float32).tobytes()
        return pa.table({"good": pa.array([of(1)], pa.binary()), "bad": pa.array([of(0)], pa.binary())})

    dealt = dealt.withColumn("features_hash", F.xxhash64("features"))
    return dealt.groupBy(((F.col("first") + F.col("place")) % groups).alias("group")).applyInArrow(pack, "good binary, bad binary")


def fit_weights(groups: DataFrame, scale: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights under which good rows are most likely preferred to the bad ones of their group, by Newton steps over all groups."""
    weights, size = np.zeros(len(scale)), len(scale)

    def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size + size + 1)
        for batch in batches:
            for good, bad in zip(batch.column("good").to_pylist(), batch.column("bad").to_pylist()):
                slope, curve, pairs = pair_sums(*(np.frombuffer(x, np.float32).reshape(-1, size) / scale for x in (good, bad)), weights)
                total += np.concatenate([slope, curve.ravel(), [pairs]])
        yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    for _ in range(steps):
        parts = groups.mapInArrow(lambda batches, now=weights: sums(batches, now), "total array<double>").collect()  # one row a task
        total = np.sum([r["total"] for r in parts], axis=0)
        slope, curve = total[:size] / total[-1], total[size:-1].reshape(size, size) / total[-1]
        step = np.linalg.solve(curve + penalty * np.eye(size), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6 * (1 + np.abs(weights).max()):
            break
    return weights / scale


def cut_after(scores: DataFrame, rank: int, rows: int, error: float = 1e-4) -> float:
    """The middle between the value of column ``score`` that is number ``rank`` of ``rows`` in ascending order, and the next one.

    Approximate quantiles bound the place, and only the values between them are counted one by one.
    """
    low, high = scores.approxQuantile("score", [max(0.0, rank / rows - 2 * error), min(1.0, (rank + 1) / rows + 2 * error)], error)
    below = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().toPandas().sort_values("score")
    up_to = below + near["count"].cumsum().to_numpy()
    return float(near["score"].to_numpy()[np.searchsorted(up_to, [rank, rank + 1])].mean())


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel | None:
    """Learn from all labelled documents; None if one of the labels 0 and 1 is missing.

    The cut leaves as many of them above it as are good.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(f"`{label}` in (0, 1)").select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = text_features(block).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))
            yield pa.record_batch([block.rows.column("key"), lists], names=["key", "features"])

    key_type = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    with recorded_copies() as made:
        # Features are small, so they are joined with the labels instead of the texts.
        rows = cut_lineage(texts.mapInArrow(features, f"key {key_type}, features array<float>").join(known, "key"), "quality-features")
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            remove_copies(spark, made)
            return None
        size = len(rows.select("features").first()[0])
        scale = np.array(rows.agg(*[F.stddev_pop(F.col("features")[k]) for k in range(size)]).first()) + 1e-3
        weights = fit_weights(cut_lineage(comparison_groups(rows, counts), "quality-groups"), scale)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = batch.column("features").flatten().to_numpy().reshape(-1, size)
                yield pa.record_batch([pa.array(found @ weights)], names=["score"])

        scores = cut_lineage(rows.select("features").mapInArrow(score, "score double"), "quality-scores")
        cut = cut_after(scores, counts[0], sum(counts.values()))
    remove_copies(spark, made)
    return QualityModel(weights, cut)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 added. A null text is empty. Without a model every score is 0.5."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield block.rows.append_column("score", pa.array(model.score(text_features(block))))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in names)
    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(score, f"{fields}, score double")


def fold(key: Column | str, folds: int) -> Column:
    """A row's fold from 0 to ``folds`` - 1: the CRC-32 of its key as text, modulo ``folds``; 0 for a null key."""
    return F.coalesce(F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % folds, F.lit(0))


def document_quality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from two folds of three; ``held_out`` marks the third."""
    docs = table(spark, root, "documents")
    model = fit_quality(docs, table(spark, root, "labels").where(fold("doc_id", 3) != 1))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
