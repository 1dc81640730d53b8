"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Vectors are stored as Parquet blocks in the order of a Hilbert curve, so that a block holds
neighbours, with the least and greatest value of each dimension (its zone map). Interval arithmetic
on a zone map bounds the inner products of a whole block with an anchor, which shows from the small
zone maps alone which blocks the anchor's score windows must read. Anchors and blocks then meet in
tasks of bounded size, one for each chunk of anchors and range of the curve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.text import table
from kindred.session import cut_lineage, ship_package

SCALE = 256
BLOCK_ROWS = 512
SHELF_ROWS = 16_384
"""Vectors of one range of the curve: what a task reads of the candidates."""
CHUNK_ROWS = 8_192
"""Anchors that a task compares them with."""
ZONES_AT_ONCE = 4_096
_CURVE_DIMENSIONS, _CURVE_BITS = 15, 4
_FAR = 1 << 62


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (one column a dimension, values below 2**bits) on a Hilbert curve through all cells."""
    x = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):  # turn each sub-cube back into the orientation of the whole
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):  # Gray code across the dimensions
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(1, bits):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for row in x:
            index = index << 1 | row >> level & 1
    return index


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector inside each box (anchors x boxes)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _numbers(column, kind: str, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _lists(column, rows: int) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(rows, -1)


def _exact(values: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a type in which their inner products are exact: doubles (the fast way) if these suffice."""
    largest = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (values, others)]
    kind = np.float64 if largest[0] * largest[1] * values.shape[1] < 2**53 else np.int64
    return values.astype(kind), others.astype(kind)


@dataclass
class Blocks:
    """Stored vector blocks, one a row: block, shelf, low and high (the zone map), and ids, labels, anchors and vectors."""

    rows: DataFrame
    anchors: int


def store_blocks(vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> Blocks:
    """Write ``vectors`` as blocks in the order of a Hilbert curve.

    Components become whole numbers, ``floor(256 * x)``. Rows without an id, label or vector, or
    with a component that is null, not finite or 2**23 and more, are left out. Shorter vectors count as
    filled up with zeros.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2**23))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).try_cast("int")).alias("vector"))
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    spread = rows.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread")).collect()
    width = max((r["d"] for r in spread), default=0) + 1
    curve = sorted(spread, key=lambda r: (-r["spread"], r["d"]))[:_CURVE_DIMENSIONS]
    shelves = max(1, math.ceil(n / SHELF_ROWS))

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column(3)
        sizes = np.diff(np.asarray(lists.offsets))
        out = np.zeros((batch.num_rows, width), np.int32)
        out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
        return out

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch)
            cells = [(values[:, r["d"]] - r["mean"]) / (r["spread"] or 1) * 4 + 8 for r in curve]  # two deviations each way
            cells = np.clip(np.array(cells).T, 0, 2**_CURVE_BITS - 1).astype(np.int64) if cells else np.zeros((len(values), 1), np.int64)
            yield pa.record_batch([*batch.columns, pa.array(hilbert_index(cells, _CURVE_BITS))], names=[*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = matrix(batch)
            for s in range(0, batch.num_rows, BLOCK_ROWS):
                part, own = values[s : s + BLOCK_ROWS], batch.slice(s, BLOCK_ROWS)
                raw = [np.asarray(own.column(i).cast(pa.int64())).tobytes() for i in range(3)]
                row = [(shelf << 40) + at, shelf, part.min(0).tolist(), part.max(0).tolist(), *raw, part.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
                at += len(part)

    names = ["block", "shelf", "low", "high", "ids", "labels", "anchors", "vectors"]
    types = [pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 2, *[pa.binary()] * 4]
    placed = rows.mapInArrow(place, "id long, label long, anchor boolean, vector array<int>, place long")
    ordered = placed.repartitionByRange(shelves, "place", "id").sortWithinPartitions("place", "id")
    packed = ordered.mapInArrow(pack, "block long, shelf long, low array<int>, high array<int>, ids binary, labels binary, anchors binary, vectors binary")
    return Blocks(cut_lineage(packed, "vector-blocks"), n_anchors)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of hits (columns anchor, window, -score, id), the first ``k`` of each anchor and window."""
    found = found[np.lexsort(found.T[::-1])]
    new = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)] if len(found) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    return found[np.arange(len(found)) - first < k]


def _hits(scores: np.ndarray, allowed: np.ndarray, who: np.ndarray, lows: np.ndarray, highs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Allowed scores inside each window, as rows for :func:`_best`."""
    out = []
    for w in range(lows.shape[1]):
        a, r = np.nonzero(allowed & (scores >= lows[:, w, None]) & (scores <= highs[:, w, None]))
        out.append(np.stack([who[a], np.full(len(a), w), -scores[a, r].astype(np.int64), ids[r]], axis=1))
    return np.concatenate(out)


def take_anchors(store: Blocks, k: int) -> DataFrame:
    """The anchors in chunks of neighbours: place, chunk, id, label, vector, lows and highs.

    The one window (lows, highs) of each is open upwards and starts at its ``k``-th best score within its
    own block and label: a first bound on what its best matches must reach.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, chosen = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchors"))
                at = np.flatnonzero(chosen)
                values = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1)
                left, right = _exact(values[at], values)
                scores = (left @ right.T).astype(np.int64)
                scores[labels[at, None] != labels] = -_FAR
                scores[np.arange(len(at)), at] = -_FAR
                least = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(at), -_FAR)
                yield pa.record_batch(
                    [pa.array(row["block"] + at), pa.array(ids[at]), pa.array(labels[at]), pa.array([v.tobytes() for v in values[at]], pa.binary()),
                     pa.array([[int(x)] for x in least], pa.list_(pa.int64())), pa.array([[_FAR]] * len(at), pa.list_(pa.int64()))],
                    names=["place", "id", "label", "vector", "lows", "highs"])

    found = store.rows.select("block", "ids", "labels", "anchors", "vectors").mapInArrow(
        extract, "place long, id long, label long, vector binary, lows array<long>, highs array<long>")
    chunks = max(1, math.ceil(store.anchors / CHUNK_ROWS))
    return cut_lineage(found.repartitionByRange(chunks, "place").withColumn("chunk", F.spark_partition_id()), "anchors")


def search(store: Blocks, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each score window of each anchor: place, window, rank, id and score.

    ``same_label`` says whether they have the anchor's label or another one. An anchor never finds itself.
    """

    def choose(key, zones: pa.Table, own: pa.Table) -> pa.Table:
        n, boxes = own.num_rows, zones.num_rows
        needed = np.zeros(boxes, bool)
        if n and boxes:
            values = _numbers(own.column("vector"), np.int32, n).astype(np.float64)
            least, most = score_bounds(values, _lists(zones.column("low"), boxes).astype(np.float64), _lists(zones.column("high"), boxes).astype(np.float64))
            lows, highs = _lists(own.column("lows"), n), _lists(own.column("highs"), n)
            for w in range(lows.shape[1]):
                needed |= ((most >= lows[:, w, None]) & (least <= highs[:, w, None]) & (lows[:, w] <= highs[:, w])[:, None]).any(axis=0)
        chosen = zones.filter(pa.array(needed))
        return pa.table({"chunk": pa.array([key[0].as_py()] * chosen.num_rows, pa.int32()), "block": chosen.column("block"), "shelf": chosen.column("shelf")})

    def compare(key, read: pa.Table, own: pa.Table) -> pa.Table:
        n, best = own.num_rows, np.zeros((0, 4), np.int64)
        if n:
            values = _numbers(own.column("vector"), np.int32, n)
            place, label = np.asarray(own.column("place")), np.asarray(own.column("label"))
            lows, highs = _lists(own.column("lows"), n), _lists(own.column("highs"), n)
            for row in (r for batch in read.to_batches(1) for r in batch.to_pylist()):
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                least, most = (b[:, 0, None] for b in score_bounds(values.astype(np.float64), np.array([row["low"]], float), np.array([row["high"]], float)))
                who = np.flatnonzero(((most >= lows) & (least <= highs)).any(axis=1))
                left, right = _exact(values[who], np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1))
                allowed = (label[who, None] == labels) == same_label
                allowed &= place[who, None] != row["block"] + np.arange(len(ids))
                best = _best(np.concatenate([best, _hits(left @ right.T, allowed, who, lows[who], highs[who], ids)]), k)
            best[:, 0] = place[best[:, 0]]
        return pa.table([best[:, 0], best[:, 1], -best[:, 2], best[:, 3]], names=["place", "window", "score", "id"])

    n_zones = max(1, math.ceil(store.rows.count() / ZONES_AT_ONCE))
    n_chunks = max(1, math.ceil(store.anchors / CHUNK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    zones = store.rows.select("block", "shelf", "low", "high", F.pmod(F.xxhash64("block"), F.lit(n_zones)).cast("int").alias("zone"), every(n_chunks).alias("chunk"))
    asking = anchors.select("chunk", "vector", "lows", "highs", every(n_zones).alias("zone"))
    needs = zones.groupBy("chunk", "zone").cogroup(asking.groupBy("chunk", "zone")).applyInArrow(choose, "chunk int, block long, shelf long")
    needs = cut_lineage(needs, "needed-blocks")
    read = store.rows.drop("shelf", "anchors").join(needs, "block")
    asking = anchors.join(needs.select("chunk", F.col("shelf").alias("range")).distinct(), "chunk")
    found = read.groupBy("chunk", "shelf").cogroup(asking.groupBy(F.col("chunk").alias("of"), "range")).applyInArrow(compare, "place long, window long, score long, id long")
    order = Window.partitionBy("place", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best rows of other labels that score
    at most as high as the match and at least ``least_percent`` per cent of it.

    ``anchor`` is a condition that marks the anchors. Scores are inner products of the whole-number
    vectors; equal scores are ordered by id. Every row counts by itself, also one whose id or vector is repeated.
    Result: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    store = store_blocks(vectors, anchor, key, label, vector)
    anchors = take_anchors(store, positives)
    near = search(store, anchors, positives, same_label=True)
    row = F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.groupBy("place").agg(F.sort_array(F.collect_list(row)).alias("near"))
    lows = F.transform("near", lambda p: -F.floor(-p["positive_score"] * least_percent / F.lit(100)))
    windows = anchors.drop("lows", "highs").join(near, "place").withColumns({"lows": lows, "highs": F.transform("near", lambda p: p["positive_score"])})
    # An anchor with fewer matches has windows that nothing falls into.
    fill = lambda c, v: F.slice(F.concat(c, F.array_repeat(F.lit(v), positives)), 1, positives).alias(c)
    windows = cut_lineage(windows.select("place", "chunk", "id", "label", "vector", "near", fill("lows", _FAR), fill("highs", -_FAR)), "windows")
    far = search(store, windows.drop("near"), negatives, same_label=False)
    far = far.select("place", "window", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    found = windows.select("place", F.col("id").alias("anchor_id"), F.posexplode("near").alias("window", "match")).join(far, ["place", "window"])
    return found.select("anchor_id", "match.positive_id", "rank", "negative_id", "match.positive_score", "negative_score")


def hard_negatives_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings. One label in seven is moved on, so that labels are not
    told apart by the vectors alone."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, root, "embeddings").withColumn("label", shifted), F.col("vec_id") % 100 == 0)
