"""Pack tokenised documents into fixed windows with little padding.

The histogram of piece lengths decides the plan. Shallow combinations of lengths that fill a
window are enumerated, non-negative least squares says how often to use each, the counts are
rounded down, and what is left over is packed greedily, still on the histogram. The driver
sees only that histogram, so planning costs the same for any corpus. Pieces then find their
sequence from their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.encoding import encoder, tokenizer_path
from kindred.llm.text import blocks, concat_ranges, table
from kindred.session import cut_lineage, ship_package

WINDOW = 2048
UNIT = 4
"""Lengths are planned in units of so many tokens, rounded up."""

RANKED_TOGETHER = 100_000
"""Pieces whose ranks are counted in one group."""


def cut_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1, key: str = "doc_id",
               text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts, add ``end_id`` and cut them into pieces.

    Every full window is a piece. A rest of more than half a window gives half a window and
    what remains, because short pieces leave hardly any gaps. A null text is empty and gives
    its end id alone. ``with_ids`` adds the ids themselves (little-endian unsigned 32 bits).
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for block in blocks(batches):
            ids, bounds = own.encode(block.data, block.bounds)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            halves = -(-(sizes % window) // (window // 2))
            counts = sizes // window + halves
            number = concat_ranges(np.zeros(len(counts), np.int64), counts)
            full = np.repeat(sizes // window, counts)
            start = np.minimum(number, full) * window + np.maximum(number - full, 0) * (window // 2)
            total = np.repeat(sizes, counts)
            length = np.minimum(np.where(number < full, window, window // 2), total - start)
            at = np.repeat(np.cumsum(sizes) - sizes, counts) + start
            raw = [ids[a:b].tobytes() for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = {"doc_id": block.rows.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts))), "start": pa.array(start),
                       "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(x) for x in raw], pa.int64()), "doc_tokens": pa.array(total)}
            if with_ids:
                columns["ids"] = pa.array(raw, pa.binary())
            yield pa.record_batch(columns)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


def combinations(units: int, present: np.ndarray, depth: int = 3) -> np.ndarray:
    """Up to three lengths, ascending, that sum to ``units``; unused places hold 0. Only lengths in ``present`` (a mask) count."""
    sizes = np.flatnonzero(present)
    found = [np.array([[0, 0, units]])] if present[units] else []
    pairs = sizes[(sizes <= units - sizes) & present[units - sizes]]
    found.append(np.stack([np.zeros_like(pairs), pairs, units - pairs], axis=1))
    if depth > 2:
        a, b = np.meshgrid(sizes, sizes, indexing="ij")
        a, b = a[a <= b], b[a <= b]
        c = units - a - b
        ok = c >= b
        ok[ok] = present[c[ok]]
        found.append(np.stack([a[ok], b[ok], c[ok]], axis=1))
    return np.concatenate(found).astype(np.int64)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the used lengths match the histogram.

    Accelerated projected gradient steps; each combination touches three lengths, so a step is linear in their number.
    """
    if not len(combos):
        return np.zeros(0)
    weight = (combos > 0).astype(float)
    used = np.bincount(combos.ravel(), weight.ravel(), len(histogram))
    rate = 1 / (9 * max(1.0, used[1:].max()))  # no eigenvalue is larger than nonzeros a column times nonzeros a row
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        off = np.bincount(combos.ravel(), (weight * y[:, None]).ravel(), len(histogram)) - histogram
        following = np.maximum(0, y - 3 * rate * (off[combos] * weight).sum(axis=1))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = following + (t - 1) / after * (following - x)
        x, t = following, after
    return x


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used, taking every piece of the histogram exactly once.

    ``histogram[u]`` counts the pieces of ``u`` units; its last entry is a full window.
    """
    units, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    combos = combinations(units, left > 0)
    out = []
    for combo, times in zip(combos, np.floor(repeat_counts(combos, left.astype(float))).astype(np.int64)):
        sizes, uses = np.unique(combo[combo > 0], return_counts=True)
        times = min(int(times), int((left[sizes] // uses).min()))
        if times > 0:
            left[sizes] -= times * uses
            out.append((combo[combo > 0].tolist(), times))
    while left.any():  # the largest piece first, then always the largest that fits
        rest, free, combo = left.copy(), units, []
        while len(fit := np.flatnonzero(rest[1 : free + 1])):
            size = int(fit[-1]) + 1
            n = min(int(rest[size]), free // size)
            rest[size] -= n
            free -= n * size
            combo += [size] * n
        sizes, uses = np.unique(combo, return_counts=True)
        times = int((left[sizes] // uses).min())
        left[sizes] -= times * uses
        out.append((combo, times))
    return out


def pack(pieces: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """Give each piece its sequence and its offset there; the columns of ``pieces`` stay.

    ``pieces`` needs doc_id, start and length (1 to ``window``) and is read several times.
    """
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / unit).cast("long"))
    counted = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}  # at most window / unit rows
    histogram = np.array([counted.get(u, 0) for u in range(window // unit + 1)])

    places, before, sequence = [], np.zeros(len(histogram), np.int64), 0
    for combo, times in plan(histogram):
        for slot, size in enumerate(sorted(combo, reverse=True)):
            places.append((size, before[size], sequence, slot))
            before[size] += times
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    keys = (places[:, 0] << 48) + places[:, 1]

    groups = max(1, -(-int(histogram.sum()) // RANKED_TOGETHER))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    offsets = pieces.groupBy("size", "part").agg(F.count("*").alias("n")).select(
        "size", "part", F.coalesce(F.sum("n").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    order = [c for c in ("doc_id", "start", "length", "ids_crc32") if c in pieces.columns]
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy(*order)) - 1).join(offsets, ["size", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            at = np.searchsorted(keys, (size << 48) + rank, side="right") - 1
            yield batch.append_column("sequence_id", pa.array(places[at, 2] + rank - places[at, 1])).append_column("slot", pa.array(places[at, 3]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema)
    placed = ranked.mapInArrow(place, f"{fields}, sequence_id long, slot long")
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("size", "rank", "slot")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces cut with their ids: sequence_id and ids end to end."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("ids")).select("sequence_id", F.unhex("ids").alias("ids"))


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut and pack whole documents: one row per piece."""
    pieces = cut_lineage(cut_pieces(docs, tokenizer), "pieces")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_documents(table(spark, root, "documents"), tokenizer_path())
