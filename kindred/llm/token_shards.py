"""Token ids of a corpus as flat binary shards, with constant-time access by document key.

A shard holds the ids of consecutive documents end to end, nothing else after an 8-byte
header, so a trainer can map it into memory. The index is a minimal perfect hash: keys are
dealt to segments of bounded size, and within a segment every key has a slot of its own and
no slot is empty. A slot stores a fingerprint of its key (to refuse keys that were never
stored) and the place of the ids. One lookup reads one seed, one slot and one range of ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.encoding import encoder, file_system, tokenizer_path
from kindred.llm.text import blocks, table
from kindred.session import new_run_dir, ship_package

SEGMENT_KEYS = 50_000
"""Keys that share one segment of the index, on average."""

SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_ids", "<u8"), ("start", "<u8")])
_HEADER = "<4sI"  # format name, bytes per id
_SEGMENT_HEADER = "<4sIII"  # format name, slots, buckets, unused
_DIRECT = np.uint32(1 << 31)  # a seed with this bit names the slot itself


def _publish(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    """Write a file under a name of this attempt, then move it in place: a repeated task only replaces like with like."""
    fs, root = file_system(folder)
    attempt = f"{root}/.{name}-{uuid.uuid4().hex}"
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(attempt) as out:
        for chunk in chunks:
            out.write(chunk)
    fs.move(attempt, f"{root}/{name}")


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write them as shards in ascending key order; return each document's place.

    ``end_id`` follows every document. A null text is empty, and so is only the end id. Rows
    with a null key come first. Rows with the same key stand side by side.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(F.col("key")).sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        width = 2 if own.tokenizer.get_vocab_size() <= 1 << 16 else 4
        shard, places, total = TaskContext.get().partitionId(), [], 0

        def chunks() -> Iterator[bytes]:
            nonlocal total
            yield struct.pack(_HEADER, b"ids1", width)
            for block in blocks(batches):
                ids, bounds = own.encode(block.data, block.bounds)
                ids = np.insert(ids, bounds[1:], end_id)
                sizes = np.diff(bounds) + 1
                offsets = total + np.cumsum(sizes) - sizes
                total += len(ids)
                places.append(pa.record_batch([block.rows.column(0), pa.array(np.full(len(sizes), shard)), pa.array(offsets), pa.array(sizes)],
                                              names=["key", "shard", "offset", "n_ids"]))
                yield ids.astype(f"<u{width}").tobytes()

        _publish(f"{folder}/shards", f"{shard:06d}.ids", chunks())
        yield from places

    places = ordered.mapInArrow(write, f"key {docs.schema[key].dataType.simpleString()}, shard long, offset long, n_ids long")
    places.write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")


def _slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slot that a seed gives to a key's hash."""
    mixed = (hashes ^ (seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)) % np.uint64(n)


def _buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(20)) % np.uint64(n_buckets)


def perfect_hash(hashes: np.ndarray) -> np.ndarray:
    """Seeds, one for each bucket, that give distinct hashes distinct slots from 0 to n - 1.

    Large buckets choose first, each the first seed that leads all its keys to free slots.
    Buckets of one key take what is left by naming the slot.
    """
    n = len(hashes)
    seeds = np.zeros(max(1, n // 3), np.uint32)
    bucket = _buckets(hashes, len(seeds)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(seeds))
    first = np.cumsum(sizes) - sizes
    taken = np.zeros(n, bool)
    for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())].tolist():
        own, at = hashes[order[first[b] : first[b] + sizes[b]]], 0
        while True:
            tried = np.arange(at, at + 32, dtype=np.uint32)
            slots = np.sort(_slots(own[:, None], tried[None, :], n).astype(np.int64), axis=0)
            free = ~taken[slots].any(axis=0) & (slots[1:] != slots[:-1]).all(axis=0)
            if free.any():
                k = int(free.argmax())
                taken[slots[:, k]], seeds[b] = True, tried[k]
                break
            at += 32
    single = np.flatnonzero(sizes == 1)
    seeds[single] = np.flatnonzero(~taken)[: len(single)].astype(np.uint32) | _DIRECT
    return seeds


def find_slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash; for a key that was never stored, some slot."""
    seed = seeds[_buckets(hashes, len(seeds)).astype(np.int64)]
    return np.where(seed & _DIRECT, seed & ~_DIRECT, _slots(hashes, seed, n)).astype(np.int64)


def _key_hash(key: Column | str) -> Column:
    return F.xxhash64(key)


def write_index(places: DataFrame, folder: str) -> int:
    """Build the index over the documents' places; return its number of segments.

    A repeated key is one entry, the run of all its documents. A null key has none.
    """
    spark = places.sparkSession
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = places.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    entries = places.where("key is not null").groupBy("key", "shard").agg(F.min("offset").alias("offset"), F.sum("n_ids").alias("n_ids"))
    segments = max(1, -(-places.count() // SEGMENT_KEYS))
    entries = entries.join(starts, "shard").select(
        _key_hash("key").alias("hash"), "shard", "offset", "n_ids", (F.col("shard_start") + F.col("offset")).alias("start"))

    def build(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().astype(np.uint64)
        seeds = perfect_hash(hashes)
        slots = np.zeros(len(rows), SLOT)
        at = find_slots(hashes, seeds, len(rows))
        slots["fingerprint"][at] = hashes.astype(np.uint32)
        for name in ("shard", "offset", "n_ids", "start"):
            slots[name][at] = rows[name].to_numpy()
        _publish(f"{folder}/index", f"{group[0]:06d}.mph", iter(
            [struct.pack(_SEGMENT_HEADER, b"mph1", len(rows), len(seeds), 0), seeds.astype("<u4").tobytes(), slots.tobytes()]))
        return pd.DataFrame({"segment": [group[0]], "n_keys": [len(rows)]})

    built = entries.groupBy(F.pmod("hash", F.lit(segments)).alias("segment")).applyInPandas(build, "segment long, n_keys long")
    built.write.parquet(f"{folder}/segments")
    return segments


def find(keys: DataFrame, folder: str, segments: int, key: str = "doc_id") -> DataFrame:
    """Look keys up in the index: shard, offset, n_ids and start of each one stored, nothing for the others."""
    hashed = keys.select(F.col(key).alias("key"), _key_hash(key).alias("hash")).where("key is not null")
    kind = keys.schema[key].dataType.simpleString()

    def look_up(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        fs, root = file_system(f"{folder}/index/{group[0]:06d}.mph")
        if fs.get_file_info(root).type == pa.fs.FileType.NotFound:
            return pd.DataFrame({c: [] for c in ("key", "shard", "offset", "n_ids", "start")})
        with fs.open_input_file(root) as file:
            raw = file.read()
        _, n, n_seeds, _ = struct.unpack_from(_SEGMENT_HEADER, raw)
        seeds = np.frombuffer(raw, "<u4", n_seeds, 16)
        slots = np.frombuffer(raw, SLOT, n, 16 + 4 * n_seeds)
        hashes = rows["hash"].to_numpy().astype(np.uint64)
        found = slots[find_slots(hashes, seeds, n)]
        stored = found["fingerprint"] == hashes.astype(np.uint32)
        return pd.DataFrame({"key": rows["key"][stored]} | {c: found[c][stored].astype(np.int64) for c in ("shard", "offset", "n_ids", "start")})

    grouped = hashed.groupBy(F.pmod("hash", F.lit(segments)).alias("segment"))
    return grouped.applyInPandas(look_up, f"key {kind}, shard long, offset long, n_ids long, start long")


def read_ids(found: DataFrame, folder: str) -> DataFrame:
    """Read the ids of documents that :func:`find` has placed: key, start and ids (little-endian unsigned 32 bits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                out = []
                for shard, offset, n_ids in zip(*(part.column(c).to_pylist() for c in ("shard", "offset", "n_ids"))):
                    if shard != opened:
                        fs, root = file_system(f"{folder}/shards/{shard:06d}.ids")
                        opened, file = shard, fs.open_input_file(root)
                        width = struct.unpack(_HEADER, file.read_at(8, 0))[1]
                    raw = file.read_at(n_ids * width, 8 + offset * width)
                    out.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                yield pa.record_batch([part.column("key"), part.column("start"), pa.array(out, pa.binary())], names=["key", "start", "ids"])

    by_shard = found.repartition("shard").sortWithinPartitions("shard", "offset")
    return by_shard.mapInArrow(read, f"key {found.schema['key'].dataType.simpleString()}, start long, ids binary")


def token_shards_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents as token shards, then read every one back by its key.

    One row per document: its first id's place in the whole corpus, its number of ids with
    the end id, and the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    docs, folder = table(spark, root, "documents"), new_run_dir(spark, "token-shards")
    segments = write_index(write_shards(docs, folder, tokenizer_path()), folder)
    stored = read_ids(find(docs, folder, segments), folder)
    return stored.select(F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
