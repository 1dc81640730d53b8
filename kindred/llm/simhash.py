"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked where few bits differ.

Two fingerprints that differ in at most ``distance`` bits agree in at least one block when the
64 bits are cut into ``distance + 1`` blocks, so each fingerprint goes to one bucket for each
block. Within buckets a binary trie of the fingerprints is joined with itself: pairs of nodes
go down together, add up the bits in which they differ and are dropped beyond ``distance``.
Pairs whose fingerprints are all known to belong together are dropped as well, so a dense
cluster costs its size and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import blocks, concat_ranges, table
from kindred.operators.components import connected_components
from kindred.session import cut_lineage, ship_package

SHINGLE_WORDS = 4
DISTANCE = 4
GROUP_ROWS = 100_000
"""Fingerprints whose buckets one task joins at once, on average."""
PAIRS_AT_ONCE = 200_000


def text_fingerprints(texts: Iterator[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 if it is set in over half the hashes of the text's shingles."""
    import xxhash

    words = [t.lower().split() for t in texts]  # on bytes, lower() changes A-Z only
    n = np.array([len(w) for w in words], np.int64)
    joined = b" ".join([b" ".join(w) for w in words if w])
    sizes = np.fromiter((len(x) for w in words for x in w), np.int64, int(n.sum()))
    end = np.cumsum(sizes + 1) - 1
    counts = np.where(n < shingle, np.minimum(n, 1), n - shingle + 1)
    first = concat_ranges(np.cumsum(n) - n, counts)
    last = first + np.repeat(np.minimum(n, shingle), counts) - 1
    spans = map(slice, (end - sizes)[first].tolist(), end[last].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, len(first))
    out = np.zeros(len(words), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        full = counts > 0
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every whole text; without words it is 0."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = text_fingerprints(block.texts(), shingle)
            yield pa.record_batch([block.rows.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        compute, f"doc_id {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the rows linked by (a, b) one label, the smallest of their rows."""
    while len(a):
        la, lb = label[a], label[b]
        open_ = la != lb
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label = up
    return label


def trie_self_join(bucket: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For rows sorted by (bucket, print): the first row that each is linked to, directly or by others of its bucket."""
    n = len(prints)
    label = np.arange(n)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((64, n + 1), np.int32)  # by depth: rows before this one with the bit set
    np.cumsum(bits.T, axis=1, out=ones[:, 1:])
    edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    # A pair of trie nodes: two ranges of rows that share their leading bits each, and the bits in which they differ so far.
    stack = [(0, np.stack([edge[:-1], edge[1:], edge[:-1], edge[1:], np.zeros(len(edge) - 1, np.int64)]))]
    changes = np.arange(n)
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, off = pairs
        together = (label[a] == label[b]) & (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
        a, a_end, b, b_end, off = pairs = pairs[:, ~together]
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
            if near.any():
                label = _unite(label, x[near], y[near])
                changes = np.r_[0, np.cumsum(label[1:] != label[:-1])]
            a, a_end, b, b_end, off = pairs = pairs[:, ~single]
        if not pairs.size or depth == 64:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        a_mid = a_end - (ones[depth, a_end] - ones[depth, a])
        b_mid = b_end - (ones[depth, b_end] - ones[depth, b])
        crossed = a != b  # of a node with itself, the two mixed pairs are the same
        children = [np.stack([a, a_mid, b, b_mid, off]), np.stack([a_mid, a_end, b_mid, b_end, off]), np.stack([a, a_mid, b_mid, b_end, off + 1]),
                    np.stack([a_mid, a_end, b, b_mid, off + 1])[:, crossed]]
        below = np.concatenate(children, axis=1)
        stack.append((depth + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]))
    return label


def near_links(prints: DataFrame, distance: int = DISTANCE, n_blocks: int | None = None) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``distance`` bits would.

    With more blocks, buckets agree in more of them and are smaller, for more copies of each
    fingerprint: ``distance + 1`` suits up to a billion fingerprints, one more suits more.
    """
    ship_package(prints.sparkSession)
    n_blocks = n_blocks or distance + 1
    cuts = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen) for chosen in combinations(range(n_blocks), n_blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = max(1, prints.count() * len(masks) // GROUP_ROWS)
    copies = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("block", "bits"))
    copies = copies.select("fingerprint", F.xxhash64("block", "bits").alias("bucket"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, own = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort([own, bucket])
        own = own[order]
        label = trie_self_join(bucket[order], own, distance)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": own[linked].view(np.int64), "b": own[label[linked]].view(np.int64)})

    return copies.groupBy(F.pmod("bucket", F.lit(groups))).applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of the document's group.

    Exact copies share a fingerprint and are linked as one. Texts without words share
    fingerprint 0. A row with a null key counts for links, but never names a group.
    """
    rows = cut_lineage(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, root, "documents"))
