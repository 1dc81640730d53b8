"""Find benchmark passages in training documents with a positional inverted index.

The index is cut by documents: each row holds the postings of one block of documents, every
word's positions in ascending order, so no common word's list is gathered in one place and a
search needs no shuffle. It is stored, and further benchmarks are searched without reading the
documents again. A search looks up the words of a benchmark window from the rarest to the most
common and keeps the places where each stands at its own offset (a phrase) or near the rarest
(a proximity match).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import ALPHANUMERIC, LOWER, Block, blocks, concat_ranges, merge_spans, span_hashes, table, word_bounds
from kindred.session import cut_lineage, ship_package

WINDOW_WORDS = 10
NEAR_WORDS = 20
PART_BYTES = 8 << 20
"""Benchmark text that is searched at once; a larger benchmark is searched in several parts."""
PLACES_AT_ONCE = 1_000_000


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the number of words before each text."""
    data = LOWER[block.data]
    start, end, first = word_bounds(data, block.bounds, ALPHANUMERIC)
    return span_hashes(data, start, end), first


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of all whole texts: a row for each block of documents.

    ids and first (where each document's words begin), terms (hashes of the distinct words,
    ascending), counts and positions (all postings, by term). A null text has no words.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=4 << 20):
            words, first = _words(block)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            parts = [first.astype("<i8"), terms, counts.astype("<u4"), order.astype("<u4")]
            yield pa.record_batch([pa.array([block.rows.column(0).to_pylist()], pa.list_(block.rows.schema.field(0).type)), *[pa.array([x.tobytes()], pa.binary()) for x in parts]],
                                  names=["ids", "first", "terms", "counts", "positions"])

    fields = f"ids array<{docs.schema[key].dataType.simpleString()}>, first binary, terms binary, counts binary, positions binary"
    return cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(index, fields), "postings")


@dataclass(frozen=True)
class Phrases:
    """Windows of benchmark items: ``words`` is a row of hashes for each, ``size`` long, of the item in ``item``."""

    words: np.ndarray
    size: np.ndarray
    item: np.ndarray


def item_phrases(texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    """All windows of ``window`` consecutive words; a shorter text with a word is one window."""
    rows, sizes, items, at = [np.zeros((0, window), np.uint64)], [], [], 0
    for block in blocks(iter([pa.record_batch([pa.array(texts, pa.string())], names=["text"])])):
        words, first = _words(block)
        n = np.diff(first)
        counts = np.where(n < window, np.minimum(n, 1), n - window + 1)
        start = concat_ranges(first[:-1], counts)
        rows.append(np.concatenate([words, np.zeros(window, np.uint64)])[start[:, None] + np.arange(window)])
        sizes.append(np.repeat(np.minimum(n, window), counts))
        items.append(np.repeat(np.arange(at, at + len(n)), counts))
        at += len(n)
    return Phrases(np.concatenate(rows), np.concatenate([np.zeros(0, int), *sizes]), np.concatenate([np.zeros(0, int), *items]))


class Postings:
    """One block of the stored index."""

    def __init__(self, first: bytes, terms: bytes, counts: bytes, positions: bytes):
        self.first = np.frombuffer(first, "<i8")
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, "<u4").astype(np.int64)
        self.before = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, "<u4").astype(np.int64)
        self.keys = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.positions

    def search(self, phrases: Phrases, slack: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places (phrase, position) where a phrase begins or, with ``slack``, where its rarest word has all the
        others at most ``slack`` words away in the same document."""
        if not len(self.terms) or not len(phrases.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        width = phrases.words.shape[1]
        used = np.arange(width) < phrases.size[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        possible = np.flatnonzero(((self.terms[term] == phrases.words) | ~used).all(axis=1))
        term, used = term[possible], used[possible]
        rarity = np.argsort(np.where(used, self.counts[term], 1 << 40), axis=1, kind="stable")
        rarest = term[np.arange(len(term)), rarity[:, 0]] if len(term) else np.zeros(0, np.int64)
        found, load = [], np.cumsum(self.counts[rarest])
        for rows in np.split(np.arange(len(rarest)), np.flatnonzero(np.diff(load // PLACES_AT_ONCE)) + 1):
            phrase = np.repeat(rows, self.counts[rarest[rows]])
            place = self.positions[concat_ranges(self.before[rarest[rows]], self.counts[rarest[rows]])]
            text = np.searchsorted(self.first, place, side="right") - 1
            low, high = self.first[text], self.first[text + 1] - 1
            if slack is None:
                place = place - rarity[phrase, 0]
                inside = (place >= low) & (place + phrases.size[possible[phrase]] - 1 <= high)
                phrase, place = phrase[inside], place[inside]
            else:
                low, high = np.maximum(low, place - slack), np.minimum(high, place + slack)
            for k in range(1, width):
                column = rarity[phrase, k]
                base = term[phrase, column] << 32
                if slack is None:
                    least = most = base + place + column
                else:
                    least, most = base + low, base + high
                at = np.minimum(np.searchsorted(self.keys, least), len(self.keys) - 1)
                ok = ~used[phrase, column] | ((self.keys[at] >= least) & (self.keys[at] <= most))
                phrase, place = phrase[ok], place[ok]
                if slack is not None:
                    low, high = low[ok], high[ok]
            found.append((possible[phrase], place))
        return tuple(np.concatenate(x) for x in zip(*found))


def search_index(index: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text", window: int = WINDOW_WORDS, slack: int = NEAR_WORDS) -> DataFrame:
    """Search all windows of ``items`` in a stored index; one row per indexed document.

    key; n_words; hits, the word spans inside windows that occur (merged, end exclusive); items
    and near_items, the numbers of the items with a phrase or proximity match, as item keys.
    """
    spark = index.sparkSession
    ship_package(spark)
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    key_type = index.schema["ids"].dataType.elementType.simpleString()
    item_type = items.schema[item_key].dataType.simpleString()

    def searched(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64(item_key, text), F.lit(parts)) == part).select(item_key, text).toPandas()  # about PART_BYTES at most
        names = rows[item_key].astype(object).where(rows[item_key].notna(), None).tolist()
        names = [int(x) if isinstance(x, float) else x for x in names]
        asked = spark.sparkContext.broadcast((item_phrases(rows[text].tolist(), window), names))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases, own = asked.value
            for batch in batches:
                for i in range(len(batch)):
                    block = Postings(*(batch.column(c)[i].as_buffer() for c in ("first", "terms", "counts", "positions")))
                    ids = batch.column("ids")[i].values
                    found, place = block.search(phrases)
                    near, near_place = block.search(phrases, slack)
                    text_of = lambda at: np.searchsorted(block.first, at, side="right") - 1
                    hits = merge_spans(np.stack([place, place + phrases.size[found]], axis=1))
                    hit_text, texts = text_of(hits[:, 0]), np.arange(len(ids) + 1)
                    # Neighbouring texts' spans may have merged: cut them where a text ends.
                    end_text = text_of(hits[:, 1] - 1) if len(hits) else hit_text
                    count = end_text - hit_text + 1
                    which = concat_ranges(hit_text, count)
                    hits = np.stack([np.maximum(np.repeat(hits[:, 0], count), block.first[which]), np.minimum(np.repeat(hits[:, 1], count), block.first[which + 1])], axis=1) - block.first[which][:, None]
                    whole = hits[:, 1] > hits[:, 0]
                    hits, which = hits[whole], which[whole]
                    spans = pa.ListArray.from_arrays(np.searchsorted(which, texts).astype(np.int32), pa.StructArray.from_arrays([pa.array(hits[:, 0]), pa.array(hits[:, 1])], names=["start", "end"]))

                    def named(phrase: np.ndarray, at: np.ndarray) -> pa.Array:
                        pairs = np.unique(np.stack([text_of(at), phrases.item[phrase]], axis=1), axis=0)
                        return pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], texts).astype(np.int32), pa.array([own[k] for k in pairs[:, 1].tolist()], items_arrow))

                    yield pa.record_batch([ids, pa.array(np.diff(block.first)), spans, named(found, place), named(near, near_place)], names=["key", "n_words", "hits", "items", "near_items"])

        items_arrow = pa.int64() if item_type in ("bigint", "int") else pa.string()
        kind = "bigint" if item_type in ("bigint", "int") else "string"
        return index.mapInArrow(search, f"key {key_type}, n_words long, hits array<struct<start:long,end:long>>, items array<{kind}>, near_items array<{kind}>")

    found = searched(0)
    if parts > 1:
        for part in range(1, parts):
            found = found.union(searched(part))
        gather = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
        found = found.groupBy("key", "n_words").agg(gather("hits").alias("hits"), gather("items").alias("items"), gather("near_items").alias("near_items"))
    return found


def covered(spans: Column | str) -> Column:
    """Number of places inside an array of spans, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    add = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).cast("long").alias("n"), F.greatest(a["reach"], s["end"]).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, add, lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each document: words hit, items found, and whether the document is contaminated."""
    found = search_index(build_index(docs), benchmark)
    names = F.array_join(F.array_sort(F.transform(F.array_distinct("items"), lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("key").alias("doc_id"), "n_words", covered("hits").alias("n_hit"), F.size(F.array_distinct("items")).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"))


def contamination_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Search every benchmark item in all documents."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
