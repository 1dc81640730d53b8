"""Remove word passages that also begin in an earlier document, found with compressed FM-indexes.

Each shard's segments are indexed once: the Burrows-Wheeler transform of their words, kept as a
wavelet tree of packed bits. The same segments are then streamed against the index. Backward
search gives, for a place in the stream, the longest passage ending there that an earlier
document also holds (a matching statistic). Where it begins never moves back as the place moves
on, so a few places settle all those between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.passages import place_in_text, repeated_passages, suffix_ranks
from kindred.llm.text import NOT_SPACE, Block, blocks, concat_ranges, span_hashes, table, word_bounds
from kindred.session import ship_package

LENGTH = 50
GRAM = 6
SHARD_WORDS = 400_000


class WaveletTree:
    """Counts how often a symbol occurs before a place, from one packed bit a symbol and level (all nodes of a level in one row)."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros(len(ones) // 64 * 64 + 64, np.uint8)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int32)])
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """Occurrences of each symbol before each of the places."""
        found = [np.zeros(len(symbol), np.int64), *places]
        for bit, words, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            for k, at in enumerate(found):
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                found[k] = np.where(one, zeros + ones, at - ones)
        return [at - found[0] for at in found[1:]]


class FMIndex:
    """Index of word sequences, each with an owner; finds passages that a smaller owner holds."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owner: np.ndarray):
        """``symbols`` are 1 or more; 0 is put after each sequence, so no passage reaches over its end."""
        sizes = np.diff(bounds)
        text = np.insert(symbols, bounds[1:], 0)
        rank = suffix_ranks(np.unique(text, return_inverse=True)[1].astype(np.int32), 1, int(sizes.max()) + 1)[-1][1]
        order = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])  # suffixes that begin with a smaller symbol
        self.least = [np.repeat(owner, sizes + 1)[order].astype(np.int32)]  # smallest owner among 1, 2, 4, ... suffixes from each on
        while 2 ** len(self.least) <= len(text):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.width = max(len(x) for x in self.least)
        self.least = np.stack([np.pad(x, (0, self.width - len(x))) for x in self.least])

    def match_start(self, stream: np.ndarray, end: np.ndarray, floor: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Where the longest passage begins that ends at ``end``, begins at ``floor`` at the earliest and that a smaller owner holds."""
        start, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), self.width)
        todo = np.flatnonzero(start > floor)
        while len(todo):
            symbol = stream[start[todo] - 1]
            new_low, new_high = (self.smaller[symbol] + x for x in self.tree.count(symbol, low[todo], high[todo]))
            level = np.frexp(np.maximum(new_high - new_low, 1))[1] - 1
            least = np.minimum(self.least[level, np.minimum(new_low, self.width - 1)], self.least[level, np.maximum(new_high - (1 << level), 0)])
            longer = (new_high > new_low) & (least < owner[todo])
            todo = todo[longer]
            low[todo], high[todo] = new_low[longer], new_high[longer]
            start[todo] -= 1
            todo = todo[start[todo] > floor[todo]]
        return start


def earlier_windows(values: np.ndarray, bounds: np.ndarray, owner: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` words, as (sequence, start), that also stand in a sequence with a smaller owner."""
    symbols = np.unique(values, return_inverse=True)[1] + 1
    index = FMIndex(symbols, bounds, owner)
    floor = bounds[:-1]
    begins = lambda s, end: index.match_start(symbols, end, floor[s], owner[s])
    s = np.arange(len(floor))
    low, high = floor + length, bounds[1:]
    low_start, high_start = begins(s, low), begins(s, high)
    found = [(s[low - low_start >= length], low[low - low_start >= length]), (s[high - high_start >= length], high[high - high_start >= length])]
    while len(s):
        some = high - low > 1
        all_in, none_in = some & (high_start + length <= low + 1), some & (low_start + length > high - 1)
        inner = (high - low - 1)[all_in]
        found.append((np.repeat(s[all_in], inner), concat_ranges(low[all_in] + 1, inner)))
        s, low, high, low_start, high_start = (x[some & ~all_in & ~none_in] for x in (s, low, high, low_start, high_start))
        middle = (low + high) // 2
        start = begins(s, middle)
        hit = middle - start >= length
        found.append((s[hit], middle[hit]))
        s, low, high = np.tile(s, 2), np.concatenate([low, middle]), np.concatenate([middle, high])
        low_start, high_start = np.concatenate([low_start, start]), np.concatenate([start, high_start])
    segment, end = (np.concatenate(x) for x in zip(*found))
    return segment, end - length - floor[segment]


def text_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of this search: hashes of the words between white space."""
    start, end, first = word_bounds(block.data, block.bounds, NOT_SPACE)
    return span_hashes(block.data, start, end), first


def remove_earlier_words(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, n_removed and kept_words (the remaining words, joined by single spaces) of each document.

    A word goes if it is covered by ``length`` consecutive words that also begin in a document
    with a smaller key. A null text has no words. Rows with equal keys do not count as earlier.
    """
    ship_package(docs.sparkSession)
    found = repeated_passages(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), text_words, length, min(GRAM, length),
                              lambda values, bounds, owner: earlier_windows(values, bounds, owner, length), "later texts", SHARD_WORDS, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts, kept = [], []
            for raw, spans in zip(block.texts(), block.rows.column("_spans").to_pylist()):
                words = raw.split()
                counts.append(len(words))
                for start, end in reversed(place_in_text(spans or [], len(words)).tolist()):
                    del words[start:end]
                counts.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([block.rows.column("key"), pa.array(counts[::2], pa.int64()), pa.array(counts[1::2], pa.int64()), pa.array(kept, pa.string())],
                                  names=["key", "n_words", "n_removed", "kept_words"])

    return found.mapInArrow(cut, f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept_words string")


def earlier_passages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Remove 50-word passages that an earlier document holds from all documents."""
    cut = remove_earlier_words(table(spark, root, "documents"))
    return cut.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
