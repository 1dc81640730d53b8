"""Arrow-batch helpers shared by the text operators: bounded blocks, words and word hashes as NumPy arrays."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2 << 20
"""Text handled at once by one task; a longer text is a block of its own."""

# Word characters, by byte. White space is the six ASCII characters space, \t, \n, \v, \f and \r.
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[_SPACES] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Block:
    """Some rows of a batch: ``rows`` as Arrow, and the UTF-8 bytes of their texts end to end."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray  # n_rows + 1 byte positions

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            yield raw[start:end]


def blocks(batches: Iterator[pa.RecordBatch], text_col: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of at most ``limit`` bytes of text; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text_col)).cast(pa.large_string()), "")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
            yield Block(batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and per text the number of words before it (n_texts + 1 values)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word ends with its text
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for many spans at once (a polynomial hash from prefix sums).

    Equal spans have equal hashes wherever they stand. Two different spans agree with odds
    of about one in 2**64.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(_BASE, len(values))[:-1] * (values.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    return _mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(values))[start] + (end - start).astype(np.uint64))


def concat_ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[0], start[0]+1, ... (count[0] values), start[1], ...`` in one array."""
    total = int(count.sum())
    before = np.cumsum(count) - count
    return np.arange(total) - np.repeat(before - start, count)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Union of half-open spans (rows of start, end), as sorted maximal runs."""
    if not len(spans):
        return np.zeros((0, 2), np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return np.stack([spans[first, 0], reach[np.r_[first[1:] - 1, len(spans) - 1]]], axis=1)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the text tables under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
