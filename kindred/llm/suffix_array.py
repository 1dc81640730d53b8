"""Remove long passages that the corpus holds more than once, by longest-previous-factor arrays.

In the suffix array of a shard, the suffixes that agree longest with a position stand next to
it. The nearest entry of smaller text position on either side gives the longest factor that
also begins earlier; the nearest of larger position, the longest that also begins later. A
window of ``length`` bytes is repeated if such a factor is at least that long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.passages import place_in_text, repeated_passages, suffix_ranks
from kindred.llm.text import Block, blocks, table

LENGTH = 400
GRAM = 32
SHARD_BYTES = 2 << 20
SEARCHED_BYTES = 1 << 19
"""Segments searched at once, on average: sorting is faster while its arrays stay in the processor's cache."""


def text_bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of this search: UTF-8 bytes."""
    return block.data, block.bounds


def _packed(values: np.ndarray) -> np.ndarray:
    """Eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([values, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(values), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(values)]
    return out


def _common(packed: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of suffixes a and b, as far as the levels tell."""
    size, n = np.zeros(len(a), np.int64), len(packed)
    above = 2 * levels[-1][0]
    for step, rank in reversed(levels):
        for _ in range(above // step - 1):
            x, y = a + size, b + size
            inside = (x < n) & (y < n)
            size += step * (inside & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)]))
        above = step
    x, y = np.minimum(a + size, n - 1), np.minimum(b + size, n - 1)
    differ = packed[x] ^ packed[y]
    rest = sum(((differ >> np.uint64(64 - 8 * k)) == 0).astype(np.int64) for k in range(1, 8))
    return np.minimum(size + rest, n - np.maximum(a, b))


def _nearest_smaller(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each entry of a suffix array, its common prefix with the nearest entry before it of smaller text position.

    ``common`` is each entry's common prefix with the entry before it. All entries jump at once over
    what they have passed, so few rounds are needed.
    """
    at, least = np.arange(-1, len(position) - 1), common.copy()
    todo = np.flatnonzero(at >= 0)
    while len(todo := todo[(at[todo] >= 0) & (position[np.maximum(at[todo], 0)] > position[todo])]):
        over = at[todo]
        new_at, new_least = at[over], np.minimum(least[todo], least[over])
        at[todo], least[todo] = new_at, new_least
    return np.where(at >= 0, least, 0)


def previous_factors(values: np.ndarray, begins: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position in ``begins`` (ascending): the longest factors from there that also begin at an earlier and at a later one.

    Lengths beyond ``depth`` may be cut, but not below it.
    """
    if not len(begins):
        return begins, begins
    packed = _packed(values)
    levels = suffix_ranks(np.unique(packed, return_inverse=True)[1].astype(np.int32), 8, depth)
    suffixes = begins[np.lexsort([begins, levels[-1][1][begins]])]
    common = np.concatenate([[0], _common(packed, levels, suffixes[:-1], suffixes[1:])])
    back = np.concatenate([[0], common[:0:-1]])  # of the reversed array
    out = []
    for sign in (1, -1):
        before = _nearest_smaller(sign * suffixes, common)
        after = _nearest_smaller(sign * suffixes[::-1], back)[::-1]
        factor = np.zeros(len(values), np.int64)
        factor[suffixes] = np.maximum(before, after)
        out.append(factor[begins])
    return out[0], out[1]


def repeated_bytes(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``_spans``: the byte ranges covered by ``length``-byte strings that also begin elsewhere, same text included.

    With ``keep_first``, only strings that also begin earlier (a smaller key, or before in the same
    text) count, so one copy of each stays.
    """

    def search(values: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.diff(bounds) - length + 1
        segment = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = previous_factors(values, bounds[segment] + start, length)
        again = earlier >= length if keep_first else np.maximum(earlier, later) >= length
        return segment[again], start[again]

    return repeated_passages(docs, text_bytes, length, min(GRAM, length), search, "later" if keep_first else "all", SHARD_BYTES, key, text, min(SEARCHED_BYTES, SHARD_BYTES))


def remove_repeated(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, text: str = "text", key: str = "doc_id", words: int = 0) -> DataFrame:
    """``docs`` with repeated passages cut from their texts, and n_bytes, n_removed, n_spans and kept (the remaining bytes) added.

    With ``words``, a repeated run of less than ``LENGTH`` bytes goes only if it holds so many words. In the text, a character of which only a part would go stays whole. A null text has no bytes and stays null.
    """
    found = repeated_bytes(docs, length, keep_first, key, text)
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            texts, kept, counts = [], [], []
            for raw, null, spans in zip(block.texts(), block.rows.column(text).is_null().to_pylist(), block.rows.column("_spans").to_pylist()):
                runs = place_in_text(spans or [], len(raw)).tolist()
                if words:
                    runs = [(a, b) for a, b in runs if b - a >= LENGTH or len(raw[a:b].split()) >= words]
                edges = [0, *(x for run in runs for x in run), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                whole = [0]
                for a, b in runs:  # from the start of a character to the start of a character
                    while a < b and raw[a] & 0xC0 == 0x80:
                        a += 1
                    while b > a and b < len(raw) and raw[b] & 0xC0 == 0x80:
                        b -= 1
                    whole += [a, b]
                whole.append(len(raw))
                texts.append(None if null else b"".join(raw[a:b] for a, b in zip(whole[::2], whole[1::2])).decode())
                counts.append((len(raw), len(raw) - len(kept[-1]), len(runs)))
            columns = [pa.array(texts, pa.string()) if c == text else block.rows.column(c) for c in names]
            yield pa.record_batch([*columns, *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3)), pa.array(kept, pa.binary())], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return found.select(*[F.col(f"`{c}`") for c in names], "_spans").mapInArrow(cut, f"{fields}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 400-byte string that also begins elsewhere from all documents."""
    cut = remove_repeated(table(spark, root, "documents").select("doc_id", "text"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
