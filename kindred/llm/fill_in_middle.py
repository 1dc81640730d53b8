"""Fill-in-the-middle training texts: cut a text in three and put the middle last, so that a model learns to fill gaps.

The three parts are exchanged inside one buffer. With a sentinel before each part, two neighbouring
blocks change places when each is reversed and then both together. Undoing the same exchange
restores the text exactly. Cuts and forms are drawn by a hash of seed and key, so a repeated task
draws the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import blocks, table
from kindred.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_REST = np.zeros(256, bool)  # second and later bytes of a character
_REST[0x80:0xC0] = True


@dataclass(frozen=True)
class Shares:
    """Per cent of the texts that are changed, and per cent of those that start with the suffix."""

    changed: int = 90
    suffix_first: int = 20


def swap_blocks(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let ``buffer[start:cut]`` and ``buffer[cut:end]`` change places, by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        part = buffer[a:b]
        part.reverse()
        buffer[a:b] = part


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Byte positions at which a text may be cut: at runs of the letters A-Z and a-z, and at every other character."""
    letter = _LETTER[text]
    inside = _REST[text]
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` cut at two byte positions: prefix, suffix, middle (psm) or suffix, prefix, middle (spm), each after its sentinel."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    swap_blocks(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given, or the output itself when the form is plain."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    swap_blocks(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE if form == "psm" else PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):  # the parts are in their old order again; sentinels go from the last to the first
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _draws(key, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def transform(key, text: bytes, seed: int = 1, shares: Shares = Shares()) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, characters of prefix and of middle (None if plain), and the output."""
    raw = np.frombuffer(text, np.uint8)
    starts = unit_starts(raw)
    n = len(starts)
    h1, h2, h3, h4 = _draws(key, seed)
    if not n or h3 % 100 >= shares.changed or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(starts[i]) if i < n else len(text) for i in sorted((h1 % (n + 1), h2 % (n + 1))))
    form = "spm" if h4 % 100 < shares.suffix_first else "psm"
    chars = [int(np.count_nonzero(~_REST[part])) for part in (raw[:first], raw[first:second])]
    return n, form, *chars, rearrange(text, first, second, form)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, shares: Shares = Shares()) -> DataFrame:
    """Every text with its middle moved to the end: doc_id, n (units), form, prefix_chars, middle_chars, output.

    A null text is empty. Empty texts, and texts that hold a sentinel themselves, stay plain. Cuts
    depend on the key alone, so equal rows give equal results, and a null key counts as no text.
    Other columns are left out.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            keys = block.rows.column(0)
            rows = [transform(k, t, seed, shares) for k, t in zip(keys.to_pylist(), block.texts())]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch(
                [keys, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        compute, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`fill_in_middle` with the original text put back in a column ``restored``."""
    ship_package(rows.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "output"):
            forms = block.rows.column(block.rows.schema.get_field_index("form")).to_pylist()
            texts = pa.array(map(restore, block.texts(), forms), pa.binary()).cast(pa.string())
            yield pa.record_batch([*block.rows.columns, texts], names=[*block.rows.schema.names, "restored"])

    return rows.mapInArrow(compute, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", restored string")


def fill_in_middle_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents rearranged, and of the texts rebuilt from them."""
    rows = restored(fill_in_middle(table(spark, root, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
