"""Distribute the search for long passages that occur more than once.

A window is ``length`` consecutive symbols (bytes or words) of one text. Each window is known by
the smallest hash among its short runs of symbols, its anchor, so equal windows have equal
anchors wherever they stand. Neighbouring windows with their anchor at one place form a segment. Segments whose
anchor occurs once in the corpus hold no repeated window and are dropped; of equal segments only
the first and the last are read again. What is left, a small share of the corpus, is dealt to shards
by anchor, and a search within each shard finds every repeated window. Hashes only choose what is searched.

A phrase that very many texts hold in different surroundings would give one anchor more segments
than a shard should hold. The windows of such an anchor are divided by their place around it, and
those of similar place by the symbols they all share, until each group fits (see ``divide``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.text import Block, blocks, concat_ranges, merge_spans, span_hashes
from kindred.session import cut_lineage, recorded_copies, remove_copies, ship_package

Symbols = Callable[[Block], tuple[np.ndarray, np.ndarray]]
"""Gives the symbols of a block's texts end to end and the number of symbols before each text."""

Search = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Takes symbols of segments, their bounds and owners (ascending); gives the windows to remove as (segment, start)."""


MARKED_BYTES = 1 << 17
"""Text that is cut into segments at once: small enough for the arrays made from it to stay in the processor's cache."""

FAN_OUT = 8
"""An oversized group's windows are divided by place into so many parts at a time."""


def divide(values: np.ndarray, start: np.ndarray, windows: np.ndarray, place: np.ndarray, anchor: np.ndarray, large: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Divide segments whose anchor is in ``large`` until no part's is: start, windows, place and anchor of all parts.

    ``place`` is where a segment's first anchor stands. Equal windows begin equally far before it,
    so they fall into the same part; a part's anchor is the hash of the symbols common to all
    windows that can be in it. The last parts hold one window each, hence only equal ones.
    """
    done, width = [], length - gram + 1
    while width > 1:
        over = np.isin(anchor, large)
        done.append((start[~over], windows[~over], place[~over], anchor[~over]))
        start, windows, place, width = start[over], windows[over], place[over], -(-width // FAN_OUT)
        if not len(start):
            break
        most, least = (place - start) // width, (place - start - windows + 1) // width
        count = most - least + 1
        part = concat_ranges(least, count)
        begin, end, place = np.repeat(start, count), np.repeat(start + windows, count), np.repeat(place, count)
        farthest = np.minimum((part + 1) * width - 1, length - gram)
        start = np.maximum(begin, place - farthest)
        windows = np.minimum(end, place - part * width + 1) - start
        anchor = span_hashes(values, place - part * width, place - farthest + length).view(np.int64)
    else:
        done.append((start, windows, place, anchor))
    return tuple(np.concatenate(x) for x in zip(*done))


def segments(values: np.ndarray, first: np.ndarray, length: int, gram: int, large: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Cut all windows of some texts into segments: text, start, windows, anchor and content (a hash of its symbols).

    With ``large``, only the windows with one of these anchors, in segments divided further.
    """
    n = len(values) - length + 1
    if n <= 0:
        return {c: np.zeros(0, np.int64) for c in ("text", "start", "windows", "anchor", "content")}
    at = np.arange(len(values) - gram + 1)
    grams, span, width = span_hashes(values, at, at + gram), 1, length - gram + 1
    # The low half holds the place: the first smallest run of a window is found, and each place begins a segment of its own.
    low = np.uint64((1 << 32) - 1)
    least = grams & ~low | at.astype(np.uint64)
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:n] == text[length - 1 :]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1])
    start = np.flatnonzero(begin)
    windows = np.add.reduceat(inside.astype(np.int64), start) if len(start) else start  # up to the next segment, without places between texts
    place = (least[start] & low).astype(np.int64)
    anchor = grams[place].view(np.int64)
    if large is not None:
        some = np.isin(anchor, large)
        start, windows, place, anchor = divide(values, start[some], windows[some], place[some], anchor[some], large, length, gram)
    content = span_hashes(values, start, start + windows + length - 1)
    return {"text": text[start], "start": start - first[text[start]], "windows": windows, "anchor": anchor, "content": content.view(np.int64)}


def search_repeated(search: Search, values: np.ndarray, bounds: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``search`` on the parts of the segments that can hold a repeated window: those whose windows' hashes occur again."""
    windows = np.diff(bounds) - length + 1
    segment = np.repeat(np.arange(len(windows)), windows)
    at = concat_ranges(bounds[:-1], windows)
    hashes = span_hashes(values, at, at + length)
    order = np.argsort(hashes)
    twin = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    again = np.zeros(len(at), bool)
    again[order[twin]] = again[order[twin + 1]] = True
    begin = again.copy()
    begin[1:] &= ~again[:-1] | (segment[1:] != segment[:-1])
    first = np.flatnonzero(begin)
    if not len(first):
        return first, first
    sizes = np.add.reduceat(again.astype(np.int64), first) + length - 1
    found, start = search(values[concat_ranges(at[first], sizes)], np.concatenate([[0], np.cumsum(sizes)]), owner[segment[first]])
    return segment[first][found], at[first][found] - bounds[segment[first][found]] + start


def repeated_passages(docs: DataFrame, symbols: Symbols, length: int, gram: int, search: Search, remove: str, shard_symbols: int,
                      key: str = "doc_id", text: str = "text", at_once: int | None = None) -> DataFrame:
    """``docs`` with ``_spans`` added: the symbol ranges to remove from each text, in any order, null if none.

    ``remove`` says which copies of a window go: "all", "later" (every one but the first by key
    and place) or "later texts" (those that also begin in a text with a smaller key). ``search``
    must follow the same rule, and gets ``at_once`` symbols on average (``shard_symbols`` by default, the most
    that one anchor may have). Repeated rows, with key and text, are each other's copies under "all" only.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn("_row", F.xxhash64(key, text))
    key_type = docs.schema[key].dataType.simpleString()

    def repeated_segments(large: np.ndarray | None = None) -> tuple[DataFrame, DataFrame]:
        """Segments whose anchor occurs more than once, a row for each text and content, and the distinct ones among them."""

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, limit=MARKED_BYTES):
                found = segments(*symbols(block), length, gram, large)
                # A text that repeats itself has many equal segments: they are one row with all their starts.
                order = np.lexsort([found["start"], found["content"], found["text"]])
                found = {c: x[order] for c, x in found.items()}
                fresh = np.ones(len(order), bool)
                fresh[1:] = (found["text"][1:] != found["text"][:-1]) | (found["content"][1:] != found["content"][:-1])
                first = np.flatnonzero(fresh)
                starts = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), pa.array(found["start"]))
                own = block.rows.select(["_row", "key"]).take(pa.array(found["text"][first]))
                yield pa.record_batch([*own.columns, starts, *(pa.array(found[c][first]) for c in ("windows", "anchor", "content"))],
                                      names=["_row", "key", "starts", "windows", "anchor", "content"])

        marks = docs.select("_row", F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
            mark, f"_row long, key {key_type}, starts array<long>, windows long, anchor long, content long")
        with recorded_copies() as all_segments:
            marks = cut_lineage(marks, "segments")
        repeated = marks.groupBy("anchor").agg(F.sum(F.size("starts")).alias("n")).where("n > 1").select("anchor")
        marks = cut_lineage(marks.join(repeated, "anchor", "left_semi"), "repeated-segments")
        remove_copies(docs.sparkSession, all_segments)
        copy = lambda place: F.struct("key", F.element_at("starts", place).alias("start"), "_row", "windows")
        distinct = marks.groupBy("anchor", "content").agg(F.min(copy(1)).alias("first"), F.max(copy(-1)).alias("last"))
        return marks, cut_lineage(distinct, "distinct-segments")

    whole_groups = marks, distinct = repeated_segments()
    large = np.zeros(0, np.int64)
    copies = F.array_distinct(F.array("first", "last"))
    size = F.size(copies) * (F.col("first.windows") + length - 1)
    while True:
        sizes = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(size).alias("size"))
        over = sizes.where((F.col("n") > 1) & (F.col("size") > shard_symbols)).select("anchor").toPandas()  # at most one for each full shard
        if over.empty:
            break
        large = np.union1d(large, over["anchor"].to_numpy(np.int64))
        divided = docs.sparkSession.createDataFrame(pd.DataFrame({"anchor": large}), "anchor long")
        marks, distinct = (whole.join(F.broadcast(divided), "anchor", "left_anti").unionByName(parts) for whole, parts in zip(whole_groups, repeated_segments(large)))
    shards = max(1, -(-(distinct.agg(F.sum(size)).first()[0] or 0) // (at_once or shard_symbols)))
    wanted = distinct.select("anchor", "content", F.posexplode(copies).alias("copy", "at"))
    wanted = wanted.groupBy("at._row").agg(F.collect_list(F.struct("anchor", "content", "copy", "at.start", "at.windows")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            # Of a row repeated many times, two are enough.
            row = block.rows.column("_row").to_numpy()
            needed = np.ones(len(row), bool)
            needed[2:] = (row[2:] != row[1:-1]) | (row[2:] != row[:-2])
            values, first = symbols(block)
            lists = pc.if_else(pa.array(needed), block.rows.column("wanted"), pa.scalar([], block.rows.column("wanted").type))
            item, count = lists.flatten(), lists.value_lengths().to_numpy()
            start = item.field("start").to_numpy() + np.repeat(first[:-1], count)
            end = start + item.field("windows").to_numpy() + length - 1
            owner = block.rows.column("key").take(pa.array(np.repeat(np.arange(len(count)), count)))
            yield pa.record_batch([*(item.field(c) for c in ("anchor", "content", "copy")), owner, item.field("start"), pa.array([values[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
                                  names=["anchor", "content", "copy", "key", "start", "symbols"])

    texts = docs.select("_row", F.col(key).alias("key"), F.col(text).alias("text"))
    texts = texts.join(wanted, "_row").mapInArrow(cut, f"anchor long, content long, copy int, key {key_type}, start long, symbols binary")

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        if remove != "all":
            rows = rows.drop_duplicates(["anchor", "content", "copy"])
        # Owners ascend in the order that decides which copy is the first.
        order = rows.sort_values(["key", "start", "anchor"], na_position="first", kind="stable").reset_index(drop=True)
        owner = (order["key"].ne(order["key"].shift()) & ~(order["key"].isna() & order["key"].shift().isna())).cumsum().to_numpy()
        values = np.frombuffer(b"".join(order["symbols"]), kind)
        bounds = np.concatenate([[0], np.cumsum(order["symbols"].str.len().to_numpy() // kind.itemsize)])
        segment, start = search_repeated(search, values, bounds, owner, length)
        runs = merge_spans(np.stack([bounds[segment] + start, bounds[segment] + start + 1], axis=1))
        # Windows of neighbouring segments may have merged; they are apart by length - 1 symbols, so they have not.
        segment = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        return pd.DataFrame({"anchor": order["anchor"].to_numpy()[segment], "content": order["content"].to_numpy()[segment], "copy": order["copy"].to_numpy()[segment],
                             "from": runs[:, 0] - bounds[segment], "to": runs[:, 1] - bounds[segment] + length - 1})

    kind = symbols(next(blocks(iter([pa.record_batch([pa.array(["a"])], names=["text"])]))))[0].dtype
    found = texts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(look, "anchor long, content long, copy int, from long, to long")
    of_copy = lambda k: F.collect_set(F.when(F.col("copy") == k, F.struct("from", "to")))
    found = found.groupBy("anchor", "content").agg(of_copy(0).alias("in_first"), of_copy(1).alias("in_others"))

    # What the search found in the last copy holds for all but the first.
    found = found.join(distinct.select("anchor", "content", "first"), ["anchor", "content"])
    same_text = F.col("key").eqNullSafe(F.col("first.key"))
    is_first = (lambda start: same_text) if remove == "later texts" else (lambda start: same_text & (start == F.col("first.start")))
    placed = lambda start: F.transform(F.when(is_first(start), F.col("in_first")).otherwise(F.col("in_others")), lambda s: F.struct((start + s["from"]).alias("start"), (start + s["to"]).alias("end")))
    spans = marks.join(found, ["anchor", "content"]).select("_row", F.flatten(F.transform("starts", placed)).alias("own"))
    spans = spans.where(F.size("own") > 0).groupBy("_row").agg(F.flatten(F.collect_list("own")).alias("_spans"))
    return docs.join(spans, "_row", "left").drop("_row")


def suffix_ranks(rank: np.ndarray, step: int, depth: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by more and more of their first symbols (``step`` at first), up to ``depth`` at least or until all differ.

    ``rank`` orders the suffixes by their first ``step`` symbols. Each round sorts by as many successive
    ranks from the round before as fit into one number: two at least, hence prefix doubling or faster.
    """
    n, levels = len(rank), [(step, rank)]
    while step < depth and n and (top := int(rank.max()) + 1) < n:
        bits = top.bit_length()
        times = max(2, min(63 // bits, -(-depth // step)))
        key = rank.astype(np.int64) + 1
        for k in range(1, times):
            key <<= bits
            key[: max(n - k * step, 0)] |= rank[k * step :] + 1
        order = np.argsort(key)
        key = key[order]
        new = np.empty(n, np.int32)
        new[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank, step = new, times * step
        levels.append((step, rank))
    return levels


def place_in_text(spans: list, size: int) -> np.ndarray:
    """Spans of one text, given as dictionaries, merged, ascending and inside ``size`` symbols."""
    return merge_spans(np.array([(s["start"], min(s["end"], size)) for s in spans], np.int64).reshape(-1, 2))
