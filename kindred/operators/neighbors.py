"""Exact nearest neighbours with a spatial index, so that most of the table is never compared.

Points are divided into cells by a k-d tree, whose cuts come from a bounded sample. Each point is
first compared with its own cell, which gives a distance within which its neighbours must lie. The
boxes of the other cells tell which of them can hold anything so near; only those are visited.

Rows with equal features are one point. A point needs no more than its ``k + 1`` first keys, as all
its rows are equally far from everything, so a point with very many rows costs no more than others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.session import cut_lineage, ship_package

TREE_VALUES = 100_000
"""Most numbers that describe the boxes of all cells; every task receives them."""
SAMPLE_PER_CELL = 30
DISTANCES_AT_ONCE = 2_000_000
_SLACK = 1 + 1e-9  # a box is left out only if it is farther than rounding can explain


def nearest(queries: np.ndarray, rows: np.ndarray, keys: np.ndarray, k: int,
            within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` nearest rows: index of the query, index of the row, distance.

    Equal distances are ordered by key; identical points are exactly 0 apart. ``within`` leaves out rows
    farther than a limit for each query.
    """
    order = np.argsort(keys, kind="stable")
    rows = rows[order]
    step = max(1, DISTANCES_AT_ONCE // max(1, len(rows)))
    found = []
    for s in range(0, len(queries) if len(rows) else 0, step):
        part = queries[s : s + step]
        distance = np.zeros((len(part), len(rows)))
        for d in range(rows.shape[1]):
            gap = part[:, d, None] - rows[:, d]
            distance += gap * gap
        distance = np.sqrt(distance)
        last = min(k, len(rows)) - 1
        limit = np.partition(distance, last, axis=1)[:, last]
        if within is not None:
            limit = np.minimum(limit, within[s : s + step])
        q, r = np.nonzero(distance <= limit[:, None])
        near = distance[q, r]
        by = np.lexsort([r, near, q])
        q, r, near = q[by], r[by], near[by]
        first = np.searchsorted(q, q)
        kept = np.arange(len(q)) - first < k
        found.append((q[kept] + s, order[r[kept]], near[kept]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class CellTree:
    """A k-d tree: inner nodes have a dimension and a cut, leaves a cell; ``low`` and ``high`` are the boxes of all nodes."""

    dimension: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    cell: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, cells: int) -> "CellTree":
        """Halve the sample along its widest dimension until there are ``cells`` cells, or fewer if points are equal."""
        nodes, stack, n_cells = [[-1, 0.0, [-1, -1], -1]], [(0, np.arange(len(sample)), cells)], 0
        while stack:
            node, own, wanted = stack.pop()
            part = sample[own]
            widths = np.ptp(part, axis=0) if len(own) else np.zeros(sample.shape[1])
            if wanted < 2 or not widths.any():
                nodes[node][3], n_cells = n_cells, n_cells + 1
                continue
            d = int(np.argmax(widths))
            values = np.sort(part[:, d])
            cut = values[(len(values) - 1) // 2]
            if cut == values[-1]:
                cut = values[np.searchsorted(values, cut) - 1]
            left = part[:, d] <= cut
            nodes[node][:3] = d, float(cut), [len(nodes), len(nodes) + 1]
            nodes += [[-1, 0.0, [-1, -1], -1], [-1, 0.0, [-1, -1], -1]]
            stack += [(len(nodes) - 2, own[left], wanted // 2), (len(nodes) - 1, own[~left], wanted - wanted // 2)]
        return cls(*(np.array(x) for x in zip(*nodes)))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, rows = np.zeros(len(points), int), np.arange(len(points))
        while (inner := self.dimension[node] >= 0).any():
            right = points[rows, np.maximum(self.dimension[node], 0)] > self.cut[node]
            node = np.where(inner, self.children[node, right.astype(int)], node)
        return self.cell[node]

    def set_boxes(self, boxes: dict[int, tuple[np.ndarray, np.ndarray]], width: int) -> None:
        """Take the boxes of the cells' points, and join them for the nodes above; a cell without points has none."""
        self.low, self.high = np.full((len(self.cell), width), np.inf), np.full((len(self.cell), width), -np.inf)
        for node in reversed(range(len(self.cell))):  # children come after their parents
            if self.dimension[node] < 0:
                if self.cell[node] in boxes:
                    self.low[node], self.high[node] = boxes[self.cell[node]]
            else:
                self.low[node], self.high[node] = self.low[self.children[node]].min(0), self.high[self.children[node]].max(0)

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point (its index) and a cell whose box comes as near to it as ``radius``."""
        found, stack = [(np.zeros(0, int), np.zeros(0, int))], [(0, np.arange(len(points)))]
        reach = np.square(radius) * _SLACK
        while stack:
            node, rows = stack.pop()
            if not np.isfinite(self.low[node]).all():
                continue
            gap = np.maximum(np.maximum(self.low[node] - points[rows], points[rows] - self.high[node]), 0)
            rows = rows[np.einsum("ij,ij->i", gap, gap) <= reach[rows]]
            if not len(rows):
                continue
            if self.dimension[node] < 0:
                found.append((rows, np.full(len(rows), self.cell[node])))
            else:
                stack += [(child, rows) for child in self.children[node].tolist()]
        return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in column]) if len(column) else np.zeros((0, 0))


def _exploded(points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and features of the rows that stand for each point."""
    counts = points["keys"].map(len).to_numpy()
    return np.concatenate(points["keys"].to_list()), np.repeat(_matrix(points["f"]), counts, axis=0)


def _index_points(points: DataFrame, cell_points: int, seed: int) -> tuple[DataFrame, CellTree, np.ndarray]:
    """``points`` with their block ``g``, the tree of cells, and the first block of each cell (one more at the end).

    A cell that holds more than a task should is divided into blocks by a hash.
    """
    n, width = points.agg(F.count(F.lit(1)), F.max(F.size("f"))).first()
    width = max(width or 0, 1)
    cells = max(1, min(math.ceil(n / cell_points), TREE_VALUES // width))
    share = min(1.0, SAMPLE_PER_CELL * cells / max(n, 1))
    sample = _matrix(pd.Series([r["f"] for r in points.where(F.pmod(F.xxhash64(F.lit(seed), "p"), F.lit(1 << 20)) < share * (1 << 20)).select("f").collect()]))
    tree = CellTree.grow(sample if sample.size else np.zeros((0, width)), cells)

    @F.pandas_udf("int")
    def cell(f: pd.Series) -> pd.Series:
        return pd.Series(tree.find(_matrix(f)) if len(f) else [], dtype="int32")

    placed = cut_lineage(points.withColumn("cell", cell("f")), "points")
    value = lambda i: F.get("f", i)
    edges = placed.groupBy("cell").agg(F.count(F.lit(1)), *[F.min(value(i)) for i in range(width)], *[F.max(value(i)) for i in range(width)]).collect()
    tree.set_boxes({r[0]: (np.array(r[2 : 2 + width]), np.array(r[2 + width :])) for r in edges}, width)
    blocks = np.zeros(int(tree.cell.max()) + 1, int)
    for r in edges:
        blocks[r[0]] = math.ceil(r[1] / (2 * cell_points))
    first = np.r_[0, np.cumsum(blocks)]
    start, count = (F.element_at(F.lit(x.tolist()), F.col("cell") + 1) for x in (first, np.maximum(blocks, 1)))
    return placed.withColumn("g", (start + F.pmod(F.xxhash64("p"), count)).cast("int")).drop("cell"), tree, first


def exact_neighbors(df: DataFrame, key: str, features_col: str = "features", k: int = 5, block_rows: int = 2048,
                    seed: int = 5) -> DataFrame:
    """The k nearest other rows of every row (Euclidean), exact; columns key, rank, neighbor_key, distance.

    Keys are unique and compared as text; equal distances are ordered by the neighbour's key. ``block_rows``
    is how many points a cell should hold.
    """
    ship_package(df.sparkSession)
    keyed = df.select(F.col(key).cast("string").alias("key"), F.col(features_col).alias("f"))
    first = Window.partitionBy("f").orderBy("key")
    points = keyed.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k + 1).groupBy("f").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    indexed, tree, first_block = _index_points(points.select(F.col("keys")[0].alias("p"), "f", "keys"), block_rows, seed)

    def inside(points: pd.DataFrame) -> pd.DataFrame:
        own, (keys, rows) = _matrix(points["f"]), _exploded(points)
        q, r, distance = nearest(own, rows, keys, k + 1)
        radius = np.full(len(points), np.inf)
        full = np.bincount(q, minlength=len(points)) == k + 1
        radius[full] = np.maximum.reduceat(distance, np.searchsorted(q, np.arange(len(points))))[full]
        who, cell = tree.within(own, radius)
        visits = [[] for _ in range(len(points))]
        for i, c in zip(who.tolist(), cell.tolist()):
            visits[i] += [g for g in range(first_block[c], first_block[c + 1]) if g != points["g"].iloc[0]]
        cuts = np.searchsorted(q, np.arange(1, len(points)))
        near = [[{"distance": d, "key": n} for d, n in zip(*x)] for x in zip(np.split(distance, cuts), np.split(keys[r], cuts))]
        return points.assign(near=near, radius=radius, visits=visits)[["p", "f", "keys", "near", "radius", "visits"]]

    known = cut_lineage(indexed.groupBy("g").applyInPandas(
        inside, "p string, f array<double>, keys array<string>, near array<struct<distance: double, key: string>>, radius double, visits array<int>"), "neighbours-inside")
    near = known.select("p", F.inline("near"))
    if first_block[-1] > 1:
        near = near.unionByName(_visit(indexed, known, k, 4 * block_rows))
    best = Window.partitionBy("p").orderBy("distance", "key")
    near = near.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
    near = near.groupBy("p").agg(F.sort_array(F.collect_list(F.struct("distance", "key"))).alias("near"))
    found = known.select("p", "keys", "f").join(near, "p")
    own = found.select(F.explode("keys").alias("key"), "near")
    # Rows of a point beyond those that stand for it have the same neighbours.
    crowded = found.where(F.size("keys") > k).select("f", "keys", "near")
    others = keyed.join(crowded, "f").where(~F.array_contains("keys", F.col("key"))).select("key", "near")
    return own.unionByName(others).select(
        "key", F.posexplode(F.slice(F.filter("near", lambda x: x["key"] != F.col("key")), 1, k)).alias("r", "n")
    ).select(F.col("key").alias(key), (F.col("r") + 1).alias("rank"), F.col("n.key").alias("neighbor_key"), F.col("n.distance").alias("distance"))


def _visit(indexed: DataFrame, known: DataFrame, k: int, at_once: int) -> DataFrame:
    """Neighbours that points find in other blocks (p, distance, key). A block with very many visitors is handled in parts."""
    visitors = known.select("p", "f", "radius", F.explode("visits").alias("g"))
    parts = visitors.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("parts"))
    asking = visitors.join(parts, "g").withColumn("part", F.pmod(F.xxhash64("p"), "parts").cast("int")).drop("parts")
    asked = indexed.join(parts.withColumnRenamed("g", "block"), F.col("g") == F.col("block")).select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of"), "f", "keys")

    def compare(points: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if points.empty or own.empty:
            return pd.DataFrame({"p": [], "distance": [], "key": []})
        keys, rows = _exploded(points)
        q, r, distance = nearest(_matrix(own["f"]), rows, keys, k + 1, own["radius"].to_numpy())
        return pd.DataFrame({"p": own["p"].to_numpy()[q], "distance": distance, "key": keys[r]})

    return asked.groupBy("block", "of").cogroup(asking.groupBy("g", "part")).applyInPandas(compare, "p string, distance double, key string")
