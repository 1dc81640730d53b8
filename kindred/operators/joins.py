"""Equi-joins used to link customers, enterprises and attributes.

Join strategy is left to Spark: with adaptive execution a side that turns out
small at run time is broadcast, and skewed partitions of a sort-merge join are
split. Clashing names are renamed before joining, since Spark resolves names
case-insensitively (``source`` and ``Source`` would be ambiguous).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cond(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str], null_safe: bool):
    pairs = [
        (left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]) for a, b in zip(left_on, right_on)
    ]
    return reduce(lambda x, y: x & y, pairs)


def join_composite_key(
    left: DataFrame,
    right: DataFrame,
    left_on: list[str],
    right_on: list[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on several key columns with different names; null keys never match unless ``null_safe``."""
    if len(left_on) != len(right_on):
        raise ValueError("key lists differ in length")
    clash = {c.lower() for c in left.columns} & {c.lower() for c in right.columns}
    if clash:
        raise ValueError(f"rename clashing columns before joining: {sorted(clash)}")
    return left.join(right, _cond(left, right, left_on, right_on, null_safe), how)


def join_crosswalk(df: DataFrame, crosswalk: DataFrame, from_key: str, crosswalk_from: str,
                   how: str = "left") -> DataFrame:
    """Map ``from_key`` through a one-to-many crosswalk; every crosswalk row matching a key adds a row."""
    cw = crosswalk
    if from_key != crosswalk_from:
        cw = crosswalk.withColumnRenamed(crosswalk_from, from_key)
    return df.join(cw, on=from_key, how=how)


def join_enrich(left: DataFrame, right: DataFrame, on: list[str], suffixes: tuple[str, str] = ("_x", "_y"),
                how: str = "left") -> DataFrame:
    """Left-join attributes on shared key names; other clashing names get suffixes."""
    keys = {k.lower() for k in on}
    clash = ({c.lower() for c in left.columns} & {c.lower() for c in right.columns}) - keys
    lsel = [F.col(c).alias(c + suffixes[0]) if c.lower() in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c.lower() in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on=on, how=how)


def join_row_id(left: DataFrame, right: DataFrame, id_col: str) -> DataFrame:
    """Reattach columns computed elsewhere by a shared row id."""
    return left.join(right, on=id_col, how="inner")


def semi_join_lookup(dim: DataFrame, keys: DataFrame, on: str, keys_col: str | None = None) -> DataFrame:
    """Rows of ``dim`` whose key appears in ``keys``; each ``dim`` row at most once."""
    k = keys.select(F.col(keys_col or on).alias(on)).where(F.col(on).isNotNull())
    return dim.join(k, on=on, how="left_semi")
