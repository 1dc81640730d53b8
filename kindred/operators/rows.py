"""Row filters: null keys, incomplete rows, all-null rows, comparisons, lists, LIKE, date windows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.codes import trailing_cutoff
from kindred.sources.io import present


def drop_null_keys(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows whose key columns contain a null."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in subset]))


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any null or NaN in ``subset`` (all columns by default)."""
    cols = subset if subset is not None else df.columns
    if not cols:
        return df
    return df.where(reduce(lambda a, b: a & b, [present(df, c) for c in cols]))


def drop_all_null_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows where every column of ``subset`` is null."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in subset]))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate holds; a null predicate fails."""
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, list(predicates)))


def filter_in_list(df: DataFrame, col: str, values: list) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def like(col: Column | str, pattern: str, case_sensitive: bool = False, negate: bool = False) -> Column:
    """SQL ``LIKE`` (``%`` and ``_`` wildcards), case-insensitive by default as a T-SQL collation is."""
    c = F.col(col) if isinstance(col, str) else col
    test = c.like(pattern) if case_sensitive else c.ilike(pattern)
    return ~test if negate else test


def filter_like(df: DataFrame, col: str, pattern: str, negate: bool = False, case_sensitive: bool = False) -> DataFrame:
    """Keep rows matching (or, with ``negate``, not matching) a LIKE pattern; null fails both."""
    return df.where(F.coalesce(like(col, pattern, case_sensitive, negate), F.lit(False)))


def filter_trailing_years(df: DataFrame, key: str, as_of: dt.date, years: int = 1) -> DataFrame:
    """Keep rows whose integer ``yyyyMMdd`` key is on or after ``as_of`` less ``years``; no upper bound.

    The cut-off is a literal, so the comparison is pushed into the Parquet scan.
    """
    return df.where(F.col(key) >= F.lit(trailing_cutoff(as_of, years)))


def filter_compare(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of comparisons (``=``, ``<>``, ``>=`` ...); a comparison with null fails."""
    return filter_all(df, *predicates)
