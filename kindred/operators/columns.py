"""Column-shaping operators: select, drop by name, position or prefix, drop sparse, rename.

Each returns a new DataFrame built with one ``select``, so Catalyst prunes the
unused columns right down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str):
    """Column reference that survives dots and spaces in generated names."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` in the given order; unknown names raise."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[quoted(c) for c in cols])


def drop_columns(df: DataFrame, cols: list[str], strict: bool = False) -> DataFrame:
    """Remove the named columns. With ``strict`` an unknown name raises instead of being ignored."""
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
    gone = set(cols)
    return df.select(*[quoted(c) for c in df.columns if c not in gone])


def drop_column_range(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Remove the columns at positions ``[start, stop)``."""
    gone = set(df.columns[start:stop])
    return df.select(*[quoted(c) for c in df.columns if c not in gone])


def drop_column_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove every column whose name starts with ``prefix``."""
    return df.select(*[quoted(c) for c in df.columns if not c.startswith(prefix)])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, prefix: str | None = None) -> DataFrame:
    """Rename by a name mapping, or add ``prefix`` to every name."""
    if mapping is None and prefix is None:
        return df
    out = []
    for c in df.columns:
        new = (mapping or {}).get(c, c)
        if prefix is not None:
            new = prefix + new
        out.append(quoted(c).alias(new))
    return df.select(*out)


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.5, profile=None) -> DataFrame:
    """Keep a column when its non-null (and non-NaN) count is at least ``min_fraction`` of the rows.

    ``profile`` may be a precomputed :func:`kindred.operators.aggregates.null_profile`
    result; otherwise one aggregation pass computes it.
    """
    from kindred.operators.aggregates import null_profile

    prof = profile if profile is not None else null_profile(df)
    rows = prof.select(F.max("rows")).first()[0] or 0
    keep = {r["column"] for r in prof.where(F.col("non_null") >= F.lit(min_fraction) * F.col("rows")).collect()}
    if rows == 0:
        keep = set(df.columns)
    return df.select(*[quoted(c) for c in df.columns if c in keep])
