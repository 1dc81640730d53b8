"""Column functions for identifiers, industry codes, flags and date keys.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c: Column | str, width: int = 6) -> Column:
    """Left-pad an id with '0' to ``width`` characters; longer ids are never truncated."""
    col = _col(c)
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def plain_digits(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Text of a number in plain decimal digits: no exponent, no fraction.

    Integral types cast straight to text; doubles go through ``decimal(38,0)`` so
    that ``75380100.0`` reads ``75380100`` rather than ``7.53801E7``; text loses
    a trailing fraction such as ``.0``.
    """
    col = _col(c)
    if dtype is None or isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return col.cast(T.DecimalType(38, 0)).cast("string")
    return F.substring_index(col, ".", 1)


def prefixed_key(c: Column | str, prefix: str = "A", dtype: T.DataType | None = None) -> Column:
    """Text enterprise key: ``prefix`` then the key's plain digits (123 or 123.0 give A123); null stays null."""
    return F.concat(F.lit(prefix), plain_digits(c, dtype))


def key_digits(c: Column | str, prefix: str = "A") -> Column:
    """The numeric key inside a text key of the form ``prefix`` + digits; null when malformed."""
    col = _col(c)
    pattern = "^" + prefix + "([0-9]{1,18})\\z"
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1).cast("long"))


def code_prefix(c: Column | str, n: int, dtype: T.DataType | None = None) -> Column:
    """First ``n`` characters of an industry code (SIC to 4, NAICS to 6); null stays null."""
    text = _col(c) if dtype is None or isinstance(dtype, T.StringType) else plain_digits(c, dtype)
    return F.substring(text, 1, n)


def years_since(c: Column | str, as_of_year: int = 2019) -> Column:
    """Business age in years from a first-listed year."""
    return (F.lit(as_of_year) - _col(c)).cast("double")


def case_flag(predicate: Column) -> Column:
    """1 when the predicate holds, otherwise 0 (also when it is null)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def cast_text(c: Column | str, max_len: int) -> Column:
    """Text of at most ``max_len`` characters (a ``varchar(n)`` cast that truncates)."""
    return F.substring(_col(c).cast("string"), 1, max_len)


def years_before(as_of: dt.date, years: int = 1) -> dt.date:
    """The same calendar day ``years`` earlier; 29 February falls back to 28 February."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def date_key(d: dt.date) -> int:
    """Integer ``yyyyMMdd`` key of a date."""
    return d.year * 10000 + d.month * 100 + d.day


def date_key_col(c: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date column."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def key_to_date(c: Column | str) -> Column:
    """Date of an integer ``yyyyMMdd`` key."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def trailing_cutoff(as_of: dt.date, years: int = 1) -> int:
    """Smallest date key inside the ``years`` before ``as_of`` (inclusive cut-off)."""
    return date_key(years_before(as_of, years))


def text_is(c: Column | str, value: str) -> Column:
    """Case-insensitive equality that ignores trailing spaces; null never matches."""
    return F.upper(F.rtrim(_col(c))) == F.lit(value.upper())


def text_contains(c: Column | str, fragment: str) -> Column:
    """Case-insensitive ``LIKE '%fragment%'``; null never matches."""
    return F.upper(_col(c)).contains(fragment.upper())
