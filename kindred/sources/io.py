"""Scans and sinks: Parquet and CSV tables, database queries, CSV exports.

Tables are read with declared schemas (see :mod:`kindred.sources.schemas`), so
column pruning and predicate pushdown reach the Parquet scan and no sampling
pass is needed to infer types.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.sources.schemas import SCHEMAS

# Fields of a CSV extract that stand for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                   "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.<fmt>``)."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of the prospecting workload with its declared schema."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    encoding: str = "UTF-8",
    null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV extract.

    With a schema, columns are found by their header name, in any order and letter case,
    and a file without a declared column raises ValueError; ids and codes declared as text
    keep their leading zeros. Without a schema every column is read as text. Fields equal to
    one of ``null_tokens`` are null. Quotes are escaped by doubling, as spreadsheet tools
    write them, and both CRLF and LF line ends are accepted. Fields may hold line breaks; set
    ``multi_line`` to false for files without any, so that Spark can read parts of one file
    in parallel.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("inferSchema", False)
    )
    raw = reader.csv(path)
    headers = {c.strip("\ufeff ").lower(): c for c in raw.columns}
    if schema is None:
        fields = [(c, c, T.StringType()) for c in raw.columns]
    else:
        if missing := [f.name for f in schema if f.name.lower() not in headers]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        fields = [(headers[f.name.lower()], f.name, f.dataType) for f in schema]

    def value(header: str) -> Column:
        text = F.col("`" + header.replace("`", "``") + "`")
        return F.when(~text.isin(*null_tokens), text)

    return raw.select(*[value(header).try_cast(kind).alias(name) for header, name, kind in fields])


def csv_scan_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                     schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV extract in a single-byte encoding such as ISO-8859-1 (0xE9 reads as é)."""
    return csv_scan(spark, path, schema=schema, encoding=encoding, multi_line=multi_line)


def packaged_query(name: str) -> str:
    """Text of a query shipped with the library under ``kindred/sources/sql``."""
    return resources.files("kindred.sources").joinpath("sql", name).read_text(encoding="utf-8")


def sql_source(
    spark: SparkSession,
    query: str | None = None,
    query_file: str | None = None,
    url: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load the result of a database query.

    The query text comes from ``query`` or a file. With a JDBC ``url`` the query
    runs in the database (``options`` may add ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` for a parallel read); without one it runs
    against the session catalog, where the tables are registered as views.
    """
    if query is None:
        if query_file is None:
            raise ValueError("give a query or a query file")
        with open(query_file, encoding="utf-8") as fh:
            query = fh.read()
    query = query.strip().rstrip(";")
    if url is None:
        return spark.sql(query)
    reader = spark.read.format("jdbc").option("url", url)
    opts = dict(options or {})
    if "partitionColumn" in opts:
        reader = reader.option("dbtable", f"({query}) q")
    else:
        reader = reader.option("query", query)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def csv_sink(
    df: DataFrame,
    path: str,
    index_col: str | None = None,
    quote_all: bool = False,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a headed CSV folder, with a folder for each value of ``partition_by``.

    Quotes inside values are doubled and leading and trailing spaces are kept. When
    ``index_col`` is given it must already be a column (see
    :func:`kindred.operators.windows.row_index`) and is written first.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.caseSensitive")
    conf.set("spark.sql.caseSensitive", "true")  # column names may differ only in case
    try:
        if index_col is not None:
            order = [index_col] + [c for c in df.columns if c != index_col]
            df = df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in order])
        (
            df.write.mode(mode)
            .partitionBy(*(partition_by or []))
            .option("header", True)
            .option("escape", '"')
            .option("quoteAll", quote_all)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .csv(path)
        )
    finally:
        conf.set("spark.sql.caseSensitive", before)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN with null in double columns, so counts and complete-row tests agree."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = doubles if columns is None else doubles.intersection(columns)
    return df.select(
        *[
            (F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) if c in targets else F.col(c))
            for c in df.columns
        ]
    )


def present(df: DataFrame, name: str) -> Column:
    """True when column ``name`` of ``df`` is neither null nor, for a double, NaN."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()
