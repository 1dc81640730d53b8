"""Validating loaders for the raw extracts: declared schemas, quarantined rows, normalised ids.

Each loader takes the raw rows (read from Parquet, or from CSV with the declared
schema so ids and codes stay text) and returns the usable rows together with a
quarantine of the rows it set aside, each with a reason. The ``*_job`` functions
read an extract from a path and write both results.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import zero_pad
from kindred.sources.io import csv_scan, csv_scan_encoded, nan_to_null, packaged_query, read_table, sql_source
from kindred.sources.schemas import ENTERPRISE_LINKS, FIRMOGRAPHICS, PROSPECTS, SCHEMAS, SEED_CUSTOMERS

SEED_SOURCES = ("AF", "Lubes")
DIGITS_ID = "^[0-9]{1,18}\\z"
ENTERPRISE_KEY = "^A[0-9]{1,18}\\z"


@dataclass
class Loaded:
    """Usable rows and the rows set aside (raw values plus a ``reason`` column)."""

    rows: DataFrame
    quarantine: DataFrame

    def write(self, output_dir: str, fmt: str = "parquet") -> None:
        self.rows.write.mode("overwrite").format(fmt).save(os.path.join(output_dir, "rows"))
        self.quarantine.write.mode("overwrite").format(fmt).save(os.path.join(output_dir, "quarantine"))


def _split(raw: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def load_seed_list(raw: DataFrame, sources: tuple[str, ...] = SEED_SOURCES, id_width: int = 6) -> Loaded:
    """Valid seeds (source exactly one of ``sources``, id of 1-18 ASCII digits), one row per (source, padded id).

    ``n_rows`` counts the valid input rows behind each output row; case and
    white space are never altered, so ``af`` or `` 123`` are quarantined.
    """
    reason = (
        F.when(F.col("source").isNull(), F.lit("missing source"))
        .when(~F.col("source").isin(list(sources)), F.lit("unknown source"))
        .when(F.col("sourcesystemid").isNull(), F.lit("missing id"))
        .when(~F.col("sourcesystemid").rlike(DIGITS_ID), F.lit("id is not 1 to 18 digits"))
    )
    valid, bad = _split(raw.select("source", "sourcesystemid"), reason)
    rows = valid.groupBy("source", zero_pad("sourcesystemid", id_width).alias("sourcesystemid")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return Loaded(rows, bad)


def _key_reason(col: str = "CustomerEnterpriseKey") -> Column:
    return (
        F.when(F.col(col).isNull(), F.lit("missing enterprise key"))
        .when(~F.col(col).rlike(ENTERPRISE_KEY), F.lit("enterprise key is not A followed by 1 to 18 digits"))
    )


def load_firmographics(raw: DataFrame) -> Loaded:
    """Rows with a well-formed enterprise key, every column unchanged except NaN measures become null."""
    valid, bad = _split(raw.select(*FIRMOGRAPHICS.fieldNames()), _key_reason())
    return Loaded(nan_to_null(valid), bad)


def load_prospects(raw: DataFrame) -> Loaded:
    """Candidate rows with a well-formed enterprise key; NaN measures and revenue become null."""
    valid, bad = _split(raw.select(*PROSPECTS.fieldNames()), _key_reason())
    return Loaded(nan_to_null(valid), bad)


def load_enterprise_links(raw: DataFrame) -> DataFrame:
    """Distinct (customer, enterprise) pairs with the number of input rows behind each."""
    return raw.groupBy("CustomerKey_DimCustomer", "CustomerEnterpriseKey").agg(F.count(F.lit(1)).alias("n_rows"))


def customer_dimension(spark: SparkSession, query_file: str | None = None, url: str | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """Customer key, source, id, name and phone, by the packaged query (or one read from ``query_file``).

    Without a JDBC ``url`` the query runs against the session catalog, where
    ``dim_customers`` must be a registered table or view.
    """
    query = None if query_file else packaged_query("customer_dimension.sql")
    return sql_source(spark, query=query, query_file=query_file, url=url, options=options)


# Reading raw extracts -------------------------------------------------------------------------


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read a raw extract with its declared schema: Parquet, CSV, or ISO-8859-1 CSV (``csv-latin1``).

    Set ``multi_line`` to false for CSV without line breaks inside fields, so that one file is read by many tasks.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return csv_scan(spark, path, schema=schema, multi_line=multi_line)
    if fmt == "csv-latin1":
        return csv_scan_encoded(spark, path, "ISO-8859-1", schema=schema, multi_line=multi_line)
    raise ValueError(f"unknown format {fmt!r}")


def seed_list_job(spark: SparkSession, path: str, output_dir: str, fmt: str = "csv") -> Loaded:
    """Load the seed list with ids as text, quarantine unusable rows and write both results."""
    loaded = load_seed_list(read_extract(spark, path, "seed_customers", fmt))
    loaded.write(output_dir)
    return loaded


def firmographics_job(spark: SparkSession, path: str, output_dir: str, fmt: str = "csv-latin1") -> Loaded:
    """Load the attribute extract (Latin-1 text, declared schema), quarantine bad keys, write both results."""
    loaded = load_firmographics(read_extract(spark, path, "firmographics", fmt))
    loaded.write(output_dir)
    return loaded


def prospects_job(spark: SparkSession, path: str, output_dir: str, fmt: str = "csv") -> Loaded:
    """Load the candidate list with a declared schema, quarantine bad keys and write both results."""
    loaded = load_prospects(read_extract(spark, path, "prospects", fmt))
    loaded.write(output_dir)
    return loaded


def enterprise_links_job(spark: SparkSession, path: str, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Load the crosswalk with declared integer keys and write the distinct pairs."""
    raw = read_extract(spark, path, "enterprise_links", fmt)
    links = load_enterprise_links(raw)
    links.write.mode("overwrite").parquet(output_dir)
    return links


# Jobs over a folder of Parquet tables -------------------------------------------------------


def seed_list_load_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_seed_list(read_table(spark, root, "seed_customers", SEED_CUSTOMERS)).rows


def firmographics_load_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_firmographics(read_table(spark, root, "firmographics")).rows


def prospects_load_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_prospects(read_table(spark, root, "prospects")).rows


def enterprise_links_load_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_enterprise_links(read_table(spark, root, "enterprise_links", ENTERPRISE_LINKS))


def customer_dimension_extract_from_tables(spark: SparkSession, root: str) -> DataFrame:
    read_table(spark, root, "dim_customers").createOrReplaceTempView("dim_customers")
    return customer_dimension(spark)


# Reference SQL (DuckDB dialect) --------------------------------------------------------------

SEED_LIST_LOAD_SQL = """
SELECT source, CASE WHEN length(sourcesystemid) >= 6 THEN sourcesystemid ELSE lpad(sourcesystemid, 6, '0') END
       AS sourcesystemid, count(*) AS n_rows
FROM seed_customers
WHERE source IN ('AF', 'Lubes') AND regexp_full_match(sourcesystemid, '[0-9]{1,18}')
GROUP BY ALL
"""

_NAN_FREE = {
    name: ", ".join(
        f"CASE WHEN lower(CAST({f.name} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {f.name} END AS {f.name}"
        if f.dataType.typeName() == "double" else f.name
        for f in schema.fields
    )
    for name, schema in (("firmographics", FIRMOGRAPHICS), ("prospects", PROSPECTS))
}

FIRMOGRAPHICS_LOAD_SQL = (
    f"SELECT {_NAN_FREE['firmographics']} FROM firmographics "
    "WHERE regexp_full_match(CustomerEnterpriseKey, 'A[0-9]{1,18}')"
)

PROSPECTS_LOAD_SQL = (
    f"SELECT {_NAN_FREE['prospects']} FROM prospects WHERE regexp_full_match(CustomerEnterpriseKey, 'A[0-9]{{1,18}}')"
).replace("{{", "{").replace("}}", "}")

ENTERPRISE_LINKS_LOAD_SQL = """
SELECT CustomerKey_DimCustomer, CustomerEnterpriseKey, count(*) AS n_rows FROM enterprise_links GROUP BY ALL
"""

CUSTOMER_DIMENSION_EXTRACT_SQL = "SELECT CustomerKey, Source, SourceSystemID, CustomerName, CustomerPhone FROM dim_customers"
