"""Contact-list jobs: standardise the customer dimension for a mailing list and export it.

Cleaning order matters and follows the export it feeds: split the postal code,
abbreviate states and countries, infer a missing country from a US state,
title-case names, addresses and cities, turn blanks into nulls, drop rows with no
usable contact field, fill the remaining gaps with a sentinel, format phones,
and finally wrap values so spreadsheets keep leading zeros. All of it is one
projection and one filter, so it runs inside a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.contact import (
    US_STATE_CODES,
    blank_to_null,
    country_code,
    fill_missing,
    format_phone,
    infer_country,
    is_whitespace_only,
    spreadsheet_text,
    state_code,
    title_case,
    zip4,
    zip_code,
)
from kindred.operators.rows import drop_all_null_rows
from kindred.operators.windows import row_index
from kindred.sources.io import csv_sink, read_table

CONTACT_FIELDS = ["MailingAddress", "MailingAddress2", "MailingCity", "MailingState", "CustomerPhone"]
CLEAN_COLUMNS = [
    "CustomerKey", "Source", "SourceSystemID", "CustomerName", "CustomerPhone", "MailingAddress",
    "MailingAddress2", "MailingCity", "MailingState", "MailingCountry", "ZipCode", "Zip4",
]
QUALITY_COLUMNS = [
    "CustomerName", "CustomerPhone", "MailingAddress", "MailingAddress2", "MailingCity", "MailingState",
    "MailingPostalCode", "MailingCountry",
]


def postal_code_split(dim: DataFrame) -> DataFrame:
    """ZipCode (text before the first '-') and Zip4 (text up to the second '-') per customer."""
    return dim.select("CustomerKey", zip_code("MailingPostalCode").alias("ZipCode"), zip4("MailingPostalCode").alias("Zip4"))


def _standard_state() -> Column:
    return state_code("MailingState")


def _standard_country() -> Column:
    return infer_country(blank_to_null(country_code("MailingCountry")), _standard_state())


def state_country_standardize(dim: DataFrame) -> DataFrame:
    """Two-letter state codes and three-letter country codes, with USA inferred from a US state."""
    return dim.select("CustomerKey", _standard_state().alias("MailingState"), _standard_country().alias("MailingCountry"))


def title_case_names(dim: DataFrame) -> DataFrame:
    """Title-cased customer name, street address and city."""
    return dim.select(
        "CustomerKey",
        title_case("CustomerName").alias("CustomerName"),
        title_case("MailingAddress").alias("MailingAddress"),
        title_case("MailingCity").alias("MailingCity"),
    )


def phone_standardize(dim: DataFrame) -> DataFrame:
    """Hyphenated phone numbers, with sentinels for missing and short numbers."""
    return dim.select("CustomerKey", format_phone("CustomerPhone").alias("CustomerPhone"))


def contactable_customers(dim: DataFrame) -> DataFrame:
    """Customers with at least one address line, city, state or phone that is not null or ''."""
    usable = dim.select("CustomerKey", *[blank_to_null(c).alias(c) for c in CONTACT_FIELDS])
    return drop_all_null_rows(usable, CONTACT_FIELDS).select("CustomerKey")


def clean_contacts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standardise customer-dimension rows into clean contact rows.

    ``keep`` names extra leading columns passed through unchanged (for example a
    score). Rows whose five contact fields are all null or '' are dropped; other
    gaps read ``Not Available``; the phone is formatted last.
    """
    keep = keep or []
    standard = df.select(
        *keep,
        "CustomerKey",
        "Source",
        "SourceSystemID",
        title_case("CustomerName").alias("CustomerName"),
        blank_to_null("CustomerPhone").alias("CustomerPhone"),
        blank_to_null(title_case("MailingAddress")).alias("MailingAddress"),
        blank_to_null("MailingAddress2").alias("MailingAddress2"),
        blank_to_null(title_case("MailingCity")).alias("MailingCity"),
        blank_to_null(_standard_state()).alias("MailingState"),
        _standard_country().alias("MailingCountry"),
        zip_code("MailingPostalCode").alias("ZipCode"),
        zip4("MailingPostalCode").alias("Zip4"),
    )
    kept = drop_all_null_rows(standard, CONTACT_FIELDS)
    return kept.select(
        *keep,
        "CustomerKey",
        *[
            (format_phone(fill_missing(c)) if c == "CustomerPhone" else fill_missing(c)).alias(c)
            for c in CLEAN_COLUMNS[1:]
        ],
    )


def customer_contact_cleanup(dim: DataFrame) -> DataFrame:
    """The whole customer dimension as a clean contact table (one row per contactable customer)."""
    return clean_contacts(dim)


def spreadsheet_safe(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Wrap every column but ``exclude`` as ="value" (inner quotes doubled)."""
    exclude = set(exclude or [])
    return df.select(*[F.col(c) if c in exclude else spreadsheet_text(c).alias(c) for c in df.columns])


def spreadsheet_safe_export(clean: DataFrame) -> DataFrame:
    """The clean contact table rendered so spreadsheets keep leading zeros and long ids."""
    return spreadsheet_safe(clean)


def customer_row_index(clean: DataFrame) -> DataFrame:
    """0-based position of each clean contact row by customer key, without gaps."""
    return row_index(clean.select("CustomerKey"), ["CustomerKey"], "row_index")


def contact_field_quality(dim: DataFrame) -> DataFrame:
    """Missing, blank and whitespace-only counts of each contact field, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(QUALITY_COLUMNS):
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null{i}"),
            F.count(F.when(F.col(c) == "", 1)).alias(f"_blank{i}"),
            F.count(F.when(is_whitespace_only(c), 1)).alias(f"_ws{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col("_rows").alias("rows"),
            F.col(f"_null{i}").alias("n_null"),
            F.col(f"_blank{i}").alias("n_blank"),
            F.col(f"_ws{i}").alias("n_whitespace"),
        )
        for i, c in enumerate(QUALITY_COLUMNS)
    ])
    return dim.agg(*aggs).select(F.inline(rows))


def write_contact_table(clean: DataFrame, path: str) -> None:
    """Write the clean contact table as a headed CSV folder."""
    csv_sink(clean, path)


def export_spreadsheet(df: DataFrame, path: str, order_by: list[str], exclude: list[str] | None = None) -> None:
    """Write a spreadsheet-safe headed CSV with a leading 0-based row index.

    Every field is quoted; leading and trailing spaces are kept.
    """
    indexed = row_index(df, order_by, "index")
    csv_sink(spreadsheet_safe(indexed, exclude=(exclude or []) + ["index"]), path, index_col="index", quote_all=True)


# Jobs over a folder of Parquet tables -------------------------------------------------------


def _dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_customers")


def postal_code_split_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return postal_code_split(_dim(spark, root))


def state_country_standardize_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return state_country_standardize(_dim(spark, root))


def title_case_names_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return title_case_names(_dim(spark, root))


def phone_standardize_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return phone_standardize(_dim(spark, root))


def contactable_customers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return contactable_customers(_dim(spark, root))


def customer_contact_cleanup_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return customer_contact_cleanup(_dim(spark, root))


def spreadsheet_safe_export_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return spreadsheet_safe_export(customer_contact_cleanup(_dim(spark, root)))


def customer_row_index_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return customer_row_index(customer_contact_cleanup(_dim(spark, root)))


def contact_field_quality_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return contact_field_quality(_dim(spark, root))


# Reference SQL (DuckDB dialect) --------------------------------------------------------------

_STATES = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in US_STATE_CODES.items()) + "}"
_STATE_CODES = "[" + ", ".join(f"'{v}'" for v in US_STATE_CODES.values()) + "]"
_STATE_SQL = f"coalesce({_STATES}[MailingState], MailingState)"
_COUNTRY_SQL = (
    "nullif(coalesce(MAP {'United States': 'USA', 'Canada': 'CAN', 'Bahamas': 'BHS'}[MailingCountry], MailingCountry), '')"
)
_COUNTRY_FULL_SQL = (
    f"CASE WHEN {_COUNTRY_SQL} IS NULL AND list_contains({_STATE_CODES}, {_STATE_SQL}) THEN 'USA' ELSE {_COUNTRY_SQL} END"
)


def _title_sql(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '(\\pL+|\\PL+)'), "
        "lambda t: CASE WHEN regexp_matches(t, '^\\pL') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')"
    )


_ZIP_SQL = "nullif(split_part(MailingPostalCode, '-', 1), '')"
_ZIP4_SQL = "CASE WHEN strpos(MailingPostalCode, '-') > 0 THEN split_part(MailingPostalCode, '-', 2) END"


def _phone_sql(c: str) -> str:
    digits = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    head = f"coalesce(nullif(ltrim({digits}[1:length({digits}) - 1], '0'), ''), '0')"
    grouped = f"reverse(rtrim(regexp_replace(reverse({head}), '([0-9]{{3}})', '\\1-', 'g'), '-'))"
    scrubbed = (
        f"regexp_replace(regexp_replace({c}, '^[\\s\\x{{85}}\\x{{A0}}]+|[\\s\\x{{85}}\\x{{A0}}]+$', '', 'g'), "
        "'[^a-zA-Z0-9\\n.]', '', 'g')"
    )
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'NotAvailable' "
        f"WHEN {scrubbed} = 'NotAvailable' THEN 'NotAvailable' "
        f"WHEN length({digits}) < 10 THEN 'Not Available' "
        f"ELSE {grouped} || right({digits}, 1) END"
    )


POSTAL_CODE_SPLIT_SQL = f"SELECT CustomerKey, {_ZIP_SQL} AS ZipCode, {_ZIP4_SQL} AS Zip4 FROM dim_customers"

STATE_COUNTRY_STANDARDIZE_SQL = (
    f"SELECT CustomerKey, {_STATE_SQL} AS MailingState, {_COUNTRY_FULL_SQL} AS MailingCountry FROM dim_customers"
)

TITLE_CASE_NAMES_SQL = (
    f"SELECT CustomerKey, {_title_sql('CustomerName')} AS CustomerName, {_title_sql('MailingAddress')} AS MailingAddress, "
    f"{_title_sql('MailingCity')} AS MailingCity FROM dim_customers"
)

PHONE_STANDARDIZE_SQL = f"SELECT CustomerKey, {_phone_sql('CustomerPhone')} AS CustomerPhone FROM dim_customers"

CONTACTABLE_CUSTOMERS_SQL = (
    "SELECT CustomerKey FROM dim_customers WHERE NOT ("
    + " AND ".join(f"coalesce({c}, '') = ''" for c in CONTACT_FIELDS)
    + ")"
)

CUSTOMER_CONTACT_CLEANUP_SQL = f"""
WITH s AS (
  SELECT CustomerKey, Source, SourceSystemID, {_title_sql('CustomerName')} AS CustomerName,
         nullif(CustomerPhone, '') AS CustomerPhone, nullif({_title_sql('MailingAddress')}, '') AS MailingAddress,
         nullif(MailingAddress2, '') AS MailingAddress2, nullif({_title_sql('MailingCity')}, '') AS MailingCity,
         nullif({_STATE_SQL}, '') AS MailingState, {_COUNTRY_FULL_SQL} AS MailingCountry,
         {_ZIP_SQL} AS ZipCode, {_ZIP4_SQL} AS Zip4
  FROM dim_customers
), k AS (
  SELECT * FROM s WHERE NOT (MailingAddress IS NULL AND MailingAddress2 IS NULL AND MailingCity IS NULL
                             AND MailingState IS NULL AND CustomerPhone IS NULL)
), f AS (
  SELECT CustomerKey, {", ".join(f"coalesce({c}, 'Not Available') AS {c}" for c in CLEAN_COLUMNS[1:])} FROM k
)
SELECT CustomerKey, Source, SourceSystemID, CustomerName, {_phone_sql('CustomerPhone')} AS CustomerPhone,
       MailingAddress, MailingAddress2, MailingCity, MailingState, MailingCountry, ZipCode, Zip4
FROM f
"""

SPREADSHEET_SAFE_EXPORT_SQL = (
    f"WITH c AS ({CUSTOMER_CONTACT_CLEANUP_SQL}) SELECT "
    + ", ".join(f"'=\"' || replace(CAST({c} AS VARCHAR), '\"', '\"\"') || '\"' AS {c}" for c in CLEAN_COLUMNS)
    + " FROM c"
)

CUSTOMER_ROW_INDEX_SQL = (
    f"WITH c AS ({CUSTOMER_CONTACT_CLEANUP_SQL}) "
    "SELECT CustomerKey, row_number() OVER (ORDER BY CustomerKey) - 1 AS row_index FROM c"
)

CONTACT_FIELD_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_blank, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
    f"\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1C}}-\\x{{1F}}]+')) AS n_whitespace "
    "FROM dim_customers"
    for c in QUALITY_COLUMNS
)
