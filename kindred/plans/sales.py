"""Sales jobs over invoice lines: the qualifying-lines extract and its diagnostics.

The extract keeps last year's passenger-car lubricant lines sold by truck from a
fixed set of warehouses. Its criteria are parameters (:class:`SalesCriteria`);
the as-of date is always passed in, never read from the clock. Comparisons on
bare columns (keys, flags, the date key) are pushed into the Parquet scan; text
tests ignore letter case and trailing spaces, and a null fails every test.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import case_flag, key_to_date, plain_digits, text_contains, text_is, trailing_cutoff
from kindred.sources.io import csv_sink, read_table

DEFAULT_AS_OF = dt.date(2019, 3, 20)

EXTRACT_COLUMNS = [
    "Source", "SourceSystemID", "CustomerAddressKey", "CustomerAddrName", "CustomerAddrAddress",
    "CustomerAddrCity", "CustomerAddrState", "CustomerAddrPostalCode", "ProductDesc", "ProductCategory",
    "ProductSubCategory", "ProductType", "ProductGroup", "ProductSegmentation", "IsBrandProduct",
]


@dataclass(frozen=True)
class SalesCriteria:
    """Which invoice lines the extract keeps."""

    as_of: dt.date = DEFAULT_AS_OF
    years: int = 1
    segment: str = "LUBES"
    excluded_customer: int = 6559
    transport: str = "TRK"
    warehouse_type: str = "Warehouse"
    warehouses: tuple[int, ...] = (2, 9, 19, 23, 37, 55)
    subcategory: str = "PASSENGER CAR"
    excluded_group: str = "LBTY"
    excluded_group_fragment: str = "TE"
    brand_fragment: str = "MOB"
    source_tag: str = "AF"

    @property
    def cutoff(self) -> int:
        return trailing_cutoff(self.as_of, self.years)

    def tests(self) -> list[tuple[str, Column]]:
        """Each criterion by name, in the extract's order."""
        return [
            ("segment", text_is("ProductSegmentation", self.segment)),
            ("customer", F.col("CustomerKey") != F.lit(self.excluded_customer)),
            ("closed", F.col("IsClosed") == F.lit(0)),
            ("national_account", text_is("IsNationalAccount", "N")),
            ("transport", text_is("ModeOfTransportCode", self.transport)),
            ("warehouse_type", text_is("WarehouseType", self.warehouse_type)),
            ("warehouse", F.col("WarehouseKey").isin(list(self.warehouses))),
            ("date", F.col("InvoiceDateKey") >= F.lit(self.cutoff)),
            ("subcategory", text_is("ProductSubCategory", self.subcategory)),
            ("group_not_lbty", ~text_is("ProductGroup", self.excluded_group)),
            ("group_not_te", ~text_contains("ProductGroup", self.excluded_group_fragment)),
        ]

    def predicate(self) -> Column:
        """All criteria at once; a null in any test rejects the line.

        The conjunction is left bare (a null result filters the row out), so the
        comparisons on plain columns reach the Parquet scan as pushed filters.
        """
        out = None
        for _, t in self.tests():
            out = t if out is None else out & t
        return out


def qualifying_lines(lines: DataFrame, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Invoice lines that pass every criterion (all columns kept)."""
    return lines.where(criteria.predicate())


def extract_projection(lines: DataFrame, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """The extract's columns for already-filtered lines."""
    return lines.select(
        F.lit(criteria.source_tag).alias("Source"),
        plain_digits("CustomerID").alias("SourceSystemID"),
        *EXTRACT_COLUMNS[2:14],
        case_flag(text_contains("ProductCategory", criteria.brand_fragment)).alias("IsBrandProduct"),
    )


def sales_extract(lines: DataFrame, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Qualifying invoice lines as the source extract delivers them; repeated lines stay repeated."""
    return extract_projection(qualifying_lines(lines, criteria), criteria)


def sales_trailing_year(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 1) -> DataFrame:
    """Line keys and date keys of lines dated on or after ``as_of`` less ``years``."""
    return lines.where(F.col("InvoiceDateKey") >= F.lit(trailing_cutoff(as_of, years))).select(
        "SalesLineKey", "InvoiceDateKey"
    )


def sales_filter_breakdown(lines: DataFrame, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Lines kept and rejected by each criterion applied alone, plus ``all``; one pass."""
    tests = criteria.tests() + [("all", criteria.predicate())]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(t, 1)).alias(f"_p{i}") for i, (_, t) in enumerate(tests)
    ]
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("criterion"),
            F.col(f"_p{i}").alias("n_pass"),
            (F.col("_rows") - F.col(f"_p{i}")).alias("n_fail"),
        )
        for i, (name, _) in enumerate(tests)
    ])
    return lines.agg(*aggs).select(F.inline(rows))


def sales_seed_list(extract: DataFrame) -> DataFrame:
    """AF seed list from the extract: each distinct customer id with its number of lines."""
    return extract.groupBy("SourceSystemID").agg(F.count(F.lit(1)).alias("n_lines")).select(
        F.lit("AF").alias("source"), F.col("SourceSystemID").alias("sourcesystemid"), "n_lines"
    )


def customer_yearly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per customer and invoice year; a line loaded twice counts once.

    Copies are removed by line key first (a shuffle on the near-unique key, so a
    busy customer does not skew it); the yearly totals then aggregate with
    map-side partial sums.
    """
    year = (F.col("InvoiceDateKey") / 10000).cast("int")
    once = lines.select("SalesLineKey", "CustomerKey", year.alias("year"), "Quantity", "InvoiceAmount").dropDuplicates(
        ["SalesLineKey"]
    )
    return once.groupBy("CustomerKey", "year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Quantity").alias("quantity"),
        F.sum("InvoiceAmount").alias("amount"),
    )


def duplicate_line_loads(lines: DataFrame) -> DataFrame:
    """Line keys loaded more than once, with the first and last load times."""
    return (
        lines.groupBy("SalesLineKey")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("LoadedAt").alias("first_loaded"),
            F.max("LoadedAt").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
    )


_MICROS_PER_DAY = 86_400_000_000


def late_arrivals(lines: DataFrame, days: int = 7) -> DataFrame:
    """How late lines land after their invoice date, per invoice month.

    Lateness is the load time minus midnight UTC of the invoice date. Columns:
    month (yyyyMM), n_lines, n_late (later than ``days`` days), max_late_days
    (whole days, rounded down).
    """
    late = F.unix_micros("LoadedAt") - F.unix_date(key_to_date("InvoiceDateKey")).cast("long") * F.lit(_MICROS_PER_DAY)
    per_line = lines.select((F.col("InvoiceDateKey") / 100).cast("int").alias("month"), late.alias("_late"))
    return per_line.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_late") > F.lit(days * _MICROS_PER_DAY), 1)).alias("n_late"),
        F.floor(F.max("_late") / F.lit(_MICROS_PER_DAY)).cast("long").alias("max_late_days"),
    )


def warehouse_type_consistency(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Lines whose copied warehouse type differs from the warehouse dimension (null differs)."""
    wh = warehouses.select("WarehouseKey", F.col("WarehouseType").alias("warehouse_type"))
    joined = lines.select("SalesLineKey", "WarehouseKey", F.col("WarehouseType").alias("line_type")).join(
        wh, "WarehouseKey"
    )
    return joined.where(~F.col("line_type").eqNullSafe(F.col("warehouse_type"))).select(
        "SalesLineKey", "WarehouseKey", "line_type", "warehouse_type"
    )


def approx_distinct_customers_by_warehouse(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per warehouse in the trailing year."""
    recent = lines.where(F.col("InvoiceDateKey") >= F.lit(trailing_cutoff(as_of)))
    return recent.groupBy("WarehouseKey").agg(F.approx_count_distinct("CustomerKey", rsd).alias("approx_customers"))


def write_sales_extract(extract: DataFrame, path: str) -> None:
    """Write the extract as a headed CSV folder."""
    csv_sink(extract, path)


# Jobs over a folder of Parquet tables -------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def sales_extract_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sales_extract(_lines(spark, root))


def sales_trailing_year_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sales_trailing_year(_lines(spark, root))


def sales_filter_breakdown_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sales_filter_breakdown(_lines(spark, root))


def sales_seed_list_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return sales_seed_list(sales_extract(_lines(spark, root)))


def customer_yearly_revenue_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return customer_yearly_revenue(_lines(spark, root))


def duplicate_line_loads_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_line_loads(_lines(spark, root))


def late_arrivals_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_lines(spark, root))


def warehouse_type_consistency_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_type_consistency(_lines(spark, root), read_table(spark, root, "warehouses"))


def approx_distinct_customers_by_warehouse_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_warehouse(_lines(spark, root))


# Reference SQL (DuckDB dialect) --------------------------------------------------------------


def _is(c: str, v: str) -> str:
    return f"upper(rtrim({c})) = '{v}'"


EXTRACT_TESTS_SQL = f"""
{_is('ProductSegmentation', 'LUBES')} AND CustomerKey <> 6559 AND IsClosed = 0
AND {_is('IsNationalAccount', 'N')} AND {_is('ModeOfTransportCode', 'TRK')} AND {_is('WarehouseType', 'WAREHOUSE')}
AND WarehouseKey IN (2, 9, 19, 23, 37, 55)
AND {_is('ProductSubCategory', 'PASSENGER CAR')} AND upper(rtrim(ProductGroup)) <> 'LBTY'
AND upper(ProductGroup) NOT LIKE '%TE%'
"""
_EXTRACT_WHERE = f"{EXTRACT_TESTS_SQL} AND InvoiceDateKey >= 20180320"

SALES_EXTRACT_SQL = f"""
SELECT 'AF' AS Source, CAST(CustomerID AS VARCHAR) AS SourceSystemID, CustomerAddressKey, CustomerAddrName,
       CustomerAddrAddress, CustomerAddrCity, CustomerAddrState, CustomerAddrPostalCode, ProductDesc,
       ProductCategory, ProductSubCategory, ProductType, ProductGroup, ProductSegmentation,
       CAST(CASE WHEN upper(ProductCategory) LIKE '%MOB%' THEN 1 ELSE 0 END AS INTEGER) AS IsBrandProduct
FROM invoice_lines WHERE {_EXTRACT_WHERE}
"""

SALES_TRAILING_YEAR_SQL = "SELECT SalesLineKey, InvoiceDateKey FROM invoice_lines WHERE InvoiceDateKey >= 20180320"

_BREAKDOWN_TESTS = [
    ("segment", _is("ProductSegmentation", "LUBES")),
    ("customer", "CustomerKey <> 6559"),
    ("closed", "IsClosed = 0"),
    ("national_account", _is("IsNationalAccount", "N")),
    ("transport", _is("ModeOfTransportCode", "TRK")),
    ("warehouse_type", _is("WarehouseType", "WAREHOUSE")),
    ("warehouse", "WarehouseKey IN (2, 9, 19, 23, 37, 55)"),
    ("date", "InvoiceDateKey >= 20180320"),
    ("subcategory", _is("ProductSubCategory", "PASSENGER CAR")),
    ("group_not_lbty", "upper(rtrim(ProductGroup)) <> 'LBTY'"),
    ("group_not_te", "upper(ProductGroup) NOT LIKE '%TE%'"),
    ("all", _EXTRACT_WHERE),
]

SALES_FILTER_BREAKDOWN_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS criterion, count(*) FILTER (WHERE coalesce({t}, false)) AS n_pass, "
    f"count(*) FILTER (WHERE NOT coalesce({t}, false)) AS n_fail FROM invoice_lines"
    for n, t in _BREAKDOWN_TESTS
)

SALES_SEED_LIST_SQL = f"""
SELECT 'AF' AS source, SourceSystemID AS sourcesystemid, count(*) AS n_lines
FROM ({SALES_EXTRACT_SQL}) GROUP BY SourceSystemID
"""

CUSTOMER_YEARLY_REVENUE_SQL = """
WITH once AS (SELECT DISTINCT ON (SalesLineKey) * FROM invoice_lines)
SELECT CustomerKey, CAST(InvoiceDateKey // 10000 AS INTEGER) AS year, count(*) AS n_lines,
       sum(Quantity) AS quantity, sum(InvoiceAmount) AS amount
FROM once GROUP BY ALL
"""

DUPLICATE_LINE_LOADS_SQL = """
SELECT SalesLineKey, count(*) AS copies, min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded
FROM invoice_lines GROUP BY SalesLineKey HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT CAST(InvoiceDateKey // 100 AS INTEGER) AS month,
         epoch_us(LoadedAt) - epoch_us(CAST(strptime(CAST(InvoiceDateKey AS VARCHAR), '%Y%m%d') AS TIMESTAMP)) AS late
  FROM invoice_lines
)
SELECT month, count(*) AS n_lines, count(*) FILTER (WHERE late > 7 * 86400000000) AS n_late,
       CAST(floor(max(late) / 86400000000) AS BIGINT) AS max_late_days
FROM l GROUP BY month
"""

WAREHOUSE_TYPE_CONSISTENCY_SQL = """
SELECT l.SalesLineKey, l.WarehouseKey, l.WarehouseType AS line_type, w.WarehouseType AS warehouse_type
FROM invoice_lines l JOIN warehouses w ON l.WarehouseKey = w.WarehouseKey
WHERE l.WarehouseType IS DISTINCT FROM w.WarehouseType
"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT CustomerKey, count(*) AS n_lines, sum(InvoiceAmount) AS amount, max(InvoiceDateKey) AS last_invoice_date
FROM invoice_lines WHERE {_EXTRACT_WHERE} GROUP BY CustomerKey
"""


def sales_extract_job(spark: SparkSession, root: str, output_dir: str,
                      criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Compute the extract for ``criteria`` (as-of date included) and write it as a headed CSV folder."""
    extract = sales_extract(_lines(spark, root), criteria)
    write_sales_extract(extract, output_dir)
    return extract
