"""Account lists for the sales team: fresh candidates, reference customers to cite, and lapsed customers to win back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.codes import prefixed_key
from kindred.plans import contacts, linking, sales
from kindred.session import cut_lineage, new_run_dir
from kindred.sources.io import csv_sink, read_table
from kindred.sources.schemas import FIRMOGRAPHIC_COLUMNS

KEY = "CustomerEnterpriseKey"
REVENUE_YEARS = (2016, 2017, 2018)


def _amount(name: str = "InvoiceAmount") -> Column:
    """An amount with null and NaN as 0."""
    return F.coalesce(F.nanvl(name, F.lit(0.0)), F.lit(0.0))


def prospect_list(firmographics: DataFrame, links: DataFrame, dim: DataFrame, lines: DataFrame) -> DataFrame:
    """Every enterprise with its firmographics, its smallest customer, that customer's group and its yearly revenue.

    The group is AF, IBS or OTHER, null without a known customer. Revenue is that of all linked
    customers; a customer of two enterprises counts for both. Lines are summed per customer before
    they are joined, so a customer with very many lines is one row.
    """
    first = linking.firmographics_first_per_enterprise(firmographics).drop("n_rows")
    linked = links.select(prefixed_key(KEY).alias(KEY), F.col("CustomerKey_DimCustomer").alias("CustomerKey")).distinct()
    once = lines.where(F.col("InvoiceDateKey").between(REVENUE_YEARS[0] * 10000, REVENUE_YEARS[-1] * 10000 + 9999)).select(
        "SalesLineKey", "CustomerKey", F.floor(F.col("InvoiceDateKey") / 10000).alias("year"), _amount().alias("amount")).dropDuplicates(["SalesLineKey"])
    names = [f"AF_Yr{year % 100}" for year in REVENUE_YEARS]
    revenue = once.groupBy("CustomerKey").agg(
        *[F.sum(F.when(F.col("year") == year, F.col("amount")).otherwise(0.0)).alias(name) for year, name in zip(REVENUE_YEARS, names)])
    owned = linked.join(revenue, "CustomerKey", "left").groupBy(KEY).agg(F.min("CustomerKey").alias("CustomerKey_y"), *[F.sum(n).alias(n) for n in names])
    group = F.when(F.col("Source").isin("AF", "IBS"), F.col("Source")).otherwise("OTHER")
    groups = dim.groupBy(F.col("CustomerKey").alias("CustomerKey_y")).agg(F.min(group).alias("CustomerGroup"))
    return first.join(owned, KEY, "left").join(groups, "CustomerKey_y", "left").select(
        KEY, "CustomerKey_y", "CustomerGroup", *FIRMOGRAPHIC_COLUMNS, *[F.coalesce(n, F.lit(0.0)).alias(n) for n in names])


def prospect_list_job(firmographics: DataFrame, links: DataFrame, dim: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Build the candidate list and write it as a headed CSV."""
    found = cut_lineage(prospect_list(firmographics, links, dim, lines), "prospect-list")
    csv_sink(found, output_dir)
    return found


def reference_accounts(prospects: DataFrame, enriched: DataFrame, group: str = "AF") -> DataFrame:
    """For each candidate, the existing customer of its state and industry that is nearest in number of employees.

    Ties go to the smallest enterprise key; a candidate is never its own reference. Candidates and
    customers meet as distinct sizes of a state and industry, not as pairs: the nearest two sizes
    on either side, each with its two smallest keys, hold the answer for every candidate there.
    """
    size = F.col("BE_Location_Employee_Count")
    finite = size.isNotNull() & ~F.isnan(size) & (F.abs(size) != float("inf"))
    place = [F.col("BE_Primary_State_Abbreviation").alias("state"), F.substring("BE_Primary_SIC_Code", 1, 4).alias("industry"), size.alias("size")]
    known = F.col("state").isNotNull() & F.col("industry").isNotNull()
    candidates = linking.af_candidates(prospects, group).where(finite).select(KEY, *place).where(known)
    customers = enriched.where(finite).select(F.struct(F.col(KEY).alias("key"), F.col("BE_Company_Name").alias("name")).alias("account"), *place).where(known)

    at = ["state", "industry", "size"]
    smallest = customers.groupBy(*at).agg(F.min("account").alias("first"))
    second = customers.join(smallest, at).where(F.col("account.key") > F.col("first.key")).groupBy(*at).agg(F.min("account").alias("second"))
    own = F.array_compact(F.transform(F.array("first", "second"), lambda a: F.when(a.isNotNull(), F.struct(F.col("size").alias("size"), a["key"].alias("key"), a["name"].alias("name")))))
    points = smallest.join(second, at, "left").select(*at, own.alias("own"))
    by_size = Window.partitionBy("state", "industry").orderBy("size")
    none = F.expr("array()")
    points = points.select(*at, F.concat("own", F.coalesce(F.lag("own").over(by_size), none)).alias("below"), F.concat("own", F.coalesce(F.lead("own").over(by_size), none)).alias("above"))
    sizes = candidates.select(*at).distinct().join(points, at, "full")
    near = sizes.select(*at, F.array_distinct(F.concat(
        F.coalesce(F.last("below", ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0)), none),
        F.coalesce(F.first("above", ignorenulls=True).over(by_size.rowsBetween(0, Window.unboundedFollowing)), none))).alias("near"))

    others = F.filter("near", lambda a: a["key"] != F.col(KEY))
    best = F.array_min(F.transform(others, lambda a: F.struct(F.abs(a["size"] - F.col("size")).alias("gap"), a["key"].alias("key"), a["name"].alias("name"))))
    return candidates.join(near, at).withColumn("best", best).where("best is not null").select(
        KEY, F.col("best.key").alias("ReferenceEnterpriseKey"), F.col("best.name").alias("ReferenceName"), F.col("best.gap").alias("employee_gap"))


def winback_contacts(lines: DataFrame, dim: DataFrame, as_of: dt.date = sales.DEFAULT_AS_OF) -> DataFrame:
    """Clean contacts of customers who bought in the year before last but not since, with their last purchase and lost revenue.

    Purchases are those of the sales extract, of any date.
    """
    cutoff, earlier = (sales.trailing_cutoff(as_of, years) for years in (1, 2))
    tests = reduce(lambda a, b: a & b, [test for name, test in sales.SalesCriteria(as_of=as_of).tests() if name != "date"])
    bought = lines.where(tests & (F.col("InvoiceDateKey") >= earlier)).select("SalesLineKey", "CustomerKey", "InvoiceDateKey", _amount().alias("amount"))
    lapsed = bought.dropDuplicates(["SalesLineKey"]).groupBy("CustomerKey").agg(
        F.max("InvoiceDateKey").alias("last_invoice_date"), F.sum("amount").alias("lost_amount")).where(F.col("last_invoice_date") < cutoff)
    return contacts.clean_contacts(dim.join(lapsed, "CustomerKey", "left_semi")).join(lapsed, "CustomerKey")


def prospect_list_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The candidate list over the tables under ``root``, written into a fresh folder of the shared work area."""
    tables = [read_table(spark, root, name) for name in ("firmographics", "enterprise_links", "dim_customers", "invoice_lines")]
    return prospect_list_job(*tables, new_run_dir(spark, "prospect-list"))


def reference_accounts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Reference customers for all AF candidates."""
    enriched = cut_lineage(linking.enrich_seed_customers_from_tables(spark, root), "enriched-seeds")
    return reference_accounts(read_table(spark, root, "prospects"), enriched)


def winback_contacts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Lapsed customers of the default date."""
    return winback_contacts(read_table(spark, root, "invoice_lines"), read_table(spark, root, "dim_customers"))


# Reference SQL (DuckDB dialect) --------------------------------------------------------------

PROSPECT_LIST_SQL = f"""
WITH f AS ({linking.FIRMOGRAPHICS_FIRST_PER_ENTERPRISE_SQL}),
l AS (SELECT DISTINCT 'A' || CustomerEnterpriseKey AS k, CustomerKey_DimCustomer AS c FROM enterprise_links),
once AS (SELECT DISTINCT ON (SalesLineKey) CustomerKey AS c, InvoiceDateKey // 10000 AS y,
                CASE WHEN InvoiceAmount IS NULL OR isnan(InvoiceAmount) THEN 0 ELSE InvoiceAmount END AS a FROM invoice_lines),
first AS (SELECT k, min(c) AS c FROM l GROUP BY k),
sums AS (SELECT k, sum(a) FILTER (y = 2016) AS y16, sum(a) FILTER (y = 2017) AS y17, sum(a) FILTER (y = 2018) AS y18 FROM l JOIN once USING (c) GROUP BY k)
SELECT f.CustomerEnterpriseKey, first.c AS CustomerKey_y,
       CASE WHEN d.CustomerKey IS NULL THEN NULL WHEN d.Source IN ('AF', 'IBS') THEN d.Source ELSE 'OTHER' END AS CustomerGroup,
       {", ".join("f." + c for c in FIRMOGRAPHIC_COLUMNS)},
       coalesce(y16, 0) AS AF_Yr16, coalesce(y17, 0) AS AF_Yr17, coalesce(y18, 0) AS AF_Yr18
FROM f LEFT JOIN first ON first.k = f.CustomerEnterpriseKey LEFT JOIN sums ON sums.k = f.CustomerEnterpriseKey
LEFT JOIN (SELECT DISTINCT CustomerKey, Source FROM dim_customers) d ON d.CustomerKey = first.c
"""

REFERENCE_ACCOUNTS_SQL = f"""
WITH e AS ({linking.ENRICH_SEED_CUSTOMERS_SQL}),
p AS (SELECT row_number() OVER () AS i, * FROM prospects WHERE CustomerGroup = 'AF'),
r AS (
  SELECT i, p.CustomerEnterpriseKey, e.CustomerEnterpriseKey AS ReferenceEnterpriseKey, e.BE_Company_Name AS ReferenceName,
         abs(p.BE_Location_Employee_Count - e.BE_Location_Employee_Count) AS employee_gap
  FROM p JOIN e ON p.BE_Primary_State_Abbreviation = e.BE_Primary_State_Abbreviation
   AND substr(p.BE_Primary_SIC_Code, 1, 4) = substr(e.BE_Primary_SIC_Code, 1, 4)
   AND isfinite(p.BE_Location_Employee_Count) AND isfinite(e.BE_Location_Employee_Count)
   AND p.CustomerEnterpriseKey <> e.CustomerEnterpriseKey
)
SELECT * EXCLUDE (i) FROM r QUALIFY row_number() OVER (PARTITION BY i ORDER BY employee_gap, ReferenceEnterpriseKey) = 1
"""

WINBACK_CONTACTS_SQL = f"""
WITH c AS ({contacts.CUSTOMER_CONTACT_CLEANUP_SQL}),
once AS (SELECT DISTINCT ON (SalesLineKey) * FROM invoice_lines WHERE {sales.EXTRACT_TESTS_SQL} AND InvoiceDateKey >= 20170320),
w AS (
  SELECT CustomerKey, max(InvoiceDateKey) AS last_invoice_date,
         sum(CASE WHEN InvoiceAmount IS NULL OR isnan(InvoiceAmount) THEN 0 ELSE InvoiceAmount END) AS lost_amount
  FROM once GROUP BY CustomerKey HAVING max(InvoiceDateKey) < 20180320
)
SELECT c.*, last_invoice_date, lost_amount FROM c JOIN w USING (CustomerKey)
"""
