"""Call sheets: scored candidates divided among the warehouses that deliver in their area, best prospects first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import trailing_cutoff
from kindred.operators.windows import row_index_within
from kindred.plans.modelling import SeedModel, load_seed_model
from kindred.plans.profiling import KEY, candidate_matrix, prepare_candidates
from kindred.plans.sales import DEFAULT_AS_OF
from kindred.session import new_run_dir
from kindred.sources.io import csv_sink, read_table

AREA_CHARS = 3
HOUSE_ACCOUNT = 6559


def postal_area(postal_code: str) -> Column:
    """The first characters of a postal code; null for a code that is too short."""
    return F.when(F.length(postal_code) >= AREA_CHARS, F.substring(postal_code, 1, AREA_CHARS))


def area_warehouses(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The warehouse with most invoice lines of the trailing year in each postal area (ties: the smallest key).

    The house account is left out, and a line loaded twice counts once. Columns: area, WarehouseKey.
    """
    recent = lines.where((F.col("InvoiceDateKey") >= F.lit(trailing_cutoff(as_of))) & (F.col("CustomerKey") != HOUSE_ACCOUNT))
    once = recent.select("SalesLineKey", "WarehouseKey", postal_area("CustomerAddrPostalCode").alias("area")).dropDuplicates(["SalesLineKey"])
    counts = once.where("area is not null").groupBy("area", "WarehouseKey").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("area").agg(F.min_by("WarehouseKey", F.struct(-F.col("n"), F.col("WarehouseKey"))).alias("WarehouseKey"))


def call_sheets(model: SeedModel, candidates: DataFrame, lines: DataFrame, warehouses: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every complete candidate with its warehouse and its place on that warehouse's sheet.

    Candidates without a postal area, or in one without deliveries, form a sheet of their own with a null warehouse.
    Columns: WarehouseKey, WarehouseName, call_rank, CustomerEnterpriseKey, BE_Company_Name, score.
    """
    scored = model.forest.score(candidate_matrix(candidates, model.spec, [KEY, "BE_Company_Name", "BE_Primary_ZIP_Code"]))
    scored = scored.select(KEY, "BE_Company_Name", "score", postal_area("BE_Primary_ZIP_Code").alias("area"), (-F.col("score")).alias("_below"))
    placed = scored.join(area_warehouses(lines, as_of), "area", "left")
    ranked = row_index_within(placed, ["WarehouseKey"], ["_below", KEY, "BE_Company_Name"], "call_rank", start=1)
    named = ranked.join(warehouses.select("WarehouseKey", "WarehouseName"), "WarehouseKey", "left")
    return named.select("WarehouseKey", "WarehouseName", "call_rank", KEY, "BE_Company_Name", "score")


def write_call_sheets(sheets: DataFrame, path: str) -> None:
    """Write each warehouse's sheet as headed CSV in a folder ``sheet=<warehouse key>`` (``sheet=none`` without one).

    Rows are dealt out by sheet and rank, so a long sheet is several files, in order of their names.
    """
    named = sheets.withColumn("sheet", F.coalesce(F.col("WarehouseKey").cast("string"), F.lit("none")))
    csv_sink(named.repartitionByRange("sheet", "call_rank").sortWithinPartitions("sheet", "call_rank"), path, partition_by=["sheet"])


def call_sheets_job(spark: SparkSession, root: str, output_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Score the candidates under ``root``, write one sheet for each warehouse and return all of them."""
    sheets = call_sheets(load_seed_model(spark, root), prepare_candidates(read_table(spark, root, "prospects")),
                         read_table(spark, root, "invoice_lines"), read_table(spark, root, "warehouses"), as_of)
    write_call_sheets(sheets, output_dir)
    return sheets


def warehouse_call_sheets_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Call sheets of the candidates under ``root``, written into a fresh folder of the shared work area."""
    return call_sheets_job(spark, root, new_run_dir(spark, "call-sheets"))


# The fixed part of the sheets (DuckDB dialect): the warehouse of each AF candidate, before incomplete rows are dropped.
CANDIDATE_WAREHOUSES_SQL = """
WITH l AS (
  SELECT DISTINCT SalesLineKey, WarehouseKey, substr(CustomerAddrPostalCode, 1, 3) AS area FROM invoice_lines
  WHERE InvoiceDateKey >= 20180320 AND CustomerKey <> 6559 AND length(CustomerAddrPostalCode) >= 3
),
c AS (SELECT area, WarehouseKey, count(*) AS n FROM l GROUP BY ALL),
a AS (SELECT area, WarehouseKey FROM c QUALIFY row_number() OVER (PARTITION BY area ORDER BY n DESC, WarehouseKey) = 1)
SELECT DISTINCT a.WarehouseKey, w.WarehouseName, p.CustomerEnterpriseKey, p.BE_Company_Name
FROM prospects p
LEFT JOIN a ON length(p.BE_Primary_ZIP_Code) >= 3 AND a.area = substr(p.BE_Primary_ZIP_Code, 1, 3)
LEFT JOIN warehouses w ON w.WarehouseKey = a.WarehouseKey
WHERE p.CustomerGroup = 'AF'
"""
