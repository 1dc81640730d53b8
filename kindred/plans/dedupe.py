"""The customer dedupe list: each customer in one group, each group under one enterprise at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.contact import zip_code
from kindred.operators.components import connected_components
from kindred.session import cut_lineage, new_run_dir
from kindred.sources.io import csv_sink, read_table


def _plain(text: str) -> Column:
    """Letters and digits alone, in lower case, so that punctuation and spacing don't matter; null if none is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def customer_dedupe_list(dim: DataFrame, links: DataFrame) -> DataFrame:
    """Merge customers of one enterprise and customer records of one business, through chains of any length.

    Two records are one business if their names agree and so do either address and zip code or
    a phone number of ten digits or more. GroupKey is the group's smallest customer,
    CustomerEnterpriseKey its smallest enterprise (null without one).
    """
    links = links.select(F.col("CustomerKey_DimCustomer").alias("CustomerKey"), "CustomerEnterpriseKey").distinct()
    name, digits = _plain("CustomerName"), F.regexp_replace("CustomerPhone", "[^0-9]", "")
    signs = [
        links.select("CustomerKey", F.lit("enterprise").alias("kind"), F.col("CustomerEnterpriseKey").cast("string").alias("a"), F.lit("").alias("b"), F.lit("").alias("c")),
        dim.select("CustomerKey", F.lit("address"), name, _plain("MailingAddress"), F.nullif(zip_code("MailingPostalCode"), F.lit(""))),
        dim.select("CustomerKey", F.lit("phone"), name, F.when(F.length(digits) >= 10, digits), F.lit("")),
    ]
    signs = cut_lineage(signs[0].union(signs[1]).union(signs[2]).dropna(), "customer-signs")
    # Customers with a sign in common are all linked to the smallest of them, never to one another.
    first = signs.groupBy("kind", "a", "b", "c").agg(F.min("CustomerKey").alias("first"))
    groups = connected_components(signs.join(first, ["kind", "a", "b", "c"]), "CustomerKey", "first")
    customers = dim.select("CustomerKey").union(links.select("CustomerKey")).distinct()
    grouped = customers.join(groups.withColumnRenamed("vertex", "CustomerKey"), "CustomerKey", "left").select(
        "CustomerKey", F.coalesce("component", "CustomerKey").alias("GroupKey"))
    sizes = grouped.groupBy("GroupKey").agg(F.count("*").alias("n_customers"))
    enterprises = grouped.join(links, "CustomerKey").select("GroupKey", "CustomerEnterpriseKey").distinct().groupBy("GroupKey").agg(
        F.min("CustomerEnterpriseKey").alias("CustomerEnterpriseKey"), F.count("*").alias("n_enterprises"))
    return grouped.join(sizes.join(enterprises, "GroupKey", "left"), "GroupKey").select(
        "CustomerKey", "GroupKey", "CustomerEnterpriseKey", "n_customers", F.coalesce("n_enterprises", F.lit(0)).alias("n_enterprises"))


def customer_dedupe_job(dim: DataFrame, links: DataFrame, output_dir: str) -> DataFrame:
    """Build the list and write it as a headed CSV."""
    found = cut_lineage(customer_dedupe_list(dim, links), "customer-dedupe-list")
    csv_sink(found, output_dir)
    return found


def customer_dedupe_list_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The dedupe list over the tables under ``root``, written into a fresh folder of the shared work area."""
    return customer_dedupe_job(read_table(spark, root, "dim_customers"), read_table(spark, root, "enterprise_links"), new_run_dir(spark, "customer-dedupe"))
