"""Database sources: the customer-dimension query over JDBC (embedded, in-memory Derby) and the catalog."""

from __future__ import annotations

import os

from kindred.sources.io import packaged_query, read_table, sql_source
from kindred.sources.loaders import customer_dimension

URL = "jdbc:derby:memory:kindred_test;create=true"
DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def test_jdbc_query_from_file(spark, sf0001, scratch_dir):
    dim = read_table(spark, sf0001, "dim_customers").select(
        "CustomerKey", "Source", "SourceSystemID", "CustomerName", "CustomerPhone"
    )
    # Derby lives inside this process; it opens no port. It folds unquoted names to
    # upper case, so the table is created with upper-case column names.
    dim.toDF(*[c.upper() for c in dim.columns]).write.mode("overwrite").option("driver", DRIVER).jdbc(
        URL, "dim_customers")
    query_file = os.path.join(scratch_dir, "dim.sql")
    with open(query_file, "w", encoding="utf-8") as fh:
        fh.write(packaged_query("customer_dimension.sql"))
    got = sql_source(spark, query_file=query_file, url=URL, options={"driver": DRIVER})
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in dim.collect())
    parallel = sql_source(
        spark, query_file=query_file, url=URL,
        options={"driver": DRIVER, "partitionColumn": "CUSTOMERKEY", "lowerBound": "0", "upperBound": "200000",
                 "numPartitions": "4"},
    )
    assert parallel.rdd.getNumPartitions() == 4 and parallel.count() == dim.count()


def test_catalog_query(spark, sf0001):
    read_table(spark, sf0001, "dim_customers").createOrReplaceTempView("dim_customers")
    got = customer_dimension(spark)
    assert got.columns == ["CustomerKey", "Source", "SourceSystemID", "CustomerName", "CustomerPhone"]
    assert got.count() == read_table(spark, sf0001, "dim_customers").count()
