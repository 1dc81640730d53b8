"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from kindred.operators.windows import row_index
from kindred.plans import sales


def _plan(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_sales_extract_pushes_filters_into_the_scan(spark, sf001):
    plan = _plan(spark, sales.sales_extract_from_tables(spark, sf001))
    assert "GreaterThanOrEqual(InvoiceDateKey,20180320)" in plan
    assert "EqualTo(IsClosed,0)" in plan
    assert "In(WarehouseKey" in plan


def test_yearly_revenue_reads_only_needed_columns_and_pre_aggregates(spark, sf001):
    plan = _plan(spark, sales.customer_yearly_revenue_from_tables(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ProductDesc" not in read and "CustomerAddrName" not in read
    assert "partial_" in plan


def test_row_numbering_over_several_buckets_uses_no_single_partition(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"))
    plan = _plan(spark, row_index(df, ["k"], "i", rows_per_bucket=500))
    assert "SinglePartition" not in plan
    assert "Window" in plan


def test_first_row_per_key_pre_aggregates_before_the_shuffle(spark, sf001):
    from kindred.plans import linking

    plan = _plan(spark, linking.firmographics_first_per_enterprise_from_tables(spark, sf001))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange")  # the partial step sits below the exchange
