"""Results do not depend on how many shuffle partitions a job runs with."""

from __future__ import annotations

import pytest

from kindred.plans import contacts, linking, profiling, sales
from tests.oracle import canonical

JOBS = [
    linking.enrich_seed_customers_from_tables,
    linking.firmographics_first_per_enterprise_from_tables,
    profiling.seed_value_counts_from_tables,
    sales.customer_yearly_revenue_from_tables,
    contacts.customer_row_index_from_tables,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_partition_count_does_not_change_results(spark, sf001, job):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(canonical(job(spark, sf001).toPandas()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
