"""Every query with reference SQL returns exactly what the SQL returns, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from kindred.plans import accounts, contacts, linking, modelling, profiling, sales
from kindred.sources import loaders
from tests.oracle import assert_same

CASES = [
    (loaders, "seed_list_load"),
    (loaders, "firmographics_load"),
    (loaders, "customer_dimension_extract"),
    (loaders, "prospects_load"),
    (loaders, "enterprise_links_load"),
    (linking, "seed_customer_keys"),
    (linking, "seed_enterprise_keys"),
    (linking, "enrich_seed_customers"),
    (linking, "unmatched_seeds"),
    (linking, "seed_match_funnel"),
    (linking, "enterprise_representative_customer"),
    (linking, "crosswalk_conflicts"),
    (linking, "dimension_duplicate_ids"),
    (linking, "firmographics_first_per_enterprise"),
    (linking, "candidate_contact_lookup"),
    (linking, "candidates_already_seeds"),
    (contacts, "postal_code_split"),
    (contacts, "state_country_standardize"),
    (contacts, "title_case_names"),
    (contacts, "phone_standardize"),
    (contacts, "contactable_customers"),
    (contacts, "customer_contact_cleanup"),
    (contacts, "spreadsheet_safe_export"),
    (contacts, "customer_row_index"),
    (contacts, "contact_field_quality"),
    (sales, "sales_extract"),
    (sales, "sales_trailing_year"),
    (sales, "sales_filter_breakdown"),
    (sales, "sales_seed_list"),
    (sales, "customer_yearly_revenue"),
    (sales, "duplicate_line_loads"),
    (sales, "late_arrivals"),
    (sales, "warehouse_type_consistency"),
    (profiling, "seed_value_counts"),
    (profiling, "prospect_value_counts"),
    (profiling, "seed_null_profile"),
    (profiling, "rare_value_collapse"),
    (profiling, "one_hot_layout"),
    (profiling, "feature_spec_fit"),
    (profiling, "training_feature_matrix"),
    (profiling, "candidate_feature_matrix"),
    (profiling, "seed_vs_prospect_profile"),
    (profiling, "candidate_completeness_report"),
    (profiling, "prospect_revenue_histogram"),
    (profiling, "feature_layout_diff"),
    (modelling, "minority_neighbors"),
    (accounts, "prospect_list"),
    (accounts, "reference_accounts"),
    (accounts, "winback_contacts"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf001, module, name):
    df = getattr(module, f"{name}_from_tables")(spark, sf001)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, module, name):
    df = getattr(module, f"{name}_from_tables")(spark, odd)
    assert_same(df, getattr(module, f"{name.upper()}_SQL"), odd)
