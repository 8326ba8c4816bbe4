"""Every query with a SQL statement of its result is compared, row for row, with DuckDB running
that statement over the same stored tables: the clean sf0.01 tables and the dirty copy with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import duck
from helpers import assert_same_rows
from shoplens import jobs
from shoplens.operators import audiences, commerce, costs, customers, products, quality, reports, summaries

CASES = {
    "executive_overview": reports.EXECUTIVE_OVERVIEW_SQL,
    "funnel": reports.FUNNEL_SQL,
    "search_performance": reports.SEARCH_PERFORMANCE_SQL,
    "normalized_search_performance": reports.NORMALIZED_SEARCH_PERFORMANCE_SQL,
    "channel_performance": reports.CHANNEL_PERFORMANCE_SQL,
    "device_performance": reports.DEVICE_PERFORMANCE_SQL,
    "segment_performance": reports.SEGMENT_PERFORMANCE_SQL,
    "funnel_as_reported": audiences.FUNNEL_AS_REPORTED_SQL,
    "daily_overview": reports.DAILY_OVERVIEW_SQL,
    "hourly_traffic": reports.HOURLY_TRAFFIC_SQL,
    "product_performance": products.PRODUCT_PERFORMANCE_SQL,
    "product_performance_no_fanout": products.PRODUCT_PERFORMANCE_NO_FANOUT_SQL,
    "category_performance": products.CATEGORY_PERFORMANCE_SQL,
    "brand_performance": products.BRAND_PERFORMANCE_SQL,
    "margin_by_category": products.MARGIN_BY_CATEGORY_SQL,
    "top_products_per_category": products.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "out_of_stock_demand": products.OUT_OF_STOCK_DEMAND_SQL,
    "product_co_views": products.PRODUCT_CO_VIEWS_SQL,
    "basket_pairs": products.BASKET_PAIRS_SQL,
    "product_cost_history": costs.PRODUCT_COST_HISTORY_SQL,
    "product_catalog": products.PRODUCT_CATALOG_SQL,
    "search_vocabulary": products.SEARCH_VOCABULARY_SQL,
    "customer_lifetime_value": customers.CUSTOMER_LIFETIME_VALUE_SQL,
    "rfm_scores": customers.RFM_SCORES_SQL,
    "signup_cohort_retention": customers.SIGNUP_COHORT_RETENTION_SQL,
    "repeat_purchase_rate": customers.REPEAT_PURCHASE_RATE_SQL,
    "customer_tenure": customers.CUSTOMER_TENURE_SQL,
    "enrich_sessions": customers.ENRICH_SESSIONS_SQL,
    "conflicting_customers": customers.CONFLICTING_CUSTOMERS_SQL,
    "constraint_violations": quality.CONSTRAINT_VIOLATIONS_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "length_violations": quality.LENGTH_VIOLATIONS_SQL,
    "row_counts": quality.ROW_COUNTS_SQL,
    "dedupe_events": quality.DEDUPE_EVENTS_SQL,
    "event_time_anomalies": quality.EVENT_TIME_ANOMALIES_SQL,
    "order_amount_checks": quality.ORDER_AMOUNT_CHECKS_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "quality_summary": quality.QUALITY_SUMMARY_SQL,
    "session_purchase": commerce.SESSION_PURCHASE_SQL,
    "derive_orders": commerce.DERIVE_ORDERS_SQL,
    "derive_order_items": commerce.DERIVE_ORDER_ITEMS_SQL,
    "business_ids": commerce.BUSINESS_IDS_SQL,
    "attribute_searches": commerce.ATTRIBUTE_SEARCHES_SQL,
    "funnel_transitions": commerce.FUNNEL_TRANSITIONS_SQL,
    "session_engagement": commerce.SESSION_ENGAGEMENT_SQL,
    "time_to_purchase": commerce.TIME_TO_PURCHASE_SQL,
    "search_refinements": commerce.SEARCH_REFINEMENTS_SQL,
    "cart_abandonment": commerce.CART_ABANDONMENT_SQL,
    "reconcile_purchases_orders": commerce.RECONCILE_PURCHASES_ORDERS_SQL,
    "event_type_counts": summaries.EVENT_TYPE_COUNTS_SQL,
    "payment_method_counts": summaries.PAYMENT_METHOD_COUNTS_SQL,
    "search_summary": summaries.SEARCH_SUMMARY_SQL,
    "order_summary": summaries.ORDER_SUMMARY_SQL,
    "preview_orders": summaries.PREVIEW_ORDERS_SQL,
    "zero_result_terms": summaries.ZERO_RESULT_TERMS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = data_root / request.param
    return str(folder), duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    assert_same_rows(getattr(jobs, name)(spark, folder), con, CASES[name])
