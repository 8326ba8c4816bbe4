"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the shop's stored tables,
reads what it needs with declared schemas and returns the result as a ``DataFrame``.

Jobs that build tables write them to the warehouse below the session's shared checkpoint folder
(``spark.checkpoint.dir``), replacing earlier contents, and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    attribution, audiences, catalogue_search, commerce, corrections, costs, customers, forecasts, identities, products, quality, recommendations,
    reports, star, summaries,
)
from shoplens.schemas import COST_CHANGES, EVENT_LOADS, STAR_TABLES
from shoplens.sources.storage import Warehouse
from shoplens.sources.tables import FILE_STEMS, ShopTables, read_parquet_table

# Default reference days of the dated reports.
TENURE_AS_OF = dt.date(2025, 1, 1)
RFM_AS_OF = dt.date(2025, 1, 1)
QUALITY_AS_OF = dt.date(2025, 7, 1)
FORECAST_AS_OF = dt.date(2024, 12, 1)
RECOMMEND_AS_OF = dt.datetime(2024, 12, 1)
FUTURE_EVENTS_AFTER = dt.datetime(2025, 7, 1)


def _t(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


# ---------------------------------------------------------------- KPI reports


def _as_view(name: str, report: DataFrame) -> DataFrame:
    """``report``, which SQL can then query by ``name``."""
    report.createOrReplaceTempView(name)
    return report


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _as_view("vw_executive_overview", reports.executive_overview(t.sessions, t.orders, t.customers))


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    return _as_view("vw_funnel", reports.funnel(_t(spark, folder).events))


def search_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _as_view("vw_search_performance", reports.search_performance(t.searches, t.products))


def normalized_search_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.normalized_search_performance(t.searches, t.products)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _as_view("vw_channel_performance", reports.channel_performance(t.sessions, t.orders))


def device_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.device_performance(t.sessions, t.orders)


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.segment_performance(t.sessions, t.orders, t.customers)


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.daily_overview(t.sessions, t.orders, t.customers)


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.hourly_traffic(t.sessions, t.orders)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return _as_view("vw_product_performance", products.product_performance(t.products, t.events, t.orders, t.order_items))


def product_performance_no_fanout(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.product_performance_no_fanout(t.products, t.events, t.orders, t.order_items)


# ---------------------------------------------------------------- product analytics


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.category_performance(t.products, t.events, t.order_items)


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.brand_performance(t.products, t.events, t.order_items)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.margin_by_category(t.products, t.order_items, t.orders)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.top_products_per_category(t.products, t.order_items)


def out_of_stock_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return products.out_of_stock_demand(t.products, t.events)


def product_co_views(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_co_views(_t(spark, folder).events)


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.basket_pairs(_t(spark, folder).order_items)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_catalog(_t(spark, folder).products, active_only=False)


def search_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return products.search_vocabulary(_t(spark, folder).products)


# ---------------------------------------------------------------- customers


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(_t(spark, folder).orders)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(_t(spark, folder).orders, RFM_AS_OF)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.signup_cohort_retention(t.customers, t.sessions)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.repeat_purchase_rate(t.orders, t.customers)


def customer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_tenure(_t(spark, folder).customers, TENURE_AS_OF)


def conflicting_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.conflicting_customers(_t(spark, folder).customers)


def enrich_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customers.enrich_sessions(t.sessions, t.customers)


# ---------------------------------------------------------------- quality


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_t(spark, folder).as_dict(), QUALITY_AS_OF)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_summary(quality_report(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(_t(spark, folder).as_dict())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references(_t(spark, folder).as_dict())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.duplicate_keys(t.as_dict(list(quality.ALL_INPUT_TABLES)))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_events(_t(spark, folder).events)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.row_counts({FILE_STEMS[name]: df for name, df in t.as_dict(list(quality.ALL_INPUT_TABLES)).items()})


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.length_violations(_t(spark, folder).as_dict())


def order_amount_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.order_amount_checks(t.orders, t.order_items)


def event_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.event_time_anomalies(t.events, t.sessions, FUTURE_EVENTS_AFTER)


def reconcile_purchases_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return commerce.reconcile_purchases_orders(t.events, t.orders)


# ---------------------------------------------------------------- business rules


def session_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.session_purchase(_t(spark, folder).events)


def derive_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return commerce.derive_orders(t.events, t.checkout_terms, t.products)


def derive_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.derive_order_items(derive_orders(spark, folder))


def business_ids(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.business_ids(derive_orders(spark, folder))


def attribute_searches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return commerce.attribute_searches(t.searches, t.events, t.products)


def funnel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return commerce.funnel_transitions(t.events, t.sessions, t.customers)


def session_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.session_engagement(_t(spark, folder).events)


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return commerce.time_to_purchase(t.sessions, t.events, t.customers)


def search_refinements(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.search_refinements(_t(spark, folder).searches)


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.cart_abandonment(_t(spark, folder).events)


# ---------------------------------------------------------------- summaries


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.event_type_counts(_t(spark, folder).events)


def search_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.search_summary(_t(spark, folder).searches)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.order_summary(t.orders, t.order_items)


def payment_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.payment_method_counts(_t(spark, folder).orders)


def preview_orders(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.preview(_t(spark, folder).orders, "order_id", 5)


def zero_result_terms(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.zero_result_terms(_t(spark, folder).searches)


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_daily_customers(_t(spark, folder).events)


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return summaries.approx_order_value_percentiles(t.orders, t.sessions)


def approx_top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_top_search_terms(_t(spark, folder).searches)


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return attribution.channel_attribution(t.orders, t.sessions)


def missed_search_results(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return catalogue_search.missed_search_results(t.searches, t.products)


def search_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.search_corrections(_t(spark, folder).searches)


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    return identities.customer_identities(_t(spark, folder).customers)


def funnel_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    loads = read_parquet_table(spark, f"{folder.rstrip('/')}/shop_event_loads.parquet", EVENT_LOADS)
    return audiences.funnel_as_reported(_t(spark, folder).events, loads)


def audience_by_period(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the hourly sketches, then answer all periods from what is stored."""
    hourly = audiences.hourly_audience(_t(spark, folder).events)
    return audiences.audience_by_period((warehouse or Warehouse(spark)).replace(hourly, "summaries", "hourly_audience"))


def demand_forecast(spark: SparkSession, folder: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return forecasts.demand_forecast(t.products, t.orders, t.order_items, as_of)


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    changes = read_parquet_table(spark, f"{folder.rstrip('/')}/shop_cost_changes.parquet", COST_CHANGES)
    return costs.product_cost_history(changes, t.orders, t.order_items)


def product_recommendations(spark: SparkSession, folder: str, as_of: dt.datetime = RECOMMEND_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return recommendations.recommendations(t.events, t.products, as_of)


# ---------------------------------------------------------------- star schema tables


def _star_table(spark: SparkSession, name: str, build, warehouse: Warehouse | None) -> DataFrame:
    """One table of the star, stored in a layer of its own together with the dimensions whose keys it holds.
    Tables loaded at other times keep their dimensions, so their keys keep their meaning."""
    with (warehouse or Warehouse(spark)).replacing(name) as put:
        return build(lambda df, table=name: put(df, table, STAR_TABLES[table]))


def dim_customer(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _star_table(spark, "dim_customer", lambda put: put(star.dim_customer(_t(spark, folder).customers)), warehouse)


def dim_product(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _star_table(spark, "dim_product", lambda put: put(star.dim_product(_t(spark, folder).products)), warehouse)


def dim_date(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    return _star_table(spark, "dim_date", lambda put: put(star.dim_date(t.sessions, t.events, t.searches, t.orders)), warehouse)


def _customer_fact(spark: SparkSession, name: str, fact, rows: DataFrame, t: ShopTables, warehouse: Warehouse | None) -> DataFrame:
    return _star_table(spark, name, lambda put: put(fact(rows, put(star.dim_customer(t.customers), "dim_customer"))), warehouse)


def _customer_product_fact(spark: SparkSession, name: str, fact, rows: DataFrame, t: ShopTables, warehouse: Warehouse | None) -> DataFrame:
    return _star_table(
        spark, name,
        lambda put: put(fact(rows, put(star.dim_customer(t.customers), "dim_customer"), put(star.dim_product(t.products), "dim_product"))),
        warehouse,
    )


def fact_sessions(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    return _customer_fact(spark, "fact_sessions", star.fact_sessions, t.sessions, t, warehouse)


def fact_events(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    return _customer_product_fact(spark, "fact_events", star.fact_events, t.events, t, warehouse)


def fact_searches(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    return _customer_product_fact(spark, "fact_searches", star.fact_searches, t.searches, t, warehouse)


def fact_orders(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    return _customer_fact(spark, "fact_orders", star.fact_orders, t.orders, t, warehouse)


def fact_order_items(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    t = _t(spark, folder)
    build = lambda put: put(star.fact_order_items(t.order_items, put(star.dim_product(t.products), "dim_product")))
    return _star_table(spark, "fact_order_items", build, warehouse)


# ---------------------------------------------------------------- loads, views and exports


def star_schema_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    from shoplens.plans.star_load import load_star_schema

    return load_star_schema(_t(spark, folder).as_dict(), warehouse or Warehouse(spark))


def raw_load_quarantine(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    from shoplens.plans.raw_load import load_raw_with_quarantine

    return load_raw_with_quarantine(_t(spark, folder).as_dict(), warehouse or Warehouse(spark))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.plans.views import register_views as register

    return register(spark, _t(spark, folder).as_dict())


def export_orders_csv(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Write the orders as a headed CSV folder (replacing an earlier export) and read it back."""
    from shoplens.schemas import ORDERS
    from shoplens.sources.csv import read_csv, write_csv
    from shoplens.sources.storage import shared_work_dir

    target = export_dir or f"{shared_work_dir(spark)}/shoplens-exports/orders_csv"
    write_csv(_t(spark, folder).orders, target)
    return read_csv(spark, target, ORDERS, exported=True)


# ---------------------------------------------------------------- models


def step_probability_fit(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators.models import step_probability_fit as fit

    t = _t(spark, folder)
    return fit(t.events, t.sessions, t.customers)


def segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators.models import segment_classifier as classify

    t = _t(spark, folder)
    return classify(t.customers, t.sessions, t.events, t.orders)


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators.models import purchase_propensity as score

    t = _t(spark, folder)
    return score(t.sessions, t.events, t.customers)
