"""KPI reports: overview, funnel, search, channel, device, segment, day, hour and product.

Plan shape: orders are first aggregated to one row per session, then joined to the distinct
sessions, which are hash-partitioned by session id already, so the join adds no shuffle and no
key is hot on either side.  Reports by customer attribute aggregate to one row per customer
before looking the attribute up.  Rates and means are exact and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT, date_key, exact_mean, normalize_term, pct
from shoplens.functions.sqltext import sql_date_key, sql_mean, sql_pct
from shoplens.operators.joins import lookup_join, null_safe_join, one_row
from shoplens.operators.star import one_row_per_key

FUNNEL_COLUMNS = {
    "page_view": "page_view_sessions",
    "product_view": "product_view_sessions",
    "add_to_cart": "add_to_cart_sessions",
    "checkout": "checkout_sessions",
    "purchase": "purchase_sessions",
}


# ---------------------------------------------------------------- sessions and orders


def orders_per_session(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order session: ``orders``, ``revenue`` and ``amounts`` (non-NULL
    totals)."""
    return (
        orders.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("amounts"),
        )
    )


def sessions_with_orders(sessions: DataFrame, orders: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct sessions (``session_id`` plus ``columns``) with their order measures."""
    s = sessions.select("session_id", *columns).dropDuplicates(["session_id"])
    return s.join(orders_per_session(orders), "session_id", "left")


def _measures(prefix_sessions: str = "sessions") -> list:
    return [
        F.count(F.lit(1)).alias(prefix_sessions),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("amounts"), F.lit(0)).cast("bigint").alias("amounts"),
    ]


def _rolled_measures() -> list:
    return [
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("amounts").cast("bigint").alias("amounts"),
    ]


def _finish(df: DataFrame, keys: list[str], order_first: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT)
    conv = pct("orders", "sessions").alias("conversion_rate")
    aov = exact_mean(revenue, "amounts", when_empty=F.lit(0)).alias("average_order_value")
    cols = [*keys, *extra, "sessions", "orders", revenue.alias("revenue")]
    cols += [aov, conv] if order_first else [conv, aov]
    return df.select(*cols)


def performance_by(sessions: DataFrame, orders: DataFrame, attribute: str) -> DataFrame:
    """Sessions, orders, revenue, conversion rate and average order value per value of a session
    column (exact spelling; NULL is a group of its own)."""
    per = sessions_with_orders(sessions, orders, [attribute])
    return _finish(per.groupBy(attribute).agg(*_measures()), [attribute])


def channel_performance(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    return performance_by(sessions, orders, "traffic_source")


def device_performance(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    return performance_by(sessions, orders, "device")


def segment_performance(sessions: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment of the session's customer; unknown customers fall in the NULL row."""
    per = sessions_with_orders(sessions, orders, ["customer_id"])
    per_customer = per.groupBy("customer_id").agg(*_measures())
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    joined = lookup_join(per_customer, segments, "customer_id")
    return _finish(joined.groupBy("customer_segment").agg(*_rolled_measures()), ["customer_segment"])


def _known_session_customers(sessions: DataFrame, customers: DataFrame, keys: list) -> DataFrame:
    pairs = sessions.where(F.col("customer_id").isNotNull()).select(*keys, "customer_id").distinct()
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return pairs.join(known, "customer_id", "left_semi")


def executive_overview(sessions: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: sessions, known customers, matched orders, revenue, average order value and
    conversion rate."""
    per = sessions_with_orders(sessions, orders, [])
    main = per.agg(*_measures())
    cust = _known_session_customers(sessions, customers, []).agg(F.count(F.lit(1)).alias("customers"))
    row = one_row(main, cust)
    done = _finish(row, [], order_first=True, extra=("customers",))
    return done.select(
        "sessions", F.col("customers").cast("bigint").alias("customers"), "orders", "revenue",
        "average_order_value", "conversion_rate",
    )


def daily_overview(sessions: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The executive overview per day of session start (NULL starts form the NULL day)."""
    dated = sessions.withColumn("date_key", date_key("session_start"))
    per = sessions_with_orders(dated, orders, ["date_key", "customer_id"])
    main = per.groupBy("date_key").agg(*_measures())
    cust = _known_session_customers(dated, customers, ["date_key"]).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("customers")
    )
    joined = null_safe_join(main, cust, ["date_key"], "left")
    done = _finish(joined, ["date_key"], order_first=True, extra=("customers",))
    return done.select(
        "date_key", "sessions", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "orders", "revenue", "average_order_value", "conversion_rate",
    )


def hourly_traffic(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion by weekday (Monday 1) and hour of session start."""
    s = sessions.where(F.col("session_start").isNotNull()).select(
        "session_id",
        (F.weekday("session_start") + 1).cast("int").alias("day_of_week"),
        F.hour("session_start").cast("int").alias("hour"),
    )
    per = sessions_with_orders(s, orders, ["day_of_week", "hour"])
    agg = per.groupBy("day_of_week", "hour").agg(*_measures())
    return agg.select("day_of_week", "hour", "sessions", "orders", pct("orders", "sessions").alias("conversion_rate"))


# ---------------------------------------------------------------- funnel


def funnel(events: DataFrame) -> DataFrame:
    """One row: distinct sessions that logged each funnel event type (exact spelling)."""
    pairs = (
        events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(list(FUNNEL_COLUMNS)))
        .select("session_id", "event_type")
        .distinct()
    )
    return pairs.agg(
        *[F.count_if(F.col("event_type") == t).cast("bigint").alias(c) for t, c in FUNNEL_COLUMNS.items()]
    )


# ---------------------------------------------------------------- search


def _search_performance(searches: DataFrame, products: DataFrame, term) -> DataFrame:
    s = searches.select(term.alias("term"), "results_count", "clicked_product_id", "generated_purchase", "revenue")
    # Collapse rows to one per (term, clicked product) before looking the product up.
    pre = s.groupBy("term", "clicked_product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("results_count") == 0).alias("zero"),
        F.count_if(F.col("generated_purchase")).alias("bought"),
        F.sum("revenue").alias("revenue"),
    )
    known = products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("clicked_product_id"), F.lit(True).alias("known")
    ).distinct()
    flagged = lookup_join(pre, known, "clicked_product_id")
    agg = flagged.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("searches"),
        F.sum("zero").cast("bigint").alias("zero_result_searches"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("searches_with_click"),
        F.sum("bought").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
    )
    return agg.select(
        "term",
        "searches",
        "zero_result_searches",
        pct("zero_result_searches", "searches").alias("zero_result_rate"),
        "searches_with_click",
        pct("searches_with_click", "searches").alias("search_ctr"),
        "purchases",
        pct("purchases", "searches").alias("search_conversion_rate"),
        "revenue",
    )


def search_performance(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Per exact search term (NULL its own row): searches, zero results, clicks on known
    products, recorded purchases, revenue and rates over all searches of the term."""
    return _search_performance(searches, products, F.col("search_term")).withColumnRenamed("term", "search_term")


def normalized_search_performance(searches: DataFrame, products: DataFrame) -> DataFrame:
    """As :func:`search_performance`, per normalised term (case and stray blanks ignored)."""
    out = _search_performance(searches, products, normalize_term("search_term"))
    return out.where(F.col("term").isNotNull())


# ---------------------------------------------------------------- reference SQL

_MEASURES_SQL = """
  count(*) AS sessions,
  CAST(coalesce(sum(o.orders), 0) AS BIGINT) AS orders,
  CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(20,2)) AS revenue,
  coalesce(sum(o.amounts), 0) AS amounts"""

_SESSION_ORDERS_SQL = """
  SELECT session_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue,
         count(total_amount) AS amounts
  FROM shop_orders WHERE session_id IS NOT NULL GROUP BY session_id"""


def _by_attribute_sql(attr: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT session_id, {attr} FROM shop_sessions),
o AS ({_SESSION_ORDERS_SQL}),
g AS (SELECT s.{attr}, {_MEASURES_SQL}
      FROM s LEFT JOIN o ON s.session_id = o.session_id GROUP BY s.{attr})
SELECT {attr}, CAST(sessions AS BIGINT) AS sessions, orders, revenue,
       {sql_pct('orders', 'sessions')} AS conversion_rate,
       CASE WHEN amounts = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE {sql_mean('revenue', 'amounts')} END
         AS average_order_value
FROM g"""


CHANNEL_PERFORMANCE_SQL = _by_attribute_sql("traffic_source")
DEVICE_PERFORMANCE_SQL = _by_attribute_sql("device")

SEGMENT_PERFORMANCE_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id FROM shop_sessions),
seg AS (SELECT customer_id, max(customer_segment) AS customer_segment FROM shop_customers
        WHERE customer_id IS NOT NULL GROUP BY customer_id),
o AS ({_SESSION_ORDERS_SQL}),
g AS (SELECT seg.customer_segment, {_MEASURES_SQL}
      FROM s LEFT JOIN o ON s.session_id = o.session_id
      LEFT JOIN seg ON s.customer_id = seg.customer_id GROUP BY seg.customer_segment)
SELECT customer_segment, CAST(sessions AS BIGINT) AS sessions, orders, revenue,
       {sql_pct('orders', 'sessions')} AS conversion_rate,
       CASE WHEN amounts = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE {sql_mean('revenue', 'amounts')} END
         AS average_order_value
FROM g"""

EXECUTIVE_OVERVIEW_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id FROM shop_sessions),
o AS ({_SESSION_ORDERS_SQL}),
g AS (SELECT {_MEASURES_SQL} FROM s LEFT JOIN o ON s.session_id = o.session_id),
c AS (SELECT count(DISTINCT s.customer_id) AS customers FROM s
      WHERE s.customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
SELECT CAST(sessions AS BIGINT) AS sessions, CAST(customers AS BIGINT) AS customers, orders, revenue,
       CASE WHEN amounts = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE {sql_mean('revenue', 'amounts')} END
         AS average_order_value,
       {sql_pct('orders', 'sessions')} AS conversion_rate
FROM g, c"""

DAILY_OVERVIEW_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, customer_id, {sql_date_key('session_start')} AS date_key
           FROM shop_sessions),
o AS ({_SESSION_ORDERS_SQL}),
g AS (SELECT s.date_key, {_MEASURES_SQL},
             count(DISTINCT CASE WHEN s.customer_id IN (SELECT customer_id FROM shop_customers)
                                 THEN s.customer_id END) AS customers
      FROM s LEFT JOIN o ON s.session_id = o.session_id GROUP BY s.date_key)
SELECT date_key, CAST(sessions AS BIGINT) AS sessions, CAST(customers AS BIGINT) AS customers, orders,
       revenue,
       CASE WHEN amounts = 0 THEN CAST(0 AS DECIMAL(12,2)) ELSE {sql_mean('revenue', 'amounts')} END
         AS average_order_value,
       {sql_pct('orders', 'sessions')} AS conversion_rate
FROM g"""

HOURLY_TRAFFIC_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, CAST(isodow(session_start) AS INTEGER) AS day_of_week,
                  CAST(hour(session_start) AS INTEGER) AS hour
           FROM shop_sessions WHERE session_start IS NOT NULL),
o AS ({_SESSION_ORDERS_SQL}),
g AS (SELECT day_of_week, hour, {_MEASURES_SQL}
      FROM s LEFT JOIN o ON s.session_id = o.session_id GROUP BY day_of_week, hour)
SELECT day_of_week, hour, CAST(sessions AS BIGINT) AS sessions, orders,
       {sql_pct('orders', 'sessions')} AS conversion_rate
FROM g"""

FUNNEL_SQL = """
SELECT
  CAST(count(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS BIGINT) AS page_view_sessions,
  CAST(count(DISTINCT CASE WHEN event_type = 'product_view' THEN session_id END) AS BIGINT) AS product_view_sessions,
  CAST(count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END) AS BIGINT) AS add_to_cart_sessions,
  CAST(count(DISTINCT CASE WHEN event_type = 'checkout' THEN session_id END) AS BIGINT) AS checkout_sessions,
  CAST(count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS BIGINT) AS purchase_sessions
FROM shop_events"""


def _search_sql(term_expr: str, term_name: str, where: str = "") -> str:
    return f"""
WITH s AS (SELECT {term_expr} AS {term_name}, results_count, clicked_product_id, generated_purchase, revenue
           FROM shop_searches),
g AS (SELECT {term_name}, count(*) AS searches,
             count(*) FILTER (WHERE results_count = 0) AS zero_result_searches,
             count(*) FILTER (WHERE clicked_product_id IN (SELECT product_id FROM shop_products)) AS searches_with_click,
             count(*) FILTER (WHERE generated_purchase) AS purchases,
             coalesce(sum(revenue), 0) AS revenue
      FROM s {where} GROUP BY {term_name})
SELECT {term_name}, CAST(searches AS BIGINT) AS searches,
       CAST(zero_result_searches AS BIGINT) AS zero_result_searches,
       {sql_pct('zero_result_searches', 'searches')} AS zero_result_rate,
       CAST(searches_with_click AS BIGINT) AS searches_with_click,
       {sql_pct('searches_with_click', 'searches')} AS search_ctr,
       CAST(purchases AS BIGINT) AS purchases,
       {sql_pct('purchases', 'searches')} AS search_conversion_rate,
       CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM g"""


SEARCH_PERFORMANCE_SQL = _search_sql("search_term", "search_term")

# Lower case, edge white space removed, inner runs collapsed to one blank.
NORMALIZED_TERM_SQL = (
    "nullif(regexp_replace(regexp_replace(lower(search_term), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '')"
)
NORMALIZED_SEARCH_PERFORMANCE_SQL = _search_sql(NORMALIZED_TERM_SQL, "term", "WHERE term IS NOT NULL")
