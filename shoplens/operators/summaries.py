"""Summaries of the raw tables, exact and approximate.

The approximate reports use Spark's mergeable sketches (HyperLogLog++ for distinct counts and
the Greenwald-Khanna quantile summary for percentiles), so their memory per group stays fixed
however large the group, and partial sketches are merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT, exact_mean, normalize_term
from shoplens.functions.sqltext import sql_mean
from shoplens.operators.ranking import top_k_per_group


def value_counts_desc(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per non-NULL value of ``column``, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column))
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    return value_counts_desc(events, "event_type", "events")


def payment_method_counts(orders: DataFrame) -> DataFrame:
    return value_counts_desc(orders, "payment_method", "orders")


def search_summary(searches: DataFrame) -> DataFrame:
    """One row: all searches, zero-result searches, clicked searches and recorded conversions."""
    return searches.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_searches"),
        F.count_if(F.col("results_count") == 0).cast("bigint").alias("zero_result_searches"),
        F.count("clicked_product_id").cast("bigint").alias("clicked_searches"),
        F.count_if(F.col("generated_purchase")).cast("bigint").alias("converting_searches"),
    )


def order_summary(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row over all orders: orders, order lines, revenue and the mean ticket."""
    o = orders.agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"), F.count("total_amount").alias("amounts")
    )
    i = order_items.agg(F.count(F.lit(1)).alias("order_items"))
    row = o.unionByName(i, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("orders", "revenue", "amounts", "order_items")])
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT)
    return row.select(
        F.col("orders").cast("bigint"), F.col("order_items").cast("bigint"), revenue.alias("revenue"),
        exact_mean(revenue, "amounts").alias("average_ticket"),
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(F.asc(order_by)).limit(n)


def zero_result_terms(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalised terms with the most zero-result searches (ties by term)."""
    per = (
        searches.select(normalize_term("search_term").alias("term"), "results_count")
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count_if(F.col("results_count") == 0).alias("zero_result_searches"), F.count(F.lit(1)).alias("searches"))
        .where(F.col("zero_result_searches") > 0)
        .withColumn("_all", F.lit(0))
    )
    top = top_k_per_group(per, ["_all"], [F.desc("zero_result_searches"), F.asc("term")], k)
    return top.select(
        F.col("rank").cast("int"), "term", F.col("zero_result_searches").cast("bigint"), F.col("searches").cast("bigint")
    )


# ---------------------------------------------------------------- approximate


def approx_daily_customers(events: DataFrame, precision: int = 14) -> DataFrame:
    """Per event day: an estimate of the distinct customers active, from a sketch of 2**``precision`` cells
    (standard error 0.8 % by default; small counts are nearly exact)."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("event_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision))).cast("bigint").alias("customers"))
    )


def approx_order_value_percentiles(orders: DataFrame, sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per traffic source of the order's session: order count and approximate median, 90th and
    99th percentile of the order total (each a real total of the group)."""
    s = sessions.select("session_id", "traffic_source").dropDuplicates(["session_id"])
    o = orders.where(F.col("total_amount").isNotNull() & F.col("session_id").isNotNull()).select("session_id", "total_amount")
    j = o.join(s, "session_id")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = j.groupBy("traffic_source").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
    return agg.select(
        "traffic_source", "orders",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_search_terms(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised terms with their counts.

    Counts are combined map-side per term (the vocabulary is small next to the searches), so the
    counts here are exact, which is within any allowed error.
    """
    per = (
        searches.select(normalize_term("search_term").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("searches"))
        .withColumn("_all", F.lit(0))
    )
    top = top_k_per_group(per, ["_all"], [F.desc("searches"), F.asc("term")], k)
    return top.select("term", "searches")


# ---------------------------------------------------------------- reference SQL

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS events FROM shop_events WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY events DESC"""

PAYMENT_METHOD_COUNTS_SQL = """
SELECT payment_method, CAST(count(*) AS BIGINT) AS orders FROM shop_orders WHERE payment_method IS NOT NULL
GROUP BY payment_method ORDER BY orders DESC"""

SEARCH_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_searches,
       CAST(count(*) FILTER (WHERE results_count = 0) AS BIGINT) AS zero_result_searches,
       CAST(count(clicked_product_id) AS BIGINT) AS clicked_searches,
       CAST(count(*) FILTER (WHERE generated_purchase) AS BIGINT) AS converting_searches
FROM shop_searches"""

ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue, count(total_amount) AS amounts
           FROM shop_orders),
i AS (SELECT count(*) AS order_items FROM shop_order_items)
SELECT CAST(orders AS BIGINT) AS orders, CAST(order_items AS BIGINT) AS order_items,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, {sql_mean('revenue', 'amounts')} AS average_ticket
FROM o, i"""

PREVIEW_ORDERS_SQL = 'SELECT * FROM shop_orders ORDER BY order_id COLLATE "C" LIMIT 5'

_NORMALIZED = "nullif(regexp_replace(regexp_replace(lower(search_term), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '')"

ZERO_RESULT_TERMS_SQL = f"""
WITH t AS (SELECT {_NORMALIZED} AS term, results_count FROM shop_searches),
g AS (SELECT term, count(*) FILTER (WHERE results_count = 0) AS zero_result_searches, count(*) AS searches
      FROM t WHERE term IS NOT NULL GROUP BY term HAVING count(*) FILTER (WHERE results_count = 0) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY zero_result_searches DESC, term COLLATE "C") AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, term, CAST(zero_result_searches AS BIGINT) AS zero_result_searches,
       CAST(searches AS BIGINT) AS searches
FROM r WHERE rank <= 20"""
