"""Customer analytics: lifetime value, RFM scores, sign-up cohorts, repeat buyers, tenure,
conflicting profile deliveries and session enrichment.

Everything keyed by customer is aggregated with map-side combining first, so the shop-counter
account that owns a tenth of all activity is reduced to one row before any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT, exact_mean, pct
from shoplens.functions.sqltext import sql_mean, sql_pct
from shoplens.operators.joins import lookup_join
from shoplens.operators.ranking import count_below
from shoplens.operators.star import one_row_per_key


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per ordering customer id: orders, completed orders, revenue, first and last order time and
    average order value."""
    agg = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "completed").alias("completed_orders"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("amounts"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT)
    return agg.select(
        "customer_id",
        F.col("orders").cast("bigint"),
        F.col("completed_orders").cast("bigint"),
        revenue.alias("revenue"),
        "first_order_at",
        "last_order_at",
        exact_mean(revenue, "amounts").alias("average_order_value"),
    )


def _score(measures: DataFrame, column: str, larger_is_worse: bool) -> DataFrame:
    """Attach ``1 + floor(5 * worse / N)`` where ``worse`` counts customers strictly worse."""
    below = count_below(measures, column)
    worse = (F.col("total") - F.col("below") - F.col("rows")) if larger_is_worse else F.col("below")
    score = (F.lit(1) + F.floor(worse * 5 / F.col("total"))).cast("int")
    table = below.select(column, score.alias(f"_score_{column}"))
    return lookup_join(measures, table, column)


def rfm_scores(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 of customers with completed orders."""
    done = orders.where(
        (F.col("order_status") == "completed") & F.col("order_timestamp").isNotNull() & F.col("customer_id").isNotNull()
    )
    measures = done.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("order_timestamp"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("monetary"),
    )
    scored = _score(measures, "recency_days", larger_is_worse=True)
    scored = _score(scored, "frequency", larger_is_worse=False)
    scored = _score(scored, "monetary", larger_is_worse=False)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("_score_recency_days").alias("r_score"),
        F.col("_score_frequency").alias("f_score"),
        F.col("_score_monetary").alias("m_score"),
    )


def signup_months(customers: DataFrame) -> DataFrame:
    """Per customer id with a sign-up date: the first day of the earliest sign-up month."""
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )


def signup_cohort_retention(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per sign-up month and month offset: cohort size, active customers and retention."""
    cohorts = signup_months(customers)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    visits = (
        sessions.where(F.col("customer_id").isNotNull() & F.col("session_start").isNotNull())
        .select("customer_id", F.trunc(F.to_date("session_start"), "month").alias("visit_month"))
        .distinct()
    )
    active = visits.join(cohorts, "customer_id").withColumn(
        "month_offset", F.months_between("visit_month", "cohort_month").cast("int")
    ).where(F.col("month_offset") >= 0)
    per = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    out = per.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        pct("active_customers", "cohort_size").alias("retention_pct"),
    )


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment: buyers, buyers with two or more orders and the repeat rate."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    joined = lookup_join(per_customer, segments, "customer_id", how="inner")
    agg = joined.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return agg.select(
        "customer_segment",
        F.col("buyers").cast("bigint"),
        F.col("repeat_buyers").cast("bigint"),
        pct("repeat_buyers", "buyers").alias("repeat_rate"),
    )


def customer_tenure(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Days since the earliest sign-up as of ``as_of``, never below zero (NULL without one)."""
    first = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    days = F.datediff(F.lit(as_of), F.col("signup_date"))
    return first.select(
        "customer_id", "signup_date",
        F.when(F.col("signup_date").isNotNull(), F.greatest(days, F.lit(0))).cast("int").alias("tenure_days"),
    )


def conflicting_customers(customers: DataFrame) -> DataFrame:
    """Customer ids delivered with two or more different rows, and the columns that differ."""
    attrs = [c for c in customers.columns if c != "customer_id"]
    versions = customers.where(F.col("customer_id").isNotNull()).distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in attrs:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per = versions.groupBy("customer_id").agg(*aggs).where(F.col("versions") >= 2)
    differs = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in attrs
    ]
    return per.select(
        "customer_id",
        F.col("versions").cast("bigint"),
        F.array_sort(F.array_compact(F.array(*differs))).alias("columns"),
    )


def enrich_sessions(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct sessions with the segment of their customer (NULL when unknown)."""
    distinct = sessions.dropDuplicates(["session_id"])
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    return lookup_join(distinct, segments, "customer_id").select(*sessions.columns, "customer_segment")


# ---------------------------------------------------------------- reference SQL

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH g AS (
  SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE order_status = 'completed') AS completed_orders,
         coalesce(sum(total_amount), 0) AS revenue, count(total_amount) AS amounts,
         min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(orders AS BIGINT) AS orders, CAST(completed_orders AS BIGINT) AS completed_orders,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, first_order_at, last_order_at,
       {sql_mean('revenue', 'amounts')} AS average_order_value
FROM g"""

RFM_SCORES_SQL = """
WITH m AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - CAST(max(order_timestamp) AS DATE) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM shop_orders
  WHERE order_status = 'completed' AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.recency_days > m.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.frequency < m.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.monetary < m.monetary) / n.n) AS INTEGER) AS m_score
FROM m, n"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', min(signup_date)) AS cohort_month FROM shop_customers
           WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
v AS (SELECT DISTINCT customer_id, date_trunc('month', session_start) AS visit_month FROM shop_sessions
      WHERE customer_id IS NOT NULL AND session_start IS NOT NULL),
a AS (SELECT c.cohort_month,
             CAST(datediff('month', c.cohort_month, v.visit_month) AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM v JOIN c ON c.customer_id = v.customer_id
      WHERE v.visit_month >= c.cohort_month GROUP BY 1, 2)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.month_offset, CAST(z.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       {sql_pct('a.active_customers', 'z.cohort_size')} AS retention_pct
FROM a JOIN z ON z.cohort_month = a.cohort_month"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH seg AS (SELECT customer_id, max(customer_segment) AS customer_segment FROM shop_customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id),
o AS (SELECT customer_id, count(*) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT seg.customer_segment, count(*) AS buyers, count(*) FILTER (WHERE o.n >= 2) AS repeat_buyers
      FROM o JOIN seg ON seg.customer_id = o.customer_id GROUP BY seg.customer_segment)
SELECT customer_segment, CAST(buyers AS BIGINT) AS buyers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       {sql_pct('repeat_buyers', 'buyers')} AS repeat_rate
FROM g"""

CUSTOMER_TENURE_SQL = """
SELECT customer_id, min(signup_date) AS signup_date,
       CAST(CASE WHEN min(signup_date) IS NULL THEN NULL ELSE greatest(DATE '2025-01-01' - min(signup_date), 0) END AS INTEGER) AS tenure_days
FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ENRICH_SESSIONS_SQL = """
WITH seg AS (SELECT customer_id, max(customer_segment) AS customer_segment FROM shop_customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT DISTINCT s.*, seg.customer_segment FROM shop_sessions s LEFT JOIN seg ON seg.customer_id = s.customer_id"""


def _conflicting_customers_sql() -> str:
    attrs = ["name", "email", "birth_date", "city", "state", "signup_date", "customer_segment"]
    counts = ",\n       ".join(
        f"count(DISTINCT {a}) + max(CASE WHEN {a} IS NULL THEN 1 ELSE 0 END) AS n_{a}" for a in attrs
    )
    flags = ", ".join(f"CASE WHEN n_{a} > 1 THEN '{a}' END" for a in attrs)
    return f"""
WITH d AS (SELECT DISTINCT * FROM shop_customers WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, count(*) AS versions,
       {counts}
      FROM d GROUP BY customer_id HAVING count(*) >= 2)
SELECT customer_id, CAST(versions AS BIGINT) AS versions, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS columns
FROM g"""


CONFLICTING_CUSTOMERS_SQL = _conflicting_customers_sql()
