"""Which visits earned an order: revenue credited to the traffic sources of all earlier visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT
from shoplens.operators.joins import lookup_join


def touches_before_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per order and traffic source with visits of the customer up to the order's time: ``visits``, and the
    ``first`` and ``last`` of them as (time, session id). ``source`` is empty for NULL, else has ``=`` before it.

    An as-of join without pairs of orders and visits: both are sorted together by time, per customer, source
    and day, and carry running sums. Days are summed up first and hand their sums on, so a customer with a large
    share of all visits is spread over as many tasks as there are days and sources."""
    source = F.when(F.col("traffic_source").isNull(), "").otherwise(F.concat(F.lit("="), "traffic_source")).alias("source")
    visits = (
        sessions.where("customer_id is not null and session_start is not null")
        .select("customer_id", source, F.col("session_start").alias("at"), "session_id").distinct()
        .withColumn("visit", F.struct("at", "session_id")).drop("session_id")
    )
    bought = orders.where("customer_id is not null and order_timestamp is not null and total_amount is not null")
    known = visits.groupBy("customer_id").agg(F.collect_set("source").alias("sources"))
    asked = lookup_join(bought.select("customer_id", F.col("order_timestamp").alias("at"), "order_id", "total_amount"), known, "customer_id", "inner")
    asked = asked.withColumn("source", F.explode("sources")).drop("sources")
    rows = visits.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    sums = {"visits": F.count("visit"), "first": F.min("visit"), "last": F.max("visit")}
    keys = ["customer_id", "source", "day"]
    earlier = Window.partitionBy("customer_id", "source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys).agg(*[x.alias(name) for name, x in sums.items()])
    carried = days.select(*keys, F.sum("visits").over(earlier).alias("_visits"), F.min("first").over(earlier).alias("_first"), F.max("last").over(earlier).alias("_last"))
    # Visits at the very time of an order come before it.
    so_far = Window.partitionBy(*keys).orderBy("at", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(*keys, "order_id", "total_amount", *[x.over(so_far).alias(name) for name, x in sums.items()]).where("order_id is not null")
    return running.join(carried, keys).select(
        "order_id", "total_amount", "source", (F.col("visits") + F.coalesce("_visits", F.lit(0))).alias("visits"),
        F.least("first", "_first").alias("first"), F.greatest("last", "_last").alias("last"),
    ).where("visits > 0")


def channel_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per traffic source that led to an order: orders it had a part in, and their revenue by three rules: all to
    the first visit's source, all to the last one's, and an equal share to each visit.

    Every visit of the order's customer up to the order counts. Orders without one are left out, so the
    three revenues have the same sum. Repeated session rows count once."""
    touches = touches_before_orders(orders, sessions)
    by_order = touches.groupBy("order_id", "total_amount").agg(
        F.sum("visits").alias("all"), F.min(F.struct("first", "source")).alias("first"), F.max(F.struct("last", "source")).alias("last"),
        F.collect_list(F.struct("source", "visits")).alias("touch"),
    )
    rows = by_order.select("total_amount", "all", F.col("first.source").alias("first"), F.col("last.source").alias("last"), F.explode("touch").alias("touch"))
    source, amount = F.col("touch.source"), F.col("total_amount")
    credited = lambda to: F.sum(F.when(F.col(to) == source, amount).otherwise(0)).cast(AMOUNT)
    return rows.groupBy(source.alias("source")).agg(
        F.count(F.lit(1)).alias("assisted_orders"), credited("first").alias("first_touch_revenue"), credited("last").alias("last_touch_revenue"),
        F.sum(amount.cast("double") * F.col("touch.visits") / F.col("all")).alias("linear_revenue"),
    ).select(F.when(F.col("source") != "", F.expr("substring(source, 2)")).alias("traffic_source"), "assisted_orders", "first_touch_revenue", "last_touch_revenue", "linear_revenue")


#: The same by joining every order with every earlier visit.
CHANNEL_ATTRIBUTION_SQL = """
WITH touches AS (
    SELECT o.order_id, o.total_amount, s.traffic_source, s.session_start, s.session_id
    FROM shop_orders o
    JOIN (SELECT DISTINCT customer_id, session_id, session_start, traffic_source FROM shop_sessions) s
      ON s.customer_id = o.customer_id AND s.session_start <= o.order_timestamp
    WHERE o.total_amount IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS touches,
           row_number() OVER (PARTITION BY order_id ORDER BY session_start, session_id) AS nth
    FROM touches
)
SELECT traffic_source, count(DISTINCT order_id) AS assisted_orders,
       CAST(coalesce(sum(total_amount) FILTER (nth = 1), 0) AS DECIMAL(20,2)) AS first_touch_revenue,
       CAST(coalesce(sum(total_amount) FILTER (nth = touches), 0) AS DECIMAL(20,2)) AS last_touch_revenue,
       sum(CAST(total_amount AS DOUBLE) / touches) AS linear_revenue
FROM ranked GROUP BY traffic_source
"""
