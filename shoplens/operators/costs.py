"""Unit costs over time: dated versions, and the sales made at each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT


def nearest_in_time(rows: DataFrame, key: str, order: list[str], value: Column, name: str, later: bool = False) -> DataFrame:
    """``rows`` with the nearest earlier (or ``later``) ``value`` of the same ``key`` as column ``name``.

    ``order`` starts with a time. ``value`` is a struct that starts with the same time, or NULL where a row has none to
    offer. Rows are compared within their day, and days hand on their nearest value, so a key with a large share of all
    rows is spread over as many tasks as it has days."""
    nearest = F.min if later else F.max
    sort = [F.col(c).desc() if later else F.col(c).asc() for c in order]
    dated = rows.withColumn("_day", F.to_date(order[0])).withColumn("_value", value)
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "_day").agg(nearest("_value").alias("_value"))
    carried = days.select(key, "_day", nearest("_value").over(before(key).orderBy(F.desc("_day") if later else F.asc("_day"))).alias("_carried"))
    same_day = dated.withColumn("_same", nearest("_value").over(before(key, "_day").orderBy(*sort)))
    return same_day.join(carried, [key, "_day"]).withColumn(name, F.coalesce("_same", "_carried")).drop("_day", "_value", "_same", "_carried")


def cost_versions(changes: DataFrame) -> DataFrame:
    """``product_id, valid_from, valid_to, cost``: each period in which a product's cost stayed the same.

    Of several changes with one time the last recorded holds (the highest ``change_id``). A change that repeats the
    cost before it starts no version; an unknown (NULL) cost is a value of its own. The last version is open."""
    holding = (
        changes.where("product_id is not null and changed_at is not null")
        .groupBy("product_id", F.col("changed_at").alias("valid_from")).agg(F.max(F.struct("change_id", "cost")).alias("last"))
        .select("product_id", "valid_from", F.col("last.cost").alias("cost"))
    )
    seen = nearest_in_time(holding, "product_id", ["valid_from"], F.struct("valid_from", "cost"), "before")
    versions = seen.where(F.col("before").isNull() | ~F.col("before.cost").eqNullSafe(F.col("cost"))).drop("before")
    ended = nearest_in_time(versions, "product_id", ["valid_from"], F.struct("valid_from"), "next", later=True)
    return ended.select("product_id", "valid_from", F.col("next.valid_from").alias("valid_to"), "cost")


def product_cost_history(changes: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per cost version: units, revenue and gross profit of the completed orders placed while it was in force.

    Sales before a product's first version are left out; a version without sales has zeros; the profit is NULL where
    the cost is unknown."""
    versions = cost_versions(changes)
    completed = orders.where("order_status = 'completed' and order_timestamp is not null").select("order_id", F.col("order_timestamp").alias("at"))
    sales = items.where("product_id is not null and quantity is not null and line_total is not null").join(completed, "order_id")
    starts = versions.select("product_id", F.col("valid_from").alias("at"), F.lit(False).alias("sale"))
    rows = starts.unionByName(sales.select("product_id", "at", F.lit(True).alias("sale"), "quantity", "line_total"), allowMissingColumns=True)
    # A sale at the very time of a change is booked at the new cost.
    booked = nearest_in_time(rows, "product_id", ["at", "sale"], F.when(~F.col("sale"), F.struct("at")), "version").where("sale and version is not null")
    sums = booked.groupBy("product_id", F.col("version.at").alias("valid_from")).agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    known = versions.join(sums, ["product_id", "valid_from"], "left")
    units, revenue = F.coalesce("units", F.lit(0)).cast("bigint"), F.coalesce("revenue", F.lit(0)).cast(AMOUNT)
    return known.select(
        "product_id", "valid_from", "valid_to", "cost", units.alias("units"), revenue.alias("revenue"),
        (revenue - units * F.col("cost")).cast("decimal(22,2)").alias("gross_profit"),
    )


#: The same by joining each version with the sales in its period.
PRODUCT_COST_HISTORY_SQL = """
WITH holding AS (
    SELECT product_id, changed_at, cost FROM shop_cost_changes
    WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id COLLATE "C" DESC) = 1
), started AS (
    SELECT * FROM holding
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at) = 1
         OR cost IS DISTINCT FROM lag(cost) OVER (PARTITION BY product_id ORDER BY changed_at)
), versions AS (
    SELECT product_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to, cost
    FROM started
), sales AS (
    SELECT i.product_id, o.order_timestamp, i.quantity, i.line_total
    FROM shop_order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'completed' AND i.quantity IS NOT NULL AND i.line_total IS NOT NULL
)
SELECT v.product_id, v.valid_from, v.valid_to, v.cost,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.line_total), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(s.line_total), 0) - coalesce(sum(s.quantity), 0) * v.cost AS DECIMAL(22,2)) AS gross_profit
FROM versions v
LEFT JOIN sales s ON s.product_id = v.product_id AND s.order_timestamp >= v.valid_from
                 AND (v.valid_to IS NULL OR s.order_timestamp < v.valid_to)
GROUP BY v.product_id, v.valid_from, v.valid_to, v.cost
"""
