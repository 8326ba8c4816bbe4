"""The star schema: three dimensions with dense surrogate keys and five facts.

Facts keep their natural ids and gain the surrogate keys of their dimensions through left
lookups, so a lookup never adds or drops a row.  Dimensions are built first and, when written,
read back, so each is computed once however many facts use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import date_key
from shoplens.operators.joins import lookup_join
from shoplens.operators.products import EVENTS_PER_TASK
from shoplens.operators.ranking import dense_keys
from shoplens.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_EVENTS, FACT_ORDER_ITEMS, FACT_ORDERS, FACT_SEARCHES, FACT_SESSIONS


def one_row_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``; when a key has several different rows, the greatest whole
    row is kept, so the choice is the same on every run."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in columns])).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension: one row per customer id, keyed 1..n in id order, without e-mail."""
    attrs = [c for c in DIM_CUSTOMER.column_names if c not in ("customer_key", "customer_id")]
    rows = one_row_per_key(customers, "customer_id", attrs)
    return dense_keys(rows, ["customer_id"], "customer_key").withColumn("customer_key", F.col("customer_key").cast("int")).select(*DIM_CUSTOMER.column_names)


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: every catalogue row, keyed 1..n in product id order."""
    return dense_keys(products, ["product_id"], "product_key").withColumn("product_key", F.col("product_key").cast("int")).select(*DIM_PRODUCT.column_names)


def merged_dimension(stored: DataFrame, rows: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """``stored`` brought up to date with ``rows`` (one per ``natural`` id): known ids take the new values
    and keep their key, new ids are numbered on from the highest key in id order."""
    known = stored.select(natural, surrogate)
    highest = stored.agg(F.max(surrogate)).first()[0] or 0
    updated = rows.join(known, natural)
    added = dense_keys(rows.join(known, natural, "left_anti"), [natural], surrogate, first=highest + 1)
    added = added.withColumn(surrogate, F.col(surrogate).cast("int"))
    return stored.join(rows, natural, "left_anti").unionByName(updated).unionByName(added).select(*stored.columns)


def activity_bounds(sessions: DataFrame, events: DataFrame, searches: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: the earliest and latest activity date (NULL when there is none)."""
    parts = [
        df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"))
        for df, c in (
            (sessions, "session_start"),
            (events, "event_timestamp"),
            (searches, "search_timestamp"),
            (orders, "order_timestamp"),
        )
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(F.to_date(F.min("lo")).alias("lo"), F.to_date(F.max("hi")).alias("hi"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day from ``lo`` to ``hi`` inclusive with its calendar attributes."""
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ).select(*[F.col(c.name).cast(c.dtype) for c in DIM_DATE.columns])


def dim_date(sessions: DataFrame, events: DataFrame, searches: DataFrame, orders: DataFrame) -> DataFrame:
    """Calendar dimension covering the first to the last activity day, without gaps."""
    return calendar(activity_bounds(sessions, events, searches, orders))


def _key_map(dim: DataFrame, natural: str, surrogate: str) -> DataFrame:
    return dim.select(natural, surrogate)


def _first_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, whose rows are copies. Large tables are dealt by key before rows are compared: few are
    copies, so comparing them within the read tasks too would sort the table twice for nothing."""
    tasks = -(-df.count() // EVENTS_PER_TASK)
    return (df.repartition(tasks, key) if tasks > 1 else df).dropDuplicates([key])


def fact_sessions(sessions: DataFrame, dim_cust: DataFrame) -> DataFrame:
    distinct = _first_deliveries(sessions, "session_id")
    looked = lookup_join(distinct, _key_map(dim_cust, "customer_id", "customer_key"), "customer_id", source=sessions)
    return looked.withColumn("date_key", date_key("session_start")).select(*FACT_SESSIONS.column_names)


def fact_events(events: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    distinct = _first_deliveries(events, "event_id")
    looked = lookup_join(distinct, _key_map(dim_cust, "customer_id", "customer_key"), "customer_id", source=events)
    looked = lookup_join(looked, _key_map(dim_prod, "product_id", "product_key"), "product_id", source=events)
    return looked.withColumn("date_key", date_key("event_timestamp")).select(*FACT_EVENTS.column_names)


def fact_searches(searches: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    looked = lookup_join(searches, _key_map(dim_cust, "customer_id", "customer_key"), "customer_id")
    clicked = dim_prod.select(
        F.col("product_id").alias("clicked_product_id"), F.col("product_key").alias("clicked_product_key")
    )
    looked = lookup_join(looked, clicked, "clicked_product_id", source=searches)
    return looked.withColumn("date_key", date_key("search_timestamp")).select(*FACT_SEARCHES.column_names)


def fact_orders(orders: DataFrame, dim_cust: DataFrame) -> DataFrame:
    looked = lookup_join(orders, _key_map(dim_cust, "customer_id", "customer_key"), "customer_id")
    return looked.withColumn("date_key", date_key("order_timestamp")).select(*FACT_ORDERS.column_names)


def fact_order_items(order_items: DataFrame, dim_prod: DataFrame) -> DataFrame:
    looked = lookup_join(order_items, _key_map(dim_prod, "product_id", "product_key"), "product_id")
    return looked.select(*FACT_ORDER_ITEMS.column_names)
