"""Rebuilding the star schema from the raw tables.

Dimensions are written first and read back, so each fact joins the stored dimension rather than
recomputing it; all tables are replaced together, so a rerun gives identical tables and a failed
run changes none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import star
from shoplens.operators.joins import lookup_join
from shoplens.operators.quality import missing_references
from shoplens.schemas import STAR_TABLES
from shoplens.sources.storage import Warehouse

LAYER = "star"
OPEN_CUSTOMERS = "open_customers"
# Facts that name a customer: the raw table and the id of their rows.
CUSTOMER_FACTS = {
    "fact_sessions": ("sessions", "session_id"),
    "fact_events": ("events", "event_id"),
    "fact_searches": ("searches", "search_id"),
    "fact_orders": ("orders", "order_id"),
}


def load_star_schema(raw: dict[str, DataFrame], warehouse: Warehouse, updatable: bool = False) -> DataFrame:
    """Build and write the three dimensions, then the five facts; return ``table_name,
    row_count`` of each star table as written.

    An ``updatable`` star also keeps, in the table ``open_customers``, which facts name a customer that
    is not known yet, so that ``plans.star_update`` can fill their keys later."""
    spark = next(iter(raw.values())).sparkSession
    with warehouse.replacing(LAYER) as replace:

        def put(name: str, df: DataFrame) -> DataFrame:
            return replace(df, name, STAR_TABLES[name])

        dim_c = put("dim_customer", star.dim_customer(raw["customers"]))
        dim_p = put("dim_product", star.dim_product(raw["products"]))
        put("dim_date", star.dim_date(raw["sessions"], raw["events"], raw["searches"], raw["orders"]))
        put("fact_sessions", star.fact_sessions(raw["sessions"], dim_c))
        put("fact_events", star.fact_events(raw["events"], dim_c, dim_p))
        put("fact_searches", star.fact_searches(raw["searches"], dim_c, dim_p))
        put("fact_orders", star.fact_orders(raw["orders"], dim_c))
        put("fact_order_items", star.fact_order_items(raw["order_items"], dim_p))
        if updatable:
            replace(open_customers(raw, dim_c), OPEN_CUSTOMERS)
    return star_row_counts(spark, warehouse)


def open_customers(raw: dict[str, DataFrame], dim_customer: DataFrame) -> DataFrame:
    """``fact, id, customer_id`` of the facts whose customer the dimension lacks."""
    rows = [
        raw[entity].where("customer_id is not null").select(F.lit(fact).alias("fact"), F.col(key).alias("id"), "customer_id")
        for fact, (entity, key) in CUSTOMER_FACTS.items()
    ]
    named = reduce(DataFrame.unionByName, rows)
    unknown = missing_references(named, "customer_id", dim_customer, "customer_id", False).select(F.col("value").alias("customer_id"))
    return lookup_join(named, unknown, "customer_id", "inner").dropDuplicates(["fact", "id"]).select("fact", "id", "customer_id")


def star_row_counts(spark, warehouse: Warehouse) -> DataFrame:
    parts = [
        warehouse.read(LAYER, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
