"""Bringing a stored star schema up to date with a new delivery of raw rows.

Surrogate keys that were given once never change, so reports and extracts that hold them stay right. Facts
that came before their customer was known get the customer's key when it arrives. All tables are replaced
together, so readers never see half an update, and a failed one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import star
from shoplens.operators.joins import lookup_join
from shoplens.plans.star_load import CUSTOMER_FACTS, LAYER, OPEN_CUSTOMERS, open_customers, star_row_counts
from shoplens.schemas import DIM_CUSTOMER, STAR_TABLES
from shoplens.sources.storage import Warehouse


def _calendar(stored: DataFrame, delivery: dict[str, DataFrame]) -> DataFrame:
    """The stored calendar, extended to the delivery's first and last day."""
    new = star.activity_bounds(delivery["sessions"], delivery["events"], delivery["searches"], delivery["orders"])
    both = new.unionByName(stored.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")))
    return star.calendar(both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))


def update_star_schema(delivery: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Merge a delivery of raw tables into the star that ``load_star_schema(..., updatable=True)`` wrote.

    Customers and products that are known take the delivery's values; new ones are numbered on. Facts whose
    id is stored already are repeats and are left out, so applying a delivery twice changes nothing.
    Stored facts are copied without a shuffle while the keys to fill are few enough to broadcast.

    Returns per star table ``row_count``, ``added_rows``, and ``rekeyed_rows``: stored facts that got
    their customer's key."""
    stored = {name: warehouse.read(LAYER, name) for name in STAR_TABLES}
    before = {name: df.count() for name, df in stored.items()}
    attributes = [c for c in DIM_CUSTOMER.column_names if c not in ("customer_key", "customer_id")]
    customers = star.one_row_per_key(delivery["customers"], "customer_id", attributes)
    catalogue = star.one_row_per_key(delivery["products"], "product_id", [c for c in delivery["products"].columns if c != "product_id"])
    missing = warehouse.read(LAYER, OPEN_CUSTOMERS)

    with warehouse.replacing(LAYER) as replace:

        def put(name: str, df: DataFrame) -> DataFrame:
            return replace(df, name, STAR_TABLES[name])

        dim_c = put("dim_customer", star.merged_dimension(stored["dim_customer"], customers, "customer_id", "customer_key"))
        dim_p = put("dim_product", star.merged_dimension(stored["dim_product"], catalogue, "product_id", "product_key"))
        put("dim_date", _calendar(stored["dim_date"], delivery))

        new = {
            fact: delivery[entity].join(stored[fact].select(key), key, "left_anti")
            for fact, (entity, key) in (CUSTOMER_FACTS | {"fact_order_items": ("order_items", "order_item_id")}).items()
        }
        with warehouse.staged(new) as new:
            rows = {
                "fact_sessions": star.fact_sessions(new["fact_sessions"], dim_c),
                "fact_events": star.fact_events(new["fact_events"], dim_c, dim_p),
                "fact_searches": star.fact_searches(new["fact_searches"], dim_c, dim_p),
                "fact_orders": star.fact_orders(new["fact_orders"], dim_c),
                "fact_order_items": star.fact_order_items(new["fact_order_items"], dim_p),
            }
            keys = lookup_join(missing, dim_c.select("customer_id", "customer_key"), "customer_id")
            with warehouse.staged({"keys": keys}) as staged:
                filled = staged["keys"].where("customer_key is not null")
                rekeyed = {r["fact"]: r["n"] for r in filled.groupBy("fact").agg(F.count(F.lit(1)).alias("n")).collect()}
                for fact, added in rows.items():
                    old = stored[fact]
                    if rekeyed.get(fact):
                        key = CUSTOMER_FACTS[fact][1]
                        found = filled.where(F.col("fact") == fact).select(F.col("id").alias(key), F.col("customer_key").alias("_found"))
                        old = lookup_join(old, found, key).withColumn("customer_key", F.coalesce("customer_key", "_found")).select(*old.columns)
                    put(fact, old.unionByName(added))
                still = staged["keys"].where("customer_key is null").drop("customer_key")
                fresh = open_customers({entity: new[fact] for fact, (entity, _) in CUSTOMER_FACTS.items()}, dim_c)
                replace(still.unionByName(fresh), OPEN_CUSTOMERS)

    change = F.create_map(*[F.lit(x) for name in STAR_TABLES for x in (name, before[name])])
    filled_rows = F.create_map(*[F.lit(x) for name in STAR_TABLES for x in (name, rekeyed.get(name, 0))])
    return star_row_counts(warehouse.spark, warehouse).select(
        "table_name", "row_count", (F.col("row_count") - change[F.col("table_name")]).cast("bigint").alias("added_rows"),
        filled_rows[F.col("table_name")].cast("bigint").alias("rekeyed_rows"),
    )
