"""Erasing customers from stored tables, while traffic and sales figures stay as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import lookup_join
from shoplens.plans.star_load import LAYER, OPEN_CUSTOMERS
from shoplens.sources.storage import Warehouse

#: Tables with one row per customer, or per fact that waits for one. Erasing removes rows from these only.
PERSONAL = {"customers", "shop_customers", "dim_customer", OPEN_CUSTOMERS}


def erase_customers(requests: DataFrame, warehouse: Warehouse, tables: dict[str, list[str]]) -> DataFrame:
    """Erase every ``customer_id`` of ``requests`` from ``tables`` (names by layer, the star layer among them).

    Their rows leave the tables of customers. Elsewhere only their ``customer_id`` or ``customer_key`` becomes NULL, so
    sessions, orders and revenue still add up. Returns per table ``row_count`` and ``erased_rows`` (removed or changed).

    Each layer is replaced in one step, the star last, since it knows the keys; so a run that failed half-way can be
    repeated, and repeating a finished one changes nothing. Old files go at once if ``warehouse`` wrote them. Those of
    earlier runs stay until the storage's retention rule takes them, and hold erased ids until then."""
    keys = warehouse.read(LAYER, "dim_customer", ["customer_id", "customer_key"])
    asked = requests.where("customer_id is not null").select("customer_id").distinct().join(keys, "customer_id", "left")
    result = []
    # The requests may come from a table that is about to be replaced.
    with warehouse.staged({"erased": asked}) as staged:
        for layer in sorted(tables, key=lambda name: name == LAYER):
            waiting = [OPEN_CUSTOMERS] if layer == LAYER and OPEN_CUSTOMERS not in tables[layer] and warehouse.exists(layer, OPEN_CUSTOMERS) else []
            with warehouse.replacing(layer) as put:
                for name in tables[layer] + waiting:
                    stored = warehouse.read(layer, name)
                    column = next((c for c in ("customer_id", "customer_key") if c in stored.columns), None)
                    if column is None:
                        rows, erased = stored.count(), 0
                    else:
                        gone = staged["erased"].where(F.col(column).isNotNull()).select(column, F.lit(True).alias("_gone"))
                        marked = lookup_join(stored, gone, column)
                        if name in PERSONAL:
                            left = marked.where("_gone is null").select(*stored.columns)
                        else:
                            left = marked.withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(*stored.columns)
                        named = stored.agg(F.count(column)).first()[0]
                        rows, still = put(left, name).agg(F.count(F.lit(1)), F.count(column)).first()
                        erased = named - still
                    if name not in waiting:
                        result.append((name, rows, erased))
    return warehouse.spark.createDataFrame(result, "table_name string, row_count bigint, erased_rows bigint")
