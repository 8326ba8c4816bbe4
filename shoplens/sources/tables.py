"""Typed access to the shop's stored tables.

The landing tables are stored as Parquet files named ``shop_<entity>.parquet`` (and
``checkout_terms.parquet``) in one folder.  They are always read with their declared schema, so
a reader never infers types and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import ALL_INPUT_TABLES, TableSpec

# Stored file name (without extension) of each landing entity.
FILE_STEMS = {
    "customers": "shop_customers",
    "products": "shop_products",
    "sessions": "shop_sessions",
    "events": "shop_events",
    "searches": "shop_searches",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "checkout_terms": "checkout_terms",
}


def table_path(folder: str, entity: str) -> str:
    return f"{folder.rstrip('/')}/{FILE_STEMS[entity]}.parquet"


def read_parquet_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table with its declared schema, columns in declared order."""
    return spark.read.schema(spec.schema).parquet(path).select(*spec.column_names)


class ShopTables:
    """Lazily read landing tables of one folder: ``ShopTables(spark, folder).events``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def get(self, entity: str) -> DataFrame:
        if entity not in self._cache:
            self._cache[entity] = read_parquet_table(
                self.spark, table_path(self.folder, entity), ALL_INPUT_TABLES[entity]
            )
        return self._cache[entity]

    def __getattr__(self, entity: str) -> DataFrame:
        if entity.startswith("_") or entity not in FILE_STEMS:
            raise AttributeError(entity)
        return self.get(entity)

    def as_dict(self, entities=None) -> dict[str, DataFrame]:
        names = entities or [e for e in FILE_STEMS if e != "checkout_terms"]
        return {e: self.get(e) for e in names}
