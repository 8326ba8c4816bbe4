"""Declared schemas of the raw and star layers.

Every table is described once by a :class:`TableSpec`: its Spark schema, the maximum length of each
text column, its primary key (the first column) and its foreign keys.  Readers apply the schema
instead of inferring one, conforming checks the lengths, and the constraint checks are generated
from the keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
RATING = T.DecimalType(3, 1)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """One table: ordered columns, primary key (first column) and references to parents."""

    name: str
    columns: tuple[Column, ...]
    references: tuple[tuple[str, str], ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]


def _s(name: str, n: int) -> Column:
    return Column(name, T.StringType(), n)


def _c(name: str, dtype: T.DataType) -> Column:
    return Column(name, dtype)


# Raw layer: one table per landing entity, in load order (parents first).
CUSTOMERS = TableSpec(
    "customers",
    (
        _s("customer_id", 10),
        _s("name", 150),
        _s("email", 200),
        _c("birth_date", T.DateType()),
        _s("city", 100),
        _s("state", 2),
        _c("signup_date", T.DateType()),
        _s("customer_segment", 50),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        _s("product_id", 10),
        _s("product_name", 200),
        _s("category", 100),
        _s("subcategory", 100),
        _s("brand", 100),
        _c("price", MONEY),
        _c("cost", MONEY),
        _c("stock", T.IntegerType()),
        _c("rating", RATING),
        _c("is_active", T.BooleanType()),
    ),
)

SESSIONS = TableSpec(
    "sessions",
    (
        _s("session_id", 20),
        _s("customer_id", 10),
        _c("session_start", T.TimestampNTZType()),
        _s("device", 50),
        _s("traffic_source", 50),
        _c("session_duration_seconds", T.IntegerType()),
        _c("pages_viewed", T.IntegerType()),
    ),
    references=(("customer_id", "customers"),),
)

EVENTS = TableSpec(
    "events",
    (
        _s("event_id", 20),
        _s("session_id", 20),
        _s("customer_id", 10),
        _s("event_type", 50),
        _s("product_id", 10),
        _c("event_timestamp", T.TimestampNTZType()),
    ),
    references=(
        ("session_id", "sessions"),
        ("customer_id", "customers"),
        ("product_id", "products"),
    ),
)

SEARCHES = TableSpec(
    "searches",
    (
        _s("search_id", 20),
        _s("session_id", 20),
        _s("customer_id", 10),
        _s("search_term", 255),
        _c("results_count", T.IntegerType()),
        _s("clicked_product_id", 10),
        _c("generated_purchase", T.BooleanType()),
        _c("revenue", MONEY),
        _c("search_timestamp", T.TimestampNTZType()),
    ),
    references=(
        ("session_id", "sessions"),
        ("customer_id", "customers"),
        ("clicked_product_id", "products"),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        _s("order_id", 20),
        _s("session_id", 20),
        _s("customer_id", 10),
        _c("order_timestamp", T.TimestampNTZType()),
        _c("subtotal", MONEY),
        _c("discount_percentage", PERCENT),
        _c("discount_amount", MONEY),
        _c("shipping_cost", MONEY),
        _c("total_amount", MONEY),
        _s("payment_method", 50),
        _s("order_status", 50),
    ),
    references=(("session_id", "sessions"), ("customer_id", "customers")),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _s("order_item_id", 20),
        _s("order_id", 20),
        _s("product_id", 10),
        _c("quantity", T.IntegerType()),
        _c("unit_price", MONEY),
        _c("line_total", MONEY),
    ),
    references=(("order_id", "orders"), ("product_id", "products")),
)

# What the checkout captured for each purchase event; the input of order pricing.
CHECKOUT_TERMS = TableSpec(
    "checkout_terms",
    (
        _s("event_id", 20),
        _c("quantity", T.IntegerType()),
        _c("discount_percentage", PERCENT),
        _c("shipping_quote", MONEY),
        _s("payment_method", 50),
    ),
    references=(("event_id", "events"),),
)

# Unit costs as they were recorded; not part of the raw layer's loads.
COST_CHANGES = TableSpec(
    "cost_changes",
    (
        _s("change_id", 20),
        _s("product_id", 10),
        _c("changed_at", T.TimestampNTZType()),
        _c("cost", MONEY),
    ),
    references=(("product_id", "products"),),
)

# When each event first reached the raw layer; not part of its loads either.
EVENT_LOADS = TableSpec(
    "event_loads",
    (_s("event_id", 20), _c("loaded_at", T.TimestampNTZType())),
    references=(("event_id", "events"),),
)

RAW_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CUSTOMERS, PRODUCTS, SESSIONS, EVENTS, SEARCHES, ORDERS, ORDER_ITEMS)
}
ALL_INPUT_TABLES: dict[str, TableSpec] = {**RAW_TABLES, CHECKOUT_TERMS.name: CHECKOUT_TERMS}

# Star layer.
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        _c("customer_key", T.IntegerType()),
        _s("customer_id", 10),
        _s("name", 150),
        _c("birth_date", T.DateType()),
        _s("city", 100),
        _s("state", 2),
        _c("signup_date", T.DateType()),
        _s("customer_segment", 50),
    ),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (_c("product_key", T.IntegerType()),) + PRODUCTS.columns,
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        _c("date_key", T.IntegerType()),
        _c("full_date", T.DateType()),
        _c("year", T.IntegerType()),
        _c("quarter", T.IntegerType()),
        _c("month", T.IntegerType()),
        _s("month_name", 20),
        _c("day", T.IntegerType()),
        _c("day_of_week", T.IntegerType()),
        _s("day_name", 20),
        _c("is_weekend", T.BooleanType()),
    ),
)

FACT_SESSIONS = TableSpec(
    "fact_sessions",
    (
        _s("session_id", 20),
        _c("customer_key", T.IntegerType()),
        _c("session_start", T.TimestampNTZType()),
        _c("date_key", T.IntegerType()),
        _s("device", 50),
        _s("traffic_source", 50),
        _c("session_duration_seconds", T.IntegerType()),
        _c("pages_viewed", T.IntegerType()),
    ),
)

FACT_EVENTS = TableSpec(
    "fact_events",
    (
        _s("event_id", 20),
        _s("session_id", 20),
        _c("customer_key", T.IntegerType()),
        _c("product_key", T.IntegerType()),
        _c("date_key", T.IntegerType()),
        _s("event_type", 50),
        _c("event_timestamp", T.TimestampNTZType()),
    ),
)

FACT_SEARCHES = TableSpec(
    "fact_searches",
    (
        _s("search_id", 20),
        _s("session_id", 20),
        _c("customer_key", T.IntegerType()),
        _c("clicked_product_key", T.IntegerType()),
        _c("date_key", T.IntegerType()),
        _s("search_term", 255),
        _c("results_count", T.IntegerType()),
        _c("generated_purchase", T.BooleanType()),
        _c("revenue", MONEY),
        _c("search_timestamp", T.TimestampNTZType()),
    ),
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        _s("order_id", 20),
        _s("session_id", 20),
        _c("customer_key", T.IntegerType()),
        _c("date_key", T.IntegerType()),
        _c("order_timestamp", T.TimestampNTZType()),
        _c("subtotal", MONEY),
        _c("discount_percentage", PERCENT),
        _c("discount_amount", MONEY),
        _c("shipping_cost", MONEY),
        _c("total_amount", MONEY),
        _s("payment_method", 50),
        _s("order_status", 50),
    ),
)

FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    (
        _s("order_item_id", 20),
        _s("order_id", 20),
        _c("product_key", T.IntegerType()),
        _c("quantity", T.IntegerType()),
        _c("unit_price", MONEY),
        _c("line_total", MONEY),
    ),
)

STAR_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        DIM_CUSTOMER,
        DIM_PRODUCT,
        DIM_DATE,
        FACT_SESSIONS,
        FACT_EVENTS,
        FACT_SEARCHES,
        FACT_ORDERS,
        FACT_ORDER_ITEMS,
    )
}
