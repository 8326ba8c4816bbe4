"""Product reports: per-product funnel and revenue, category and brand roll-ups, margins,
top sellers, unmet demand, co-viewed pairs, the display catalogue and search vocabulary.

Events are deduplicated by event id and reduced to one row per product (or per session and
product) before any join, so the hot products never meet a join as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import AMOUNT, pct, ratio_pct
from shoplens.functions.sqltext import sql_pct, sql_ratio_pct
from shoplens.operators.ranking import dense_keys, top_k_per_group

PRODUCT_EVENT_TYPES = ("product_view", "add_to_cart", "purchase")
# Colours that combine with a subcategory into a search term.
SEARCH_COLORS = ("preto", "branco", "azul", "vermelho", "verde", "bege", "marrom", "rosa")


#: Events that a single task compares to find repeated deliveries.
EVENTS_PER_TASK = 250_000


def distinct_events(events: DataFrame, types: tuple[str, ...] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Events of the given exact types, one row per event id (deliveries of an id are copies).

    Large tables are dealt by event id to as many tasks as their rows need, so the memory of a task doesn't
    grow with the table."""
    e = events
    if types:
        e = e.where(F.col("event_type").isin(list(types)))
    if columns:
        e = e.select("event_id", *[c for c in columns if c != "event_id"])
    tasks = -(-events.count() // EVENTS_PER_TASK)
    if tasks > 1:
        e = e.repartition(tasks, "event_id")
    return e.dropDuplicates(["event_id"])


def product_event_counts(events: DataFrame) -> DataFrame:
    """Per product id: distinct product_view, add_to_cart and purchase events, latest view or
    cart time."""
    e = distinct_events(events, PRODUCT_EVENT_TYPES, ["product_id", "event_type", "event_timestamp"])
    t = F.col("event_type")
    return (
        e.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(t == "product_view").alias("product_views"),
            F.count_if(t == "add_to_cart").alias("add_to_carts"),
            F.count_if(t == "purchase").alias("purchases"),
            F.max(F.when(t.isin("product_view", "add_to_cart"), F.col("event_timestamp"))).alias("last_seen"),
        )
    )


def line_totals_per_product(order_items: DataFrame) -> DataFrame:
    """Per product id: units and line revenue of all its order lines (NULLs skipped)."""
    return order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )


def _with_product_keys(products: DataFrame) -> DataFrame:
    return dense_keys(products, ["product_id"], "product_key").withColumn("product_key", F.col("product_key").cast("int"))


def product_performance(products: DataFrame, events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per catalogue product: views, carts, purchases, rates and line revenue, keeping the
    order-join fan-out: each purchase event pairs with every order of its session and, inside a
    paired order, with every line of the product."""
    counts = product_event_counts(events).select("product_id", "product_views", "add_to_carts")
    purchases = (
        distinct_events(events, ("purchase",), ["session_id", "product_id"])
        .where(F.col("product_id").isNotNull())
        .groupBy("session_id", "product_id")
        .agg(F.count(F.lit(1)).alias("p"))
    )
    session_orders = (
        orders.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    order_session = orders.where(F.col("session_id").isNotNull()).select("order_id", "session_id")
    lines = (
        order_items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id", "line_total")
        .join(order_session, "order_id")
        .groupBy("session_id", "product_id")
        .agg(
            F.count_distinct("order_id").alias("k"),
            F.count(F.lit(1)).alias("m"),
            F.sum("line_total").alias("r"),
        )
    )
    paired = purchases.join(session_orders, "session_id", "left").join(lines, ["session_id", "product_id"], "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0))
    combos = F.when(n > 0, n - F.coalesce(F.col("k"), F.lit(0)) + F.coalesce(F.col("m"), F.lit(0))).otherwise(1)
    per_product = paired.groupBy("product_id").agg(
        F.sum(F.col("p") * combos).alias("purchases"),
        F.sum(F.col("p") * F.col("r")).alias("revenue"),
    )
    dim = _with_product_keys(products)
    out = dim.join(counts, "product_id", "left").join(per_product, "product_id", "left")
    views = F.coalesce(F.col("product_views"), F.lit(0)).cast("bigint")
    carts = F.coalesce(F.col("add_to_carts"), F.lit(0)).cast("bigint")
    bought = F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint")
    return out.select(
        "product_key", "product_id", "product_name", "category", "subcategory", "brand", "price",
        views.alias("product_views"),
        carts.alias("add_to_carts"),
        bought.alias("purchases"),
        pct(carts, views).alias("add_to_cart_rate"),
        pct(bought, views).alias("product_conversion_rate"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
    )


def product_performance_no_fanout(products: DataFrame, events: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per catalogue product, counting each purchase event and each order line once; revenue is
    the lines of the product in orders of sessions that purchased it."""
    counts = product_event_counts(events)
    bought_in = (
        distinct_events(events, ("purchase",), ["session_id", "product_id"])
        .where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
        .select("session_id", "product_id")
        .distinct()
    )
    order_session = orders.where(F.col("session_id").isNotNull()).select("order_id", "session_id")
    revenue = (
        order_items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id", "line_total")
        .join(order_session, "order_id")
        .join(bought_in, ["session_id", "product_id"], "left_semi")
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    dim = _with_product_keys(products)
    out = dim.join(counts, "product_id", "left").join(revenue, "product_id", "left")
    views = F.coalesce(F.col("product_views"), F.lit(0)).cast("bigint")
    carts = F.coalesce(F.col("add_to_carts"), F.lit(0)).cast("bigint")
    bought = F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint")
    return out.select(
        "product_key", "product_id",
        views.alias("product_views"),
        carts.alias("add_to_carts"),
        bought.alias("purchases"),
        pct(carts, views).alias("add_to_cart_rate"),
        pct(bought, views).alias("product_conversion_rate"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
    )


def _group_performance(products: DataFrame, events: DataFrame, order_items: DataFrame, keys: list[str]) -> DataFrame:
    per_product = (
        products.select("product_id", *keys)
        .join(product_event_counts(events), "product_id", "left")
        .join(line_totals_per_product(order_items), "product_id", "left")
    )
    agg = per_product.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("product_views"), F.lit(0)).cast("bigint").alias("product_views"),
        F.coalesce(F.sum("add_to_carts"), F.lit(0)).cast("bigint").alias("add_to_carts"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(AMOUNT).alias("revenue"),
    )
    return agg.withColumn("view_to_purchase_rate", pct("purchases", "product_views"))


def category_performance(products: DataFrame, events: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per (category, subcategory): products, views, carts, purchase events, units, revenue."""
    return _group_performance(products, events, order_items, ["category", "subcategory"])


def brand_performance(products: DataFrame, events: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per brand as stored: products, views, carts, purchase events, units, revenue."""
    return _group_performance(products, events, order_items, ["brand"])


def margin_by_category(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category: units, line revenue, cost of goods and gross margin of completed orders."""
    completed = orders.where(F.col("order_status") == "completed").select("order_id")
    sold = (
        order_items.where(F.col("quantity").isNotNull() & F.col("line_total").isNotNull() & F.col("product_id").isNotNull())
        .join(completed, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    costed = products.where(F.col("cost").isNotNull()).select("product_id", "category", "cost")
    per_product = sold.join(costed, "product_id").withColumn("cogs", F.col("units") * F.col("cost"))
    agg = per_product.groupBy("category").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(AMOUNT).alias("revenue"),
        F.sum("cogs").cast("decimal(22,2)").alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(22,2)")
    return agg.select(
        "category", "units", "revenue", "cost", margin.alias("margin"),
        F.when(F.col("revenue") != 0, ratio_pct(margin, "revenue")).cast("decimal(12,2)").alias("margin_pct"),
    )


def top_products_per_category(products: DataFrame, order_items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest line revenue per category (ties by product id)."""
    per_product = products.select("product_id", "category").join(
        line_totals_per_product(order_items).select("product_id", "revenue"), "product_id", "left"
    ).withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT))
    top = top_k_per_group(per_product, ["category"], [F.desc("revenue"), F.asc("product_id")], k)
    return top.select("category", F.col("rank").cast("int"), "product_id", "revenue")


def out_of_stock_demand(products: DataFrame, events: DataFrame) -> DataFrame:
    """Products with stock <= 0 that still have product views or cart additions."""
    counts = product_event_counts(events)
    empty = products.where(F.col("stock") <= 0).select("product_id", "stock", "is_active")
    out = empty.join(counts, "product_id").where((F.col("product_views") + F.col("add_to_carts")) > 0)
    return out.select(
        "product_id", "stock", "is_active",
        F.col("product_views").cast("bigint"), F.col("add_to_carts").cast("bigint"), "last_seen",
    )


# Products per session or order handled by one join task; larger ones are split into chunks.
PAIR_CHUNK = 1000


def _products_together(rows: DataFrame, group: str, count_as: str, chunk: int) -> DataFrame:
    """Unordered pairs of products that share a ``group``, with the number of groups they share.

    A group of ``k`` products is split into ``ceil(k / chunk)`` parts by product hash, and every part is
    joined with every part of the same group, so a group that holds a large share of the catalogue is
    spread over many tasks instead of producing all its pairs in one. Each unordered pair meets once in
    each orientation; ``product_a < product_b`` keeps one.
    """
    members = rows.where(F.col(group).isNotNull() & F.col("product_id").isNotNull()).select(group, "product_id").distinct()
    chunked = (
        members.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(group)))
        .where(F.col("_k") > 1)
        .withColumn("_n", F.ceil(F.col("_k") / F.lit(chunk)).cast("int"))
        .withColumn("_part", F.pmod(F.xxhash64("product_id"), F.col("_n")).cast("int"))
    )
    every_part = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    a = chunked.select(group, F.col("product_id").alias("product_a"), F.col("_part").alias("_pa"), every_part.alias("_pb"))
    b = chunked.select(group, F.col("product_id").alias("product_b"), F.col("_part").alias("_pb"), every_part.alias("_pa"))
    pairs = a.join(b, [group, "_pa", "_pb"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias(count_as))


def product_co_views(events: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Unordered pairs of products viewed in the same session, with the number of sessions."""
    return _products_together(events.where(F.col("event_type") == "product_view"), "session_id", "sessions", chunk)


def basket_pairs(items: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Unordered pairs of products bought in the same order, with the number of orders."""
    return _products_together(items, "order_id", "orders", chunk)


def product_catalog(products: DataFrame, active_only: bool = False) -> DataFrame:
    """Display name (subcategory, brand and the id's number) and sellable flag (stock > 0)."""
    number = F.regexp_extract(F.col("product_id"), r"(\d+)", 1)
    number_text = F.when(number != "", number.cast("decimal(38,0)").cast("string"))
    out = products.select(
        "product_id",
        F.concat_ws(" ", "subcategory", "brand", number_text).alias("display_name"),
        "category", "subcategory", "brand", "price", "stock",
        (F.col("stock") > 0).alias("is_sellable"),
    )
    return out.where(F.col("is_sellable")) if active_only else out


def search_vocabulary(products: DataFrame, colors: tuple[str, ...] = SEARCH_COLORS) -> DataFrame:
    """Every lower-case term describing a product: subcategory, brand, subcategory + colour and
    brand + subcategory."""
    sub, brand = F.lower(F.col("subcategory")), F.lower(F.col("brand"))
    forms = F.array(
        F.struct(F.lit("subcategory").alias("form"), F.array(sub).alias("terms")),
        F.struct(F.lit("brand").alias("form"), F.array(brand).alias("terms")),
        F.struct(
            F.lit("subcategory_color").alias("form"),
            F.when(sub.isNotNull(), F.transform(F.array(*[F.lit(c) for c in colors]), lambda c: F.concat(sub, F.lit(" "), c))).alias("terms"),
        ),
        F.struct(F.lit("brand_subcategory").alias("form"), F.array(F.concat(brand, F.lit(" "), sub)).alias("terms")),
    )
    rows = products.select("product_id", F.explode(forms).alias("f")).select(
        "product_id", F.col("f.form").alias("form"), F.explode_outer("f.terms").alias("term")
    )
    return rows.where(F.col("term").isNotNull())


# ---------------------------------------------------------------- reference SQL

_DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM shop_events)"

_PRODUCT_COUNTS_SQL = f"""
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         max(event_timestamp) FILTER (WHERE event_type IN ('product_view', 'add_to_cart')) AS last_seen
  FROM {_DISTINCT_EVENTS_SQL} e WHERE product_id IS NOT NULL GROUP BY product_id"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY product_id COLLATE "C") AS product_key, * FROM shop_products),
e AS {_DISTINCT_EVENTS_SQL},
pur AS (
  SELECT e.product_id, count(*) AS purchases, sum(i.line_total) AS revenue
  FROM e
  LEFT JOIN shop_orders o ON o.session_id = e.session_id
  LEFT JOIN shop_order_items i ON i.order_id = o.order_id AND i.product_id = e.product_id
  WHERE e.event_type = 'purchase' AND e.product_id IS NOT NULL
  GROUP BY e.product_id),
c AS ({_PRODUCT_COUNTS_SQL})
SELECT CAST(p.product_key AS INTEGER) AS product_key, p.product_id, p.product_name, p.category, p.subcategory,
       p.brand, p.price,
       CAST(coalesce(c.product_views, 0) AS BIGINT) AS product_views,
       CAST(coalesce(c.add_to_carts, 0) AS BIGINT) AS add_to_carts,
       CAST(coalesce(pur.purchases, 0) AS BIGINT) AS purchases,
       {sql_pct('coalesce(c.add_to_carts, 0)', 'coalesce(c.product_views, 0)')} AS add_to_cart_rate,
       {sql_pct('coalesce(pur.purchases, 0)', 'coalesce(c.product_views, 0)')} AS product_conversion_rate,
       CAST(coalesce(pur.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM p LEFT JOIN c ON c.product_id = p.product_id LEFT JOIN pur ON pur.product_id = p.product_id"""

PRODUCT_PERFORMANCE_NO_FANOUT_SQL = f"""
WITH p AS (SELECT row_number() OVER (ORDER BY product_id COLLATE "C") AS product_key, * FROM shop_products),
c AS ({_PRODUCT_COUNTS_SQL}),
r AS (
  SELECT i.product_id, sum(i.line_total) AS revenue
  FROM shop_order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE EXISTS (SELECT 1 FROM shop_events e WHERE e.event_type = 'purchase' AND e.session_id = o.session_id
                AND e.product_id = i.product_id)
  GROUP BY i.product_id)
SELECT CAST(p.product_key AS INTEGER) AS product_key, p.product_id,
       CAST(coalesce(c.product_views, 0) AS BIGINT) AS product_views,
       CAST(coalesce(c.add_to_carts, 0) AS BIGINT) AS add_to_carts,
       CAST(coalesce(c.purchases, 0) AS BIGINT) AS purchases,
       {sql_pct('coalesce(c.add_to_carts, 0)', 'coalesce(c.product_views, 0)')} AS add_to_cart_rate,
       {sql_pct('coalesce(c.purchases, 0)', 'coalesce(c.product_views, 0)')} AS product_conversion_rate,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM p LEFT JOIN c ON c.product_id = p.product_id LEFT JOIN r ON r.product_id = p.product_id"""


def _group_sql(keys: str) -> str:
    return f"""
WITH c AS ({_PRODUCT_COUNTS_SQL}),
l AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue FROM shop_order_items GROUP BY product_id),
g AS (SELECT {keys}, count(*) AS products, coalesce(sum(c.product_views), 0) AS product_views,
             coalesce(sum(c.add_to_carts), 0) AS add_to_carts, coalesce(sum(c.purchases), 0) AS purchases,
             coalesce(sum(l.units), 0) AS units, coalesce(sum(l.revenue), 0) AS revenue
      FROM shop_products p LEFT JOIN c ON c.product_id = p.product_id LEFT JOIN l ON l.product_id = p.product_id
      GROUP BY {keys})
SELECT {keys}, CAST(products AS BIGINT) AS products, CAST(product_views AS BIGINT) AS product_views,
       CAST(add_to_carts AS BIGINT) AS add_to_carts, CAST(purchases AS BIGINT) AS purchases,
       CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       {sql_pct('purchases', 'product_views')} AS view_to_purchase_rate
FROM g"""


CATEGORY_PERFORMANCE_SQL = _group_sql("category, subcategory")
BRAND_PERFORMANCE_SQL = _group_sql("brand")

MARGIN_BY_CATEGORY_SQL = f"""
WITH l AS (
  SELECT p.category, i.quantity, i.line_total, i.quantity * p.cost AS cogs
  FROM shop_order_items i
  JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'completed'
  JOIN shop_products p ON p.product_id = i.product_id AND p.cost IS NOT NULL
  WHERE i.quantity IS NOT NULL AND i.line_total IS NOT NULL),
g AS (SELECT category, sum(quantity) AS units, sum(line_total) AS revenue, sum(cogs) AS cost FROM l GROUP BY category)
SELECT category, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(cost AS DECIMAL(22,2)) AS cost, CAST(revenue - cost AS DECIMAL(22,2)) AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE {sql_ratio_pct('revenue - cost', 'revenue')} END AS margin_pct
FROM g"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT p.category, p.product_id, CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(20,2)) AS revenue
  FROM shop_products p LEFT JOIN shop_order_items i ON i.product_id = p.product_id
  GROUP BY p.category, p.product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id COLLATE "C") AS rank FROM r)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM k WHERE rank <= 5"""

OUT_OF_STOCK_DEMAND_SQL = f"""
WITH c AS ({_PRODUCT_COUNTS_SQL})
SELECT p.product_id, p.stock, p.is_active, CAST(c.product_views AS BIGINT) AS product_views,
       CAST(c.add_to_carts AS BIGINT) AS add_to_carts, c.last_seen
FROM shop_products p JOIN c ON c.product_id = p.product_id
WHERE p.stock <= 0 AND c.product_views + c.add_to_carts > 0"""

PRODUCT_CO_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT session_id, product_id FROM shop_events
           WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS sessions
FROM v a JOIN v b ON a.session_id = b.session_id AND a.product_id COLLATE "C" < b.product_id COLLATE "C"
GROUP BY a.product_id, b.product_id"""

BASKET_PAIRS_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders
FROM shop_order_items a JOIN shop_order_items b
  ON a.order_id = b.order_id AND a.product_id COLLATE "C" < b.product_id COLLATE "C"
GROUP BY a.product_id, b.product_id"""

PRODUCT_CATALOG_SQL = """
SELECT product_id,
       concat_ws(' ', subcategory, brand,
                 CAST(CAST(nullif(regexp_extract(product_id, '(\\d+)', 1), '') AS HUGEINT) AS VARCHAR)) AS display_name,
       category, subcategory, brand, price, stock, stock > 0 AS is_sellable
FROM shop_products"""

SEARCH_VOCABULARY_SQL = """
WITH colors(c) AS (VALUES ('preto'), ('branco'), ('azul'), ('vermelho'), ('verde'), ('bege'), ('marrom'), ('rosa')),
t AS (
  SELECT product_id, 'subcategory' AS form, lower(subcategory) AS term FROM shop_products
  UNION ALL SELECT product_id, 'brand', lower(brand) FROM shop_products
  UNION ALL SELECT product_id, 'subcategory_color', lower(subcategory) || ' ' || c FROM shop_products, colors
  UNION ALL SELECT product_id, 'brand_subcategory', lower(brand) || ' ' || lower(subcategory) FROM shop_products)
SELECT DISTINCT product_id, form, term FROM t WHERE term IS NOT NULL"""
