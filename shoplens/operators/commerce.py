"""Business rules of the shop applied to recorded data: the purchase of each session, order
pricing from checkout terms, business ids, search attribution, and the clickstream funnel
measured per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_STEPS, normalize_term, pct, round_cents, seconds_between
from shoplens.functions.sqltext import sql_pct
from shoplens.operators.joins import lookup_join
from shoplens.operators.products import distinct_events
from shoplens.operators.ranking import dense_keys
from shoplens.operators.reports import NORMALIZED_TERM_SQL
from shoplens.operators.star import one_row_per_key

# Orders whose discounted subtotal reaches this amount ship free.
FREE_SHIPPING_FROM = 250
MONEY12 = "decimal(12,2)"


# ---------------------------------------------------------------- purchases and orders


def session_purchase(events: DataFrame) -> DataFrame:
    """Per session: the latest purchase (by timestamp, then event id; a NULL time ranks lowest)
    and the number of distinct purchase events."""
    p = distinct_events(events, ("purchase",), ["session_id", "product_id", "event_timestamp"]).where(
        F.col("session_id").isNotNull()
    )
    rank = F.struct(F.col("event_timestamp").isNotNull(), F.col("event_timestamp"), F.col("event_id"))
    latest = F.struct("event_id", "product_id", "event_timestamp")
    agg = p.groupBy("session_id").agg(F.max_by(latest, rank).alias("l"), F.count(F.lit(1)).alias("purchases"))
    return agg.select("session_id", "l.event_id", "l.product_id", "l.event_timestamp", F.col("purchases").cast("bigint"))


def price_orders(purchases: DataFrame) -> DataFrame:
    """Price purchases that carry ``price``, ``quantity``, ``discount_percentage`` and
    ``shipping_quote``: subtotal, discount rounded half up to cents, free shipping from 250.00
    after discount, and the total.  A NULL input makes the amounts that use it NULL."""
    subtotal = (F.col("price") * F.col("quantity")).cast(MONEY12)
    discount = round_cents(F.col("subtotal") * F.col("discount_percentage") / 100).cast(MONEY12)
    net = F.col("subtotal") - F.col("discount_amount")
    shipping = (
        F.when(net.isNull(), F.lit(None))
        .when(net >= FREE_SHIPPING_FROM, F.lit(0))
        .otherwise(F.col("shipping_quote"))
        .cast("decimal(10,2)")
    )
    return (
        purchases.withColumn("unit_price", F.col("price"))
        .withColumn("subtotal", subtotal)
        .withColumn("discount_amount", discount)
        .withColumn("shipping_cost", shipping)
        .withColumn("total_amount", (net + F.col("shipping_cost")).cast(MONEY12))
    )


def derive_orders(events: DataFrame, checkout_terms: DataFrame, products: DataFrame) -> DataFrame:
    """One completed order per distinct purchase event with checkout terms and a known product."""
    p = distinct_events(events, ("purchase",))
    terms = checkout_terms.select("event_id", "quantity", "discount_percentage", "shipping_quote", "payment_method")
    with_terms = p.join(terms, "event_id")
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "price")
    priced = price_orders(lookup_join(with_terms, prices, "product_id", how="inner"))
    return priced.select(
        "event_id", "session_id", "customer_id", "product_id",
        F.col("event_timestamp").alias("order_timestamp"),
        "quantity", "unit_price", "subtotal", "discount_percentage", "discount_amount", "shipping_cost",
        "total_amount", "payment_method", F.lit("completed").alias("order_status"),
    )


def derive_order_items(orders: DataFrame) -> DataFrame:
    """One line per derived order; the line total is the subtotal before discount."""
    return orders.select("event_id", "product_id", "quantity", "unit_price", F.col("subtotal").cast(MONEY12).alias("line_total"))


def business_ids(orders: DataFrame) -> DataFrame:
    """Sequential ids in (order time, event id) order, NULL times first: ``O`` + 7 digits and
    ``OI`` + 8 digits, wider numbers written in full."""
    numbered = dense_keys(
        orders.select("event_id", "order_timestamp"),
        [F.col("order_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first()],
        "_n",
    )
    return numbered.select(
        "event_id",
        F.format_string("O%07d", F.col("_n")).alias("order_id"),
        F.format_string("OI%08d", F.col("_n")).alias("order_item_id"),
    )


def attribute_searches(searches: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Per search: whether the clicked product is the session's (latest) purchase, and the
    one-unit list price credited when it is."""
    bought = session_purchase(events).select("session_id", F.col("product_id").alias("purchased_product_id"))
    s = searches.select("search_id", "session_id", "clicked_product_id", "results_count")
    return credit_searches(s.join(bought, "session_id", "left"), products)


def credit_searches(with_purchase: DataFrame, products: DataFrame) -> DataFrame:
    """Searches with their session's ``purchased_product_id``: whether the click led to it, and the revenue credited."""
    prices = products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("clicked_product_id"), F.col("price").alias("_price"), F.lit(True).alias("_known")
    )
    priced = lookup_join(with_purchase, prices, "clicked_product_id")
    clicked = F.col("clicked_product_id").isNotNull() & F.coalesce(F.col("results_count") != 0, F.lit(True))
    generated = clicked & F.coalesce(F.col("clicked_product_id") == F.col("purchased_product_id"), F.lit(False))
    revenue = F.when(F.col("generated_purchase"), F.col("_price")).otherwise(F.lit(0)).cast("decimal(10,2)")
    return (
        priced.withColumn("generated_purchase", generated)
        .select("search_id", "session_id", "clicked_product_id", "purchased_product_id", "generated_purchase", revenue.alias("revenue"))
    )


# ---------------------------------------------------------------- funnel per session


def step_times(events: DataFrame) -> DataFrame:
    """Per session id of the events: the earliest non-NULL time of each funnel step
    (``t_page_view`` ... ``t_purchase``)."""
    e = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(list(FUNNEL_STEPS)))
    return e.groupBy("session_id").agg(
        *[F.min(F.when(F.col("event_type") == s, F.col("event_timestamp"))).alias(f"t_{s}") for s in FUNNEL_STEPS]
    )


def ordered_progress(times: DataFrame) -> DataFrame:
    """Add ``reached_<step>``: a step is reached when the previous one was and its own first
    time is not earlier."""
    out = times.withColumn("reached_page_view", F.col("t_page_view").isNotNull())
    for prev, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:]):
        reached = (
            F.col(f"reached_{prev}") & F.col(f"t_{step}").isNotNull() & (F.col(f"t_{step}") >= F.col(f"t_{prev}"))
        )
        out = out.withColumn(f"reached_{step}", F.coalesce(reached, F.lit(False)))
    return out


def funnel_transitions(events: DataFrame, sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (segment, device, step): sessions entering, reaching, reach rate and mean delay."""
    progress = ordered_progress(step_times(events))
    s = sessions.select("session_id", "customer_id", "device").dropDuplicates(["session_id"])
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    attrs = lookup_join(s, segments, "customer_id").select("session_id", "customer_segment", "device")
    joined = progress.join(attrs, "session_id", "left")
    steps = F.array(
        *[
            F.struct(
                F.lit(step).alias("step"),
                F.col(f"reached_{prev}").alias("entered"),
                F.col(f"reached_{step}").alias("reached"),
                F.when(
                    F.col(f"reached_{step}"), F.timestamp_diff("MICROSECOND", F.col(f"t_{prev}"), F.col(f"t_{step}"))
                ).alias("delay_us"),
            )
            for prev, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])
        ]
    )
    rows = joined.select("customer_segment", "device", F.explode(steps).alias("x")).where("x.entered")
    agg = rows.groupBy("customer_segment", "device", F.col("x.step").alias("step")).agg(
        F.count(F.lit(1)).alias("entering"),
        F.count_if("x.reached").alias("reaching"),
        F.avg(F.col("x.delay_us") / 1_000_000).alias("mean_delay_seconds"),
    )
    return agg.select(
        "customer_segment", "device", "step",
        F.col("entering").cast("bigint"), F.col("reaching").cast("bigint"),
        pct("reaching", "entering").alias("reach_rate"),
        F.col("mean_delay_seconds").cast("double"),
    )


def session_engagement(events: DataFrame) -> DataFrame:
    """Per session with events: counts, first and last time, active seconds, deepest funnel
    stage reached in any order, and whether it bounced (one event)."""
    e = distinct_events(events, None, ["session_id", "event_type", "event_timestamp"]).where(F.col("session_id").isNotNull())
    stage = F.when(F.col("event_type") == "page_view", 1)
    for i, s in enumerate(FUNNEL_STEPS[1:], start=2):
        stage = stage.when(F.col("event_type") == s, i)
    agg = e.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count_if(F.col("event_type") == "product_view").alias("product_views"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.coalesce(F.max(stage.otherwise(0)), F.lit(0)).alias("deepest_stage"),
    )
    return agg.select(
        "session_id",
        F.col("events").cast("bigint"),
        F.col("page_views").cast("bigint"),
        F.col("product_views").cast("bigint"),
        "first_event_at",
        "last_event_at",
        seconds_between("last_event_at", "first_event_at").alias("active_seconds"),
        F.col("deepest_stage").cast("int"),
        (F.col("events") == 1).alias("bounced"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per day of a session's first cart addition: carting sessions, those without any
    purchase, and the abandonment rate."""
    e = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin("add_to_cart", "purchase"))
    per = e.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "add_to_cart", F.col("event_timestamp"))).alias("first_cart"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    carts = per.where(F.col("first_cart").isNotNull()).select(
        F.to_date("first_cart").alias("cart_date"), (F.col("purchases") == 0).alias("abandoned")
    )
    agg = carts.groupBy("cart_date").agg(F.count(F.lit(1)).alias("cart_sessions"), F.count_if("abandoned").alias("abandoned_sessions"))
    return agg.select(
        "cart_date", F.col("cart_sessions").cast("bigint"), F.col("abandoned_sessions").cast("bigint"),
        pct("abandoned_sessions", "cart_sessions").alias("abandonment_rate"),
    )


def reconcile_purchases_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions whose count of purchase events differs from their count of recorded orders."""
    p = (
        distinct_events(events, ("purchase",), ["session_id"])
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("purchase_events"))
    )
    o = orders.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count(F.lit(1)).alias("orders"))
    j = p.join(o, "session_id", "full")
    pe = F.coalesce(F.col("purchase_events"), F.lit(0)).cast("bigint")
    oc = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return j.select("session_id", pe.alias("purchase_events"), oc.alias("orders"), (oc - pe).alias("difference")).where(
        F.col("difference") != 0
    )


def time_to_purchase(sessions: DataFrame, events: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer segment and device, how many seconds pass from session start to the first purchase.

    Sessions without a start, or whose first purchase precedes it, are left out. Percentiles are exact:
    sessions are counted by second first, so a group is ranked over its distinct durations.
    """
    bought = events.where((F.col("event_type") == "purchase") & F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_timestamp").alias("_bought_at")
    )
    started = sessions.where(F.col("session_start").isNotNull()).select("session_id", "customer_id", "session_start", "device")
    timed = started.dropDuplicates(["session_id"]).join(bought, "session_id").where(F.col("_bought_at") >= F.col("session_start"))
    segments = one_row_per_key(customers, "customer_id", ["customer_segment"])
    group = ["customer_segment", "device"]
    counted = (
        lookup_join(timed, segments, "customer_id")
        .groupBy(*group, seconds_between("_bought_at", "session_start").alias("_seconds"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    whole = Window.partitionBy(*group)
    ranked = counted.select(
        "*", F.sum("_n").over(whole).alias("_all"), F.sum("_n").over(whole.orderBy("_seconds")).alias("_up_to")
    )
    at = lambda percent: F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("_seconds")))
    return ranked.groupBy(*group).agg(
        F.sum("_n").alias("sessions"), F.min("_seconds").alias("min_seconds"),
        *[at(p).alias(f"p{p}_seconds") for p in (25, 50, 75, 90)],
        F.max("_seconds").alias("max_seconds"),
        (F.sum(F.col("_seconds") * F.col("_n")) / F.sum("_n")).alias("mean_seconds"),
    )


def search_refinements(searches: DataFrame) -> DataFrame:
    """Per session, how often the shopper changed the search term, and how often before any click.

    Terms compare without regard to case and extra blanks. Searches without session, time or term are
    left out.
    """
    known = searches.where(F.col("session_id").isNotNull() & F.col("search_timestamp").isNotNull()).select(
        "session_id", "search_timestamp", "search_id", normalize_term("search_term").alias("_term"),
        F.col("clicked_product_id").isNotNull().alias("_click"),
    ).where(F.col("_term").isNotNull())
    in_order = Window.partitionBy("session_id").orderBy("search_timestamp", "search_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = known.select(
        "session_id", "_click", (F.col("_term") != F.lag("_term").over(in_order)).alias("_refined"),
        F.coalesce(F.max("_click").over(earlier), F.lit(False)).alias("_clicked_before"),
    )
    return steps.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("_refined").alias("refinements"),
        F.count_if(F.col("_refined") & ~F.col("_clicked_before")).alias("refinements_before_click"),
        F.max("_click").alias("clicked"),
    )


# ---------------------------------------------------------------- reference SQL

SESSION_PURCHASE_SQL = """
WITH p AS (SELECT DISTINCT event_id, session_id, product_id, event_timestamp FROM shop_events
           WHERE event_type = 'purchase' AND session_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id
                                   ORDER BY event_timestamp DESC NULLS LAST, event_id COLLATE "C" DESC) AS rn,
             count(*) OVER (PARTITION BY session_id) AS purchases FROM p)
SELECT session_id, event_id, product_id, event_timestamp, CAST(purchases AS BIGINT) AS purchases FROM r WHERE rn = 1"""

DERIVE_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase'),
j AS (SELECT p.event_id, p.session_id, p.customer_id, p.product_id, p.event_timestamp, t.quantity,
             t.discount_percentage, t.shipping_quote, t.payment_method, pr.price,
             CAST(pr.price * t.quantity AS DECIMAL(12,2)) AS subtotal
      FROM p JOIN checkout_terms t ON t.event_id = p.event_id JOIN shop_products pr ON pr.product_id = p.product_id),
d AS (SELECT *, CAST(round(subtotal * discount_percentage * 0.01, 2) AS DECIMAL(12,2)) AS discount_amount FROM j),
s AS (SELECT *, CAST(CASE WHEN subtotal - discount_amount IS NULL THEN NULL
                          WHEN subtotal - discount_amount >= 250 THEN 0 ELSE shipping_quote END AS DECIMAL(10,2))
                  AS shipping_cost FROM d)
SELECT event_id, session_id, customer_id, product_id, event_timestamp AS order_timestamp, quantity,
       price AS unit_price, subtotal, discount_percentage, discount_amount, shipping_cost,
       CAST(subtotal - discount_amount + shipping_cost AS DECIMAL(12,2)) AS total_amount, payment_method,
       'completed' AS order_status
FROM s"""

DERIVE_ORDER_ITEMS_SQL = f"""
SELECT event_id, product_id, quantity, unit_price, CAST(subtotal AS DECIMAL(12,2)) AS line_total
FROM ({DERIVE_ORDERS_SQL})"""

BUSINESS_IDS_SQL = f"""
WITH n AS (SELECT event_id, row_number() OVER (ORDER BY order_timestamp NULLS FIRST, event_id COLLATE "C") AS n
           FROM ({DERIVE_ORDERS_SQL}))
SELECT event_id, 'O' || lpad(CAST(n AS VARCHAR), CAST(greatest(7, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS order_id,
       'OI' || lpad(CAST(n AS VARCHAR), CAST(greatest(8, length(CAST(n AS VARCHAR))) AS INTEGER), '0') AS order_item_id
FROM n"""

ATTRIBUTE_SEARCHES_SQL = f"""
WITH b AS (SELECT session_id, product_id AS purchased_product_id FROM ({SESSION_PURCHASE_SQL})),
j AS (SELECT s.search_id, s.session_id, s.clicked_product_id, b.purchased_product_id,
             s.clicked_product_id IS NOT NULL AND coalesce(s.results_count <> 0, true)
               AND coalesce(s.clicked_product_id = b.purchased_product_id, false) AS generated_purchase,
             p.price
      FROM shop_searches s LEFT JOIN b ON b.session_id = s.session_id
      LEFT JOIN shop_products p ON p.product_id = s.clicked_product_id)
SELECT search_id, session_id, clicked_product_id, purchased_product_id, generated_purchase,
       CAST(CASE WHEN generated_purchase THEN price ELSE 0 END AS DECIMAL(10,2)) AS revenue
FROM j"""

_STEP_TIMES_SQL = """
  SELECT session_id,
         min(event_timestamp) FILTER (WHERE event_type = 'page_view') AS t0,
         min(event_timestamp) FILTER (WHERE event_type = 'product_view') AS t1,
         min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS t2,
         min(event_timestamp) FILTER (WHERE event_type = 'checkout') AS t3,
         min(event_timestamp) FILTER (WHERE event_type = 'purchase') AS t4
  FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id"""

FUNNEL_TRANSITIONS_SQL = f"""
WITH t AS ({_STEP_TIMES_SQL}),
r AS (SELECT *, t0 IS NOT NULL AS r0 FROM t),
r1 AS (SELECT *, coalesce(r0 AND t1 >= t0, false) AS r1 FROM r),
r2 AS (SELECT *, coalesce(r1 AND t2 >= t1, false) AS r2 FROM r1),
r3 AS (SELECT *, coalesce(r2 AND t3 >= t2, false) AS r3 FROM r2),
r4 AS (SELECT *, coalesce(r3 AND t4 >= t3, false) AS r4 FROM r3),
seg AS (SELECT customer_id, max(customer_segment) AS customer_segment FROM shop_customers
        WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (SELECT DISTINCT s.session_id, seg.customer_segment, s.device FROM shop_sessions s
      LEFT JOIN seg ON seg.customer_id = s.customer_id),
x AS (SELECT a.customer_segment, a.device, r4.* FROM r4 LEFT JOIN a ON a.session_id = r4.session_id),
u AS (
  SELECT customer_segment, device, 'product_view' AS step, r0 AS entered, r1 AS reached,
         CASE WHEN r1 THEN epoch_us(t1) - epoch_us(t0) END AS d FROM x
  UNION ALL SELECT customer_segment, device, 'add_to_cart', r1, r2, CASE WHEN r2 THEN epoch_us(t2) - epoch_us(t1) END FROM x
  UNION ALL SELECT customer_segment, device, 'checkout', r2, r3, CASE WHEN r3 THEN epoch_us(t3) - epoch_us(t2) END FROM x
  UNION ALL SELECT customer_segment, device, 'purchase', r3, r4, CASE WHEN r4 THEN epoch_us(t4) - epoch_us(t3) END FROM x),
g AS (SELECT customer_segment, device, step, count(*) AS entering, count(*) FILTER (WHERE reached) AS reaching,
             avg(d / 1000000.0) AS mean_delay_seconds
      FROM u WHERE entered GROUP BY customer_segment, device, step)
SELECT customer_segment, device, step, CAST(entering AS BIGINT) AS entering, CAST(reaching AS BIGINT) AS reaching,
       {sql_pct('reaching', 'entering')} AS reach_rate, CAST(mean_delay_seconds AS DOUBLE) AS mean_delay_seconds
FROM g"""

SESSION_ENGAGEMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM shop_events WHERE session_id IS NOT NULL),
g AS (SELECT session_id, count(*) AS events,
             count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
             count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
             min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
             max(CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3
                                 WHEN 'checkout' THEN 4 WHEN 'purchase' THEN 5 ELSE 0 END) AS deepest_stage
      FROM e GROUP BY session_id)
SELECT session_id, CAST(events AS BIGINT) AS events, CAST(page_views AS BIGINT) AS page_views,
       CAST(product_views AS BIGINT) AS product_views, first_event_at, last_event_at,
       CAST((epoch_us(last_event_at) - epoch_us(first_event_at)) // 1000000 AS BIGINT) AS active_seconds,
       CAST(deepest_stage AS INTEGER) AS deepest_stage, events = 1 AS bounced
FROM g"""

CART_ABANDONMENT_SQL = f"""
WITH s AS (SELECT session_id,
                  min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS first_cart,
                  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
           FROM shop_events WHERE session_id IS NOT NULL GROUP BY session_id),
g AS (SELECT CAST(first_cart AS DATE) AS cart_date, count(*) AS cart_sessions,
             count(*) FILTER (WHERE purchases = 0) AS abandoned_sessions
      FROM s WHERE first_cart IS NOT NULL GROUP BY 1)
SELECT cart_date, CAST(cart_sessions AS BIGINT) AS cart_sessions, CAST(abandoned_sessions AS BIGINT) AS abandoned_sessions,
       {sql_pct('abandoned_sessions', 'cart_sessions')} AS abandonment_rate
FROM g"""

RECONCILE_PURCHASES_ORDERS_SQL = """
WITH p AS (SELECT session_id, count(DISTINCT event_id) AS purchase_events FROM shop_events
           WHERE event_type = 'purchase' AND session_id IS NOT NULL GROUP BY session_id),
o AS (SELECT session_id, count(*) AS orders FROM shop_orders WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT coalesce(p.session_id, o.session_id) AS session_id, CAST(coalesce(purchase_events, 0) AS BIGINT) AS purchase_events,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(orders, 0) - coalesce(purchase_events, 0) AS BIGINT) AS difference
FROM p FULL JOIN o ON o.session_id = p.session_id
WHERE coalesce(orders, 0) <> coalesce(purchase_events, 0)"""

TIME_TO_PURCHASE_SQL = """
WITH seg AS (SELECT customer_id, max(customer_segment) AS customer_segment FROM shop_customers
             WHERE customer_id IS NOT NULL GROUP BY customer_id),
bought AS (SELECT session_id, min(event_timestamp) AS at FROM shop_events WHERE event_type = 'purchase' GROUP BY session_id),
t AS (SELECT DISTINCT s.session_id, seg.customer_segment, s.device,
             (epoch_us(b.at) - epoch_us(s.session_start)) // 1000000 AS seconds
      FROM shop_sessions s JOIN bought b USING (session_id) LEFT JOIN seg ON seg.customer_id = s.customer_id
      WHERE b.at >= s.session_start)
SELECT customer_segment, device, count(*) AS sessions, min(seconds) AS min_seconds,
       quantile_disc(seconds, 0.25) AS p25_seconds, quantile_disc(seconds, 0.5) AS p50_seconds,
       quantile_disc(seconds, 0.75) AS p75_seconds, quantile_disc(seconds, 0.9) AS p90_seconds,
       max(seconds) AS max_seconds, avg(seconds) AS mean_seconds
FROM t GROUP BY customer_segment, device"""

SEARCH_REFINEMENTS_SQL = f"""
WITH k AS (SELECT session_id, search_timestamp, search_id, {NORMALIZED_TERM_SQL} AS term,
                  clicked_product_id IS NOT NULL AS click
           FROM shop_searches WHERE session_id IS NOT NULL AND search_timestamp IS NOT NULL),
o AS (SELECT *, lag(term) OVER w AS previous,
             coalesce(bool_or(click) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS clicked_before
      FROM k WHERE term IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY search_timestamp, search_id))
SELECT session_id, count(*) AS searches, count(*) FILTER (WHERE term <> previous) AS refinements,
       count(*) FILTER (WHERE term <> previous AND NOT clicked_before) AS refinements_before_click, bool_or(click) AS clicked
FROM o GROUP BY session_id"""
