"""Product recommendations learnt from what shoppers view, put into the cart and buy.

A product is scored by how often it is viewed in one session with the products that a customer cares for, plus how
many customers care for it at all. Only products that go together are ever paired, and the best few per product are
kept, so customers are never scored against the whole catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import ROWS_PER_TASK, lookup_join
from shoplens.operators.products import distinct_events, product_co_views
from shoplens.operators.ranking import dense_keys, top_k_per_group

#: What an event tells about a customer's interest in a product.
INTEREST = {"product_view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
#: Products per customer that recommendations start from, and products that each of them leads to.
FAVOURITES, RELATED = 20, 20


def related_products(events: DataFrame) -> DataFrame:
    """Per product: ``related``, the products most often viewed with it, with a similarity from 0 to 1."""
    views = events.where("event_type = 'product_view' and session_id is not null").select("session_id", "product_id").distinct()
    seen = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = product_co_views(events)
    either_way = F.explode(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other")) for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]))
    both = pairs.select("sessions", either_way.alias("p")).select("sessions", "p.*")
    both = lookup_join(both, seen, "product_id", "inner")
    both = lookup_join(both, seen.select(F.col("product_id").alias("other"), F.col("n").alias("m")), "other", "inner")
    scored = both.select("product_id", "other", (F.col("sessions") / F.sqrt(F.col("n") * F.col("m"))).alias("likeness"))
    best = top_k_per_group(scored, ["product_id"], [F.desc("likeness"), F.asc("other")], RELATED)
    return best.groupBy("product_id").agg(F.collect_list(F.struct("other", "likeness")).alias("related"))


def recommendations(events: DataFrame, products: DataFrame, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """``customer_id, rank, product_id, score``: up to ``k`` products in stock for each customer with an event before
    ``as_of``, none of which the customer has bought. Later events have no influence.

    Each customer's list is filled up with the products that most customers care for. A customer who bought b products is
    offered the first k + b of these, which leaves enough; so everyone gets ``k`` products, or all that qualify."""
    past = distinct_events(events, tuple(INTEREST), ["event_id", "session_id", "customer_id", "event_type", "product_id", "event_timestamp"])
    past = past.where((F.col("event_timestamp") < F.lit(as_of)) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    weight = F.create_map(*[F.lit(x) for pair in INTEREST.items() for x in pair])[F.col("event_type")]
    interest = past.groupBy("customer_id", "product_id").agg(F.sum(weight).alias("interest"), F.max(F.col("event_type") == "purchase").alias("bought"))
    stocked = products.where("stock > 0").select("product_id").distinct()

    favourites = top_k_per_group(interest, ["customer_id"], [F.desc("interest"), F.asc("product_id")], FAVOURITES)
    near = lookup_join(favourites, related_products(past), "product_id").select(
        "customer_id", "interest", F.explode(F.concat(F.array(F.struct(F.col("product_id").alias("other"), F.lit(1.0).alias("likeness"))), F.coalesce("related", F.array()))).alias("to")
    )
    near = near.select("customer_id", F.col("to.other").alias("product_id"), (F.col("interest") * F.col("to.likeness")).alias("score"))
    near = lookup_join(near, stocked, "product_id", "inner")

    # Products in stock by the number of customers who care for them; those nobody touched come last.
    liked = stocked.join(interest.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_id", "left").na.fill(0, ["n"])
    liked = dense_keys(liked.withColumn("less", -F.col("n")), ["less", "product_id"], "place")
    bought = lookup_join(interest.where("bought").select("customer_id", "product_id"), stocked, "product_id", "inner")
    customers = interest.select("customer_id", F.lit(0).alias("b")).unionByName(bought.select("customer_id", F.lit(1).alias("b")))
    offered = customers.groupBy("customer_id").agg(F.sum("b").alias("b")).withColumn("place", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("b") + k)))
    most = liked.agg(F.max("n")).first()[0] or 1
    popular = lookup_join(offered, liked.select("place", "product_id", (F.col("n") / most).alias("score")), "place", "inner")

    rows = near.select("customer_id", "product_id", "score").unionByName(popular.select("customer_id", "product_id", "score"))
    rows = rows.unionByName(bought.select("customer_id", "product_id", F.lit(None).cast("double").alias("score")))
    # All of a customer's rows meet once, in as many tasks as the longest possible lists need.
    rows = rows.repartition(-(-events.count() * (RELATED + 1) // ROWS_PER_TASK) or 1, "customer_id")
    open_ = rows.groupBy("customer_id", "product_id").agg(F.sum("score").alias("score"), F.max(F.col("score").isNull()).alias("bought")).where("not bought")
    best = top_k_per_group(open_.drop("bought"), ["customer_id"], [F.desc("score"), F.asc("product_id")], k)
    return best.select("customer_id", F.col("rank").cast("int"), "product_id", "score")
