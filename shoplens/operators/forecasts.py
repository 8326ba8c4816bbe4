"""Demand forecasts: units that each product will sell, and how far its stock falls short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import lookup_join

#: Days of one period, and whole periods of history that forecasts are made from.
PERIOD, HISTORY = 28, 11
#: Past periods that were forecast in the same way, to choose the model.
TRIALS = 4
#: Weights of the latest period in exponential smoothing (0: all periods alike), and of a product's own sales
#: against the mean of its subcategory.
SMOOTHING, OWN = (0.0, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0), (1.0, 0.9, 0.75, 0.5)


def period_units(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Units sold per product and period: ``u0`` in the last one before ``as_of``, ``u1`` in the one before that, and so
    on; ``actual`` in the period from ``as_of`` on."""
    period = F.floor((F.datediff(F.lit(as_of), F.to_date("order_timestamp")) - 1) / PERIOD).cast("int").alias("period")
    dated = orders.select("order_id", period).where(F.col("period").between(-1, HISTORY - 1))
    sold = items.where("product_id is not null").select("order_id", "product_id", "quantity").join(dated, "order_id")
    units = lambda k: F.coalesce(F.sum(F.when(F.col("period") == k, F.col("quantity"))), F.lit(0))
    return sold.groupBy("product_id").agg(units(-1).alias("actual"), *[units(k).alias(f"u{k}") for k in range(HISTORY)])


def _level(weight: float, start: int) -> Column:
    """Smoothed units per period, seen from the end of period ``start``."""
    shares = [(1 - weight) ** k for k in range(HISTORY - start)]
    return sum(F.col(f"u{start + k}") * F.lit(share / sum(shares)) for k, share in enumerate(shares))


def demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Per catalogue product: units expected in the four weeks from ``as_of`` on, units really sold then, stock, and the
    shortfall of stock (NULL without a stock figure).

    A forecast is the product's exponentially smoothed sales, drawn towards the mean of its subcategory. All products
    share one pair of weights: the pair that would have forecast the last periods before ``as_of`` best. Later
    orders have no influence."""
    sales = products.select("product_id", "subcategory", "stock").join(period_units(orders, items, as_of), "product_id", "left")
    sales = sales.na.fill(0, ["actual", *[f"u{k}" for k in range(HISTORY)]]).withColumn("subcategory", F.coalesce("subcategory", F.lit("")))
    names = {(i, start): f"level_{i}_{start}" for i in range(len(SMOOTHING)) for start in range(TRIALS + 1)}
    levels = sales.select("*", *[_level(SMOOTHING[i], start).alias(name) for (i, start), name in names.items()])
    means = levels.groupBy("subcategory").agg(*[F.avg(name).alias(f"mean_{name}") for name in names.values()])
    rows = lookup_join(levels, means, "subcategory")
    forecast = lambda i, own, start: own * F.col(names[i, start]) + (1 - own) * F.col(f"mean_{names[i, start]}")
    choices = [(i, own) for i in range(len(SMOOTHING)) for own in OWN]
    errors = rows.agg(*[
        sum(F.sum(F.pow(forecast(i, own, start) - F.col(f"u{start - 1}"), 2)) for start in range(1, TRIALS + 1)) for i, own in choices
    ]).first()
    best = min(range(len(choices)), key=lambda c: errors[c] or 0.0)
    units = F.greatest(forecast(*choices[best], 0), F.lit(0.0))
    return rows.select("product_id", units.alias("forecast_units"), F.col("actual").cast("bigint").alias("actual_units"), "stock").withColumn(
        "shortfall", F.when(F.col("stock").isNotNull(), F.greatest(F.col("forecast_units") - F.col("stock"), F.lit(0.0)))
    )
