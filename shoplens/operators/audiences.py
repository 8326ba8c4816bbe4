"""How many sessions and customers each funnel step reached, over any period and as it was known on any day.

Distinct counts of hours can't be added up to distinct counts of days, so each hour and event type keeps a sketch: a summary
of a few kilobytes at most that can be merged with others. Periods are answered from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_STEPS

# Sketches of 2**14 cells have a standard error of 0.8 %; small counts are nearly exact.
PRECISION = 14
_HOUR = ["event_date", "event_hour", "event_type"]


def _funnel_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_timestamp").isNotNull() & F.col("event_type").isin(list(FUNNEL_STEPS)))


def hourly_audience(events: DataFrame) -> DataFrame:
    """One row per hour and funnel event type: sketches of its sessions and of its customers."""
    return (
        _funnel_events(events)
        .groupBy(F.to_date("event_timestamp").alias("event_date"), F.hour("event_timestamp").alias("event_hour"), "event_type")
        .agg(*[F.hll_sketch_agg(f"{who}_id", F.lit(PRECISION)).alias(f"{who}s") for who in ("session", "customer")])
    )


def merge_audiences(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Hourly sketches after another delivery. Events that were in the stored sketches already change nothing."""
    return stored.unionByName(delivered).groupBy(*_HOUR).agg(*[F.hll_union_agg(c).alias(c) for c in ("sessions", "customers")])


def audience_by_period(hourly: DataFrame) -> DataFrame:
    """Estimated distinct sessions and customers per event type and calendar day, week (from Monday) and month."""
    day = F.col("event_date")
    starts = {"day": day, "week": F.date_sub(day, F.weekday(day)), "month": F.trunc(day, "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("bigint").alias(c)
    return (
        hourly.select(F.inline(periods), "event_type", "sessions", "customers")
        .groupBy("period", "period_start", "event_type")
        .agg(estimate("sessions"), estimate("customers"))
    )


def funnel_as_reported(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Each day's distinct sessions per funnel step, as a report would have shown them after every day that loaded events of it.

    A session counts from the first day that loaded an event of its step, so each is counted once and the counts of
    later report days are running sums. Events without a load time are left out.
    """
    loaded = loads.where("loaded_at is not null").select("event_id", F.to_date("loaded_at").alias("report_date"))
    dated = _funnel_events(events).select("event_id", "session_id", "event_type", F.to_date("event_timestamp").alias("event_date"))
    # The different days are few, so the set stays small even for the group of events without a session.
    visits = dated.join(loaded, "event_id").groupBy("event_date", "session_id", "event_type").agg(F.collect_set("report_date").alias("days"))
    shown = visits.withColumn("first", F.array_min("days")).withColumn("report_date", F.explode("days"))
    new = (F.col("report_date") == F.col("first")) & F.col("session_id").isNotNull()
    per_day = shown.groupBy("event_date", "report_date").agg(*[F.count_if(new & (F.col("event_type") == s)).alias(s) for s in FUNNEL_STEPS])
    so_far = Window.partitionBy("event_date").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("event_date", "report_date", *[F.sum(s).over(so_far).alias(f"{s}_sessions") for s in FUNNEL_STEPS])


FUNNEL_AS_REPORTED_SQL = """
WITH e AS (
  SELECT session_id, event_type, CAST(event_timestamp AS DATE) AS event_date, CAST(loaded_at AS DATE) AS load_date
  FROM shop_events JOIN shop_event_loads USING (event_id)
  WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase')
    AND event_timestamp IS NOT NULL AND loaded_at IS NOT NULL
), reports AS (SELECT DISTINCT event_date, load_date AS report_date FROM e)
SELECT r.event_date, r.report_date,
  count(DISTINCT session_id) FILTER (event_type = 'page_view') AS page_view_sessions,
  count(DISTINCT session_id) FILTER (event_type = 'product_view') AS product_view_sessions,
  count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS add_to_cart_sessions,
  count(DISTINCT session_id) FILTER (event_type = 'checkout') AS checkout_sessions,
  count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchase_sessions
FROM reports r JOIN e ON e.event_date = r.event_date AND e.load_date <= r.report_date
GROUP BY r.event_date, r.report_date
"""
