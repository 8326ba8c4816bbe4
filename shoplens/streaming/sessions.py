"""Live views of what single sessions do: how far each got in the funnel, and which searches led to a purchase.

Both streams append small facts to a folder, and a view sums the facts up: the earliest
time of each step, the latest purchase. Minima and maxima don't change when a fact is repeated, so stops, restarts and
repeated deliveries change nothing, and a stream can forget a session without losing what it found.

Rows up to 30 days older than the newest of their table count. Source and checkpoint folders must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_STEPS, as_instant, as_wall_clock
from shoplens.operators.commerce import credit_searches, ordered_progress
from shoplens.schemas import EVENTS, SEARCHES
from shoplens.streaming.clickstream import LATENESS, append_stream, read_stream, update_stream

_STEP_TIMES = ", ".join(f"t_{s} timestamp" for s in FUNNEL_STEPS)


def earliest_steps_plan(events: DataFrame) -> DataFrame:
    """Per session and day with funnel events: the earliest time of each step. Works on a streaming or a batch DataFrame."""
    timed = (
        events.where("session_id is not null and event_timestamp is not null")
        .where(F.col("event_type").isin(list(FUNNEL_STEPS)))
        .select("session_id", "event_type", as_instant("event_timestamp").alias("_t"))
        .withWatermark("_t", LATENESS)
    )
    earliest = [F.min(F.when(F.col("event_type") == s, F.col("_t"))).alias(f"t_{s}") for s in FUNNEL_STEPS]
    return timed.groupBy(F.window("_t", "1 day"), "session_id").agg(*earliest).drop("window")


def follow_sessions(spark: SparkSession, events_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Process newly arrived events and return every session's progress so far (see :func:`session_progress`).

    The stream writes a session's earliest times of a day whenever events of that day arrive. Once the watermark has passed
    the day, no event of it can count any more, and its sessions are forgotten."""
    events = read_stream(spark, events_dir, EVENTS.schema, files_per_batch)
    update_stream(earliest_steps_plan(events), target_dir, checkpoint_dir)
    return session_progress(spark.read.schema(f"session_id string, {_STEP_TIMES}").parquet(target_dir))


def session_progress(step_times: DataFrame) -> DataFrame:
    """Per session that viewed a page: when it reached each step of the ordered funnel, and the last one reached."""
    earliest = step_times.groupBy("session_id").agg(*[as_wall_clock(F.min(f"t_{s}")).alias(f"t_{s}") for s in FUNNEL_STEPS])
    reached = ordered_progress(earliest).where("reached_page_view")
    last = F.coalesce(*[F.when(F.col(f"reached_{s}"), F.lit(s)) for s in reversed(FUNNEL_STEPS)])
    return reached.select("session_id", *[F.when(F.col(f"reached_{s}"), F.col(f"t_{s}")).alias(f"{s}_at") for s in FUNNEL_STEPS], last.alias("last_step"))


_SEARCH = ["search_id", "session_id", "clicked_product_id", "results_count"]
_PURCHASE = "struct<event_timestamp: timestamp, event_id: string, product_id: string>"


def follow_searches(
    spark: SparkSession, searches_dir: str, events_dir: str, products: DataFrame, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Process newly arrived searches and events, and return every search so far with the purchase credited to it: the
    session's latest, at most 30 days before or after the search.

    Every search is written when it arrives, and once more with each purchase that it meets. Both sides of the join are
    forgotten when the watermark says that no partner can come any more.
    """
    timed = lambda: read_stream(spark, searches_dir, SEARCHES.schema, files_per_batch).where("search_timestamp is not null")
    searches = timed().select(*_SEARCH, as_instant("search_timestamp").alias("searched")).withWatermark("searched", LATENESS)
    bought = (
        read_stream(spark, events_dir, EVENTS.schema, files_per_batch)
        .where("event_type = 'purchase' and session_id is not null and event_timestamp is not null")
        .select(F.col("session_id").alias("buyer"), "event_id", "product_id", as_instant("event_timestamp").alias("bought"))
        .withWatermark("bought", LATENESS)
    )
    # Hours, because a day can have 23 or 25 of them in the session's time zone.
    near = F.expr("session_id = buyer and bought >= searched - interval 720 hours and bought <= searched + interval 720 hours")
    met = searches.where("session_id is not null").join(bought, near).select(
        *_SEARCH, F.struct(F.col("bought").alias("event_timestamp"), "event_id", "product_id").alias("purchase")
    )
    alone = timed().select(*_SEARCH, F.lit(None).cast(_PURCHASE).alias("purchase"))
    append_stream(alone.unionByName(met), target_dir, checkpoint_dir)
    schema = f"search_id string, session_id string, clicked_product_id string, results_count int, purchase {_PURCHASE}"
    return credited_searches(spark.read.schema(schema).parquet(target_dir), products)


def credited_searches(found: DataFrame, products: DataFrame) -> DataFrame:
    """One row per search, with the latest purchase found for it."""
    latest = found.groupBy(*_SEARCH).agg(F.max("purchase").alias("purchase"))
    return credit_searches(latest.select(*_SEARCH, F.col("purchase.product_id").alias("purchased_product_id")), products)
