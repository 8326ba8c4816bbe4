"""Structured Streaming jobs over files landing in a folder (one or more Parquet files per
delivery, processed in arrival order).

* :func:`ingest_events` appends each event id once to the raw events table.  Deduplication state
  is keyed by event id and checkpointed, and the Parquet file sink commits each batch through its
  own log, so a stop and restart neither loses nor repeats a row.
* :func:`hourly_event_counts` and :func:`daily_funnel` keep aggregates whose deduplication
  state is bounded by a 30-day event-time watermark, so events up to 30 days late still count.
  :func:`hourly_order_revenue` needs no deduplication (order ids are unique) and counts every
  order however late.  Each batch replaces the result table with the complete
  aggregate, which makes a replayed batch harmless.

All jobs take an explicit checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_STEPS, as_instant, as_wall_clock
from shoplens.schemas import EVENTS, ORDERS
from shoplens.sources.storage import Warehouse

# The warehouse layer that holds the results kept up to date by streams.
LAYER = "live"

# Events up to 30 days late count, so state outlives the thirtieth day.
LATENESS = "30 days 1 minute"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than executor memory, unless the session names a
    provider.  Exactly-once ingest holds one entry per event id ever seen, which outgrows memory
    long before it outgrows disk; RocksDB state is still checkpointed to the shared folder."""
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()


def append_stream(rows: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Append what newly arrived files yield to the Parquet folder ``target_dir``, each batch once."""
    _state_on_disk(rows.sparkSession)
    writer = rows.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    writer.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def update_stream(aggregate: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Append the groups that newly arrived files change to the Parquet folder ``target_dir``. A batch that failed is written
    again, so readers must bear repeated rows."""
    spark = aggregate.sparkSession
    _state_on_disk(spark)
    folder = spark._jvm.org.apache.hadoop.fs.Path(target_dir)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    append = lambda batch, _batch_id: batch.write.mode("append").parquet(target_dir)
    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    writer.trigger(availableNow=True).start().awaitTermination()


def ingest_events(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Append newly arrived events to ``target_dir``, once per event id.

    ``max_batches`` stops after that many batches (to simulate an interrupted run); the next call
    with the same checkpoint resumes where it stopped.
    """
    _state_on_disk(spark)
    stream = read_stream(spark, source_dir, EVENTS.schema, files_per_batch).dropDuplicates(["event_id"])
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if max_batches is None:
        _run(writer.trigger(availableNow=True).start(), True)
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        try:
            while q.lastProgress is None or q.lastProgress["batchId"] + 1 < max_batches:
                if not q.isActive:
                    break
                q.awaitTermination(0.2)
        finally:
            q.stop()
    return spark.read.schema(EVENTS.schema).parquet(target_dir)


def _complete_into(result: DataFrame, table: str, target_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep ``table`` of the warehouse at ``target_dir`` equal to the whole aggregate. Each batch replaces it in one step,
    so readers always find a complete result, and a failed batch leaves the last one."""
    _state_on_disk(result.sparkSession)
    warehouse = Warehouse(result.sparkSession, target_dir)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        warehouse.replace(batch, LAYER, table)

    q = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return warehouse.read(LAYER, table)


def hourly_event_counts_plan(events: DataFrame) -> DataFrame:
    """Distinct events per (hour of event time, event type), deduplicated within the lateness
    bound.  Works on a streaming or a batch DataFrame."""
    dated = (
        events.where(F.col("event_timestamp").isNotNull())
        .withColumn("_t", as_instant("event_timestamp"))
        .withWatermark("_t", LATENESS)
    )
    distinct = dated.dropDuplicates(["event_id", "_t"])
    w = F.window("_t", "1 hour")
    return distinct.groupBy(w.alias("w"), "event_type").agg(F.count(F.lit(1)).alias("events")).select(
        as_wall_clock("w.start").alias("window_start"), as_wall_clock("w.end").alias("window_end"), "event_type",
        F.col("events").cast("bigint"),
    )


def hourly_event_counts(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return _complete_into(hourly_event_counts_plan(read_stream(spark, source_dir, EVENTS.schema, files_per_batch)), "hourly_event_counts", target_dir, checkpoint_dir)


def daily_funnel_plan(events: DataFrame) -> DataFrame:
    """Per event day: distinct sessions with each funnel event type."""
    e = events.where(
        F.col("event_timestamp").isNotNull() & F.col("session_id").isNotNull() & F.col("event_type").isin(list(FUNNEL_STEPS))
    ).withColumn("event_day", as_instant(F.date_trunc("DAY", F.col("event_timestamp")).cast("timestamp_ntz")))
    distinct = e.withWatermark("event_day", "31 days").dropDuplicates(["event_day", "session_id", "event_type"])
    agg = distinct.groupBy("event_day").agg(
        *[F.count_if(F.col("event_type") == s).cast("bigint").alias(f"{s}_sessions") for s in FUNNEL_STEPS]
    )
    return agg.select(F.to_date(as_wall_clock("event_day")).alias("event_date"), *[f"{s}_sessions" for s in FUNNEL_STEPS])


def daily_funnel(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return _complete_into(daily_funnel_plan(read_stream(spark, source_dir, EVENTS.schema, files_per_batch)), "daily_funnel", target_dir, checkpoint_dir)


def hourly_order_revenue_plan(orders: DataFrame) -> DataFrame:
    """Per hour of order time: orders, completed orders and revenue.

    Order ids are unique, so no deduplication state is kept; the only state is one row per hour
    window, which stays small however late an order arrives, so late orders always count."""
    o = orders.where(F.col("order_timestamp").isNotNull()).withColumn("_t", as_instant("order_timestamp"))
    w = F.window("_t", "1 hour")
    agg = o.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("order_status") == "completed").cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    return agg.select(as_wall_clock("w.start").alias("window_start"), "orders", "completed_orders", "revenue")


def hourly_order_revenue(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    return _complete_into(hourly_order_revenue_plan(read_stream(spark, source_dir, ORDERS.schema, files_per_batch)), "hourly_order_revenue", target_dir, checkpoint_dir)
