"""Joins with large dimensions and single business rules, on rows worked out by hand (all made up)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.functions.expressions import normalize_term
from shoplens.operators import quality
from shoplens.operators.joins import lookup_join
from shoplens.operators.quality import order_amount_checks
from shoplens.operators.ranking import dense_keys


@pytest.fixture
def plain_shuffles(spark):
    """Spark neither merges small shuffle partitions nor broadcasts small tables by itself."""
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    for name, value in plain.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffled_lookup_equals_broadcast_lookup_and_spreads_rows(spark, plain_shuffles, how):
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50))
    big = spark.range(0, 3000, 1, 6).withColumn("key", key)
    small = spark.createDataFrame([("hot", 1), *((f"k{i}", i) for i in range(0, 40))], "key string, value int")
    rows = lambda df: sorted(map(str, df.select("id", "key", "value").collect()))
    dealt = lookup_join(big, small, "key", how, broadcast_limit=0, rows_per_task=100)
    assert rows(dealt) == rows(lookup_join(big, small, "key", how))
    assert "ShuffledHashJoin" in dealt._jdf.queryExecution().executedPlan().toString()
    tasks = dealt.groupBy(F.spark_partition_id(), "key").count()
    most = {r.key: r["max(count)"] for r in tasks.groupBy("key").agg(F.max("count")).collect()}
    assert most["hot"] < 900 and most.get(None, 0) < 900


def test_frequent_keys_are_counted_without_computing_the_big_side_again(spark, plain_shuffles):
    stored = spark.range(0, 2000, 1, 4).select((F.col("id") % 1000).alias("id"), F.when(F.col("id") % 2 == 0, "hot").otherwise("k1").alias("key"))
    small = spark.createDataFrame([("hot", 1)], "key string, value int")
    distinct = stored.dropDuplicates(["id"])
    plain = lookup_join(distinct, small, "key", broadcast_limit=0, rows_per_task=100)
    spared = lookup_join(distinct, small, "key", broadcast_limit=0, rows_per_task=100, source=stored)
    assert sorted(map(tuple, spared.collect())) == sorted(map(tuple, plain.collect()))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(id")
    assert shuffles(spared) < shuffles(plain)


def test_references_to_a_large_parent_are_not_merged_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "MERGED_PARENT_ROWS", 100, raising=False)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        child, parent = (spark.range(n).select(F.col("id").cast("string")) for n in (2000, 1000))
        missing = quality.missing_references(child, "id", parent, "id", False)
        tasks = missing.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert sum(t["count"] for t in tasks) == 1000
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_line_sums_are_checked_only_where_every_line_has_a_total(spark):
    cents = lambda x: None if x is None else Decimal(x)
    orders = [(o, cents("10.00"), cents("0"), cents("0"), cents("0"), cents("10.00")) for o in ("a", "b")]
    money = "decimal(10,2)"
    orders = spark.createDataFrame(
        orders, f"order_id string, subtotal {money}, discount_percentage {money}, discount_amount {money}, shipping_cost {money}, total_amount {money}"
    )
    lines = [("1", "a", 1, cents("4.00"), cents("4.00")), ("2", "a", 1, None, None), ("3", "b", 1, cents("4.00"), cents("4.00"))]
    lines = spark.createDataFrame(lines, f"order_item_id string, order_id string, quantity int, unit_price {money}, line_total {money}")
    assert [(r.order_id, r.rule) for r in order_amount_checks(orders, lines).collect()] == [("b", "lines")]


def test_numbers_pass_the_range_of_int(spark):
    rows = dense_keys(spark.createDataFrame([("b",), ("a",)], "k string"), ["k"], "n", first=2_147_483_647)
    assert {r.k: r.n for r in rows.collect()} == {"a": 2_147_483_647, "b": 2_147_483_648}


def test_white_space_of_any_script_is_trimmed(spark):
    term = spark.createDataFrame([(" Red   Shoe　",)], "t string").select(normalize_term("t").alias("t")).first().t
    assert term == "red shoe"


def test_core_reports_can_be_queried_by_name(spark, data_root):
    folder = str(data_root / "sf0.001")
    for name in ("executive_overview", "funnel", "search_performance", "channel_performance", "product_performance"):
        report = getattr(jobs, name)(spark, folder)
        assert spark.table(f"vw_{name}").columns == report.columns
