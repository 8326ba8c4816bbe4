"""Properties of the jobs that have no single SQL answer: approximate summaries against exact
ones, models against held-out data, star-schema invariants and the shape of physical plans."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck
from shoplens import jobs
from shoplens.operators import products, ranking
from shoplens.operators.models import fit_step_model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


# ---------------------------------------------------------------- approximate summaries


def test_approx_daily_customers_close_to_exact(spark, folder):
    got = {r["event_date"]: r["customers"] for r in jobs.approx_daily_customers(spark, folder).collect()}
    exact = dict(
        duck(Path(folder))
        .execute(
            "SELECT CAST(event_timestamp AS DATE), count(DISTINCT customer_id) FROM shop_events "
            "WHERE event_timestamp IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_approx_percentiles_are_group_values_of_the_right_rank(spark, folder):
    got = jobs.approx_order_value_percentiles(spark, folder).collect()
    con = duck(Path(folder))
    totals = con.execute(
        "SELECT s.traffic_source, o.total_amount FROM shop_orders o "
        "JOIN (SELECT DISTINCT session_id, traffic_source FROM shop_sessions) s USING (session_id) "
        "WHERE o.total_amount IS NOT NULL"
    ).df()
    assert got
    for r in got:
        group = totals[totals.traffic_source.isna()] if r["traffic_source"] is None else totals[totals.traffic_source == r["traffic_source"]]
        values = sorted(float(v) for v in group.total_amount)
        assert r["orders"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert float(v) in values
            rank = sum(x <= float(v) for x in values) / len(values)
            assert rank >= q - 0.01 and sum(x < float(v) for x in values) / len(values) <= q + 0.01


def test_approx_top_terms_match_exact_counts(spark, folder):
    got = [(r["term"], r["searches"]) for r in jobs.approx_top_search_terms(spark, folder).collect()]
    exact = (
        duck(Path(folder))
        .execute(
            "SELECT lower(trim(regexp_replace(search_term, '\\s+', ' ', 'g'))) AS t, count(*) AS n FROM shop_searches "
            "WHERE search_term IS NOT NULL GROUP BY t HAVING t <> '' ORDER BY n DESC, t LIMIT 20"
        )
        .fetchall()
    )
    assert [n for _, n in sorted(got, key=lambda x: (-x[1], x[0]))] == [n for _, n in exact]


# ---------------------------------------------------------------- models


def test_step_model_recovers_known_parameters():
    rng = random.Random(7)
    b = {("New", "cart"): 0.3, ("New", "buy"): 0.2, ("Loyal", "cart"): 0.5, ("Loyal", "buy"): 0.4}
    # Multipliers are relative to the base device, mobile.
    m = {"mobile": 1.0, "desktop": 0.6}
    cells = []
    for (seg, step), p in b.items():
        for dev, mult in m.items():
            n = 40_000
            y = sum(rng.random() < p * mult for _ in range(n))
            cells.append((seg, dev, step, n, y))
    fb, fm = fit_step_model(cells)
    for key, p in b.items():
        assert abs(fb[key] - p) < 0.02, (key, fb[key], p)
    assert fm["mobile"] == 1.0
    assert abs(fm["desktop"] - 0.6) < 0.03


def test_step_model_finds_the_optimum_where_every_session_goes_on():
    cells = [("New", "mobile", "checkout", 100, 60), ("New", "desktop", "checkout", 100, 100)]
    b, m = fit_step_model(cells)
    assert b["New", "checkout"] == pytest.approx(0.6, rel=1e-4) and m["desktop"] == pytest.approx(1 / 0.6, rel=1e-4)


def test_step_probability_fit_is_a_probability_table(spark, data_root):
    got = jobs.step_probability_fit(spark, str(data_root / "sf0.01")).collect()
    base = {(r["customer_segment"], r["step"]): r["value"] for r in got if r["kind"] == "base"}
    device = {r["device"]: r["value"] for r in got if r["kind"] == "device"}
    assert len(base) == 16 and set(device) == {"mobile", "desktop", "tablet"}
    assert device["mobile"] == 1.0
    for b in base.values():
        if b is None:
            continue
        for m in device.values():
            if m is not None:
                assert 0 <= b * m <= 1 + 1e-9 and math.isfinite(b * m)


def test_segment_classifier_beats_majority_on_held_out(spark, data_root):
    out = jobs.segment_classifier(spark, str(data_root / "sf0.01"))
    held = out.where("held_out AND recorded_segment IS NOT NULL").toPandas()
    assert len(held) > 50
    accuracy = (held.recorded_segment == held.predicted_segment).mean()
    majority = held.recorded_segment.value_counts(normalize=True).iloc[0]
    assert accuracy > majority + 0.05


def test_purchase_propensity_computes_its_features_once(spark, data_root):
    scores = jobs.purchase_propensity(spark, str(data_root / "sf0.001"))
    assert "Exchange" not in scores._jdf.queryExecution().executedPlan().toString()


def test_purchase_propensity_ranks_buyers_first_on_held_out(spark, data_root):
    held = jobs.purchase_propensity(spark, str(data_root / "sf0.01")).where("held_out").toPandas()
    pos = held[held.purchased].purchase_probability.to_numpy()
    neg = held[~held.purchased].purchase_probability.to_numpy()
    assert len(pos) > 10 and len(neg) > 10
    ranks = pd.Series(list(pos) + list(neg)).rank().to_numpy()
    auc = (ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.7


# ---------------------------------------------------------------- star schema invariants


def test_facts_keep_one_row_per_raw_id(spark, folder):
    con = duck(Path(folder))
    for job, table, key in [
        (jobs.fact_sessions, "shop_sessions", "session_id"),
        (jobs.fact_events, "shop_events", "event_id"),
        (jobs.fact_searches, "shop_searches", "search_id"),
        (jobs.fact_orders, "shop_orders", "order_id"),
        (jobs.fact_order_items, "shop_order_items", "order_item_id"),
    ]:
        want = con.execute(f"SELECT count(DISTINCT {key}) FROM {table}").fetchone()[0]
        assert job(spark, folder).count() == want, table


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark, folder):
    t = spark.read.parquet(f"{folder}/shop_events.parquet").select("event_id").distinct()
    results = []
    for parts in (1, 3, 7):
        keyed = ranking.dense_keys(t, ["event_id"], "k", partitions=parts)
        results.append(sorted((r["event_id"], r["k"]) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    ids = [k for _, k in results[0]]
    assert ids == list(range(1, len(ids) + 1))
    assert [e for e, _ in results[0]] == sorted(e for e, _ in results[0])


def test_calendar_is_gap_free_and_covers_every_fact_day(spark, folder):
    days = [r["full_date"] for r in jobs.dim_date(spark, folder).orderBy("full_date").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    keys = {r["date_key"] for r in jobs.dim_date(spark, folder).collect()}
    for job in (jobs.fact_sessions, jobs.fact_events, jobs.fact_searches, jobs.fact_orders):
        used = {r["date_key"] for r in job(spark, folder).select("date_key").distinct().collect()}
        assert used - {None} <= keys


def test_channels_add_up_to_the_overview(spark, folder):
    overview = jobs.executive_overview(spark, folder).first()
    sums = jobs.channel_performance(spark, folder).agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    ).first()
    assert (sums["sessions"], sums["orders"], sums["revenue"]) == (overview["sessions"], overview["orders"], overview["revenue"])


# ---------------------------------------------------------------- plans


PLANNED = [
    "executive_overview", "funnel", "search_performance", "channel_performance", "product_performance",
    "quality_report", "constraint_violations", "customer_lifetime_value", "rfm_scores", "session_engagement",
    "funnel_transitions", "product_co_views", "time_to_purchase", "search_refinements", "top_products_per_category", "business_ids", "dim_customer",
    "fact_events", "zero_result_terms",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_and_never_window_a_whole_table(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window without partition columns takes its rows from an exchange that sends all to one task.
    lines = plan.splitlines()
    for at, line in enumerate(lines):
        if "Window [" in line:
            assert "SinglePartition" not in next((below for below in lines[at:] if "Exchange" in below), "")


def test_parquet_scans_are_pruned(spark, data_root):
    df = jobs.funnel(spark, str(data_root / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<session_id:string,event_type:string>" in plan


@pytest.mark.parametrize("chunk", [1, 2, 5])
def test_co_views_are_the_same_when_sessions_are_split(spark, data_root, chunk):
    """Splitting every session into small parts (as a very large session would be) changes
    nothing in the pair counts."""
    from shoplens.operators.products import PRODUCT_CO_VIEWS_SQL, product_co_views
    from shoplens.sources.tables import ShopTables

    folder = data_root / "odd"
    got = sorted(tuple(r) for r in product_co_views(ShopTables(spark, str(folder)).events, chunk=chunk).collect())
    want = sorted(tuple(r) for r in duck(folder).execute(PRODUCT_CO_VIEWS_SQL).fetchall())
    assert got == want


def test_repeated_deliveries_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    """However well the rows compress, and so however few bytes they have."""
    monkeypatch.setattr(products, "EVENTS_PER_TASK", 100)
    events = spark.range(2000).select((F.col("id") % 1000).cast("string").alias("event_id"), F.lit("page_view").alias("event_type"))
    tasks = products.distinct_events(events).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 1000
    assert len(tasks) == 20 and max(t["count"] for t in tasks) <= 100
