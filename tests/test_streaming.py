"""Results that streams keep up to date: readable whatever happens to a later batch, and equal to what a batch job finds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.schemas import EVENTS, SEARCHES
from shoplens.sources.storage import Warehouse
from shoplens.sources.tables import ShopTables
from shoplens.streaming import clickstream
from shoplens.streaming.sessions import earliest_steps_plan, follow_searches, follow_sessions, session_progress


def test_a_failed_batch_leaves_the_last_result(spark, data_root, tmp_path):
    orders = ShopTables(spark, str(data_root / "sf0.001")).orders
    source, target, state = (str(tmp_path / name) for name in ("source", "target", "state"))
    orders.where("order_timestamp < '2024-07-01'").coalesce(1).write.parquet(source)
    first = clickstream.hourly_order_revenue(spark, source, target, state).collect()
    assert first

    # Made up: a delivery that is no Parquet file.
    (tmp_path / "source" / "zz-broken.parquet").write_text("not a table")
    with pytest.raises(StreamingQueryException):
        clickstream.hourly_order_revenue(spark, source, target, state)
    stored = Warehouse(spark, target).read(clickstream.LAYER, "hourly_order_revenue")
    assert sorted(stored.collect()) == sorted(first)


def _deliver(rows, folder) -> None:
    """One more file in the folder."""
    rows.coalesce(1).write.mode("append").parquet(str(folder))


def _funnels(events) -> dict:
    """Per session that viewed a page: time of each step reached in order, and the last one."""
    steps = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")
    first: dict = {}
    for r in events:
        if r.session_id is not None and r.event_timestamp is not None and r.event_type in steps:
            times = first.setdefault(r.session_id, {})
            times[r.event_type] = min(times.get(r.event_type, r.event_timestamp), r.event_timestamp)
    found = {}
    for session, times in first.items():
        reached = []
        for step in steps:
            if step not in times or (reached and times[step] < reached[-1]):
                break
            reached.append(times[step])
        if reached:
            found[session] = (*reached, *[None] * (5 - len(reached)), steps[len(reached) - 1])
    return found


def test_sessions_followed_over_a_stop_equal_all_events_at_once(spark, data_root, tmp_path):
    events = ShopTables(spark, str(data_root / "sf0.001")).events
    source = tmp_path / "events"
    run = lambda: {r.session_id: tuple(r)[1:] for r in follow_sessions(spark, str(source), str(tmp_path / "found"), str(tmp_path / "state")).collect()}
    early = events.where("event_timestamp < '2024-06-01'")
    _deliver(early, source)
    assert run() == _funnels(early.collect())
    # The second delivery repeats events of May.
    _deliver(events.where("event_timestamp >= '2024-05-10' or event_timestamp is null"), source)
    assert run() == run() == _funnels(events.collect())


def test_sessions_are_followed_without_python_code_for_each(spark, data_root):
    events = ShopTables(spark, str(data_root / "sf0.001")).events
    steps = earliest_steps_plan(events)
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Python" not in plan and "Pandas" not in plan
    assert {r.session_id: tuple(r)[1:] for r in session_progress(steps).collect()} == _funnels(events.collect())


def test_a_forgotten_session_goes_on_where_it_was(spark, tmp_path):
    # Made-up events: the session rests for months, so its state is dropped in between.
    source, day = tmp_path / "events", dt.datetime(2024, 1, 1)
    deliveries = [[("A", "page_view", 0), ("A", "add_to_cart", 2)], [("B", "page_view", 90)], [("B", "page_view", 91)], [("A", "product_view", 92), ("A", "page_view", 93), ("A", "add_to_cart", 94)]]
    for i, rows in enumerate(deliveries):
        _deliver(spark.createDataFrame([(f"E{i}{j}", s, None, t, None, day + dt.timedelta(days=d)) for j, (s, t, d) in enumerate(rows)], EVENTS.schema), source)
        found = follow_sessions(spark, str(source), str(tmp_path / "found"), str(tmp_path / "state"))
    rows = {r.session_id: r for r in found.collect()}
    # The first add_to_cart came before any product was viewed, so the funnel ends there.
    assert rows["A"].page_view_at == day and rows["A"].product_view_at == day + dt.timedelta(days=92) and rows["A"].last_step == "product_view"
    assert rows["B"].page_view_at == day + dt.timedelta(days=90)


def test_searches_followed_over_a_stop_equal_the_batch_job(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    tables = ShopTables(spark, folder)
    dirs = [str(tmp_path / name) for name in ("searches", "events")]
    run = lambda: {r.search_id: tuple(r) for r in follow_searches(spark, *dirs, tables.products, str(tmp_path / "found"), str(tmp_path / "state")).collect()}
    for late in (False, True):
        for df, column, path in ((tables.searches, "search_timestamp", dirs[0]), (tables.events, "event_timestamp", dirs[1])):
            _deliver(df.where(F.coalesce(F.col(column) >= "2024-07-01", F.lit(True)) == late), path)
        found = run()
    dated = {r.search_id for r in tables.searches.where("search_timestamp is not null").collect()}
    assert found == {r.search_id: tuple(r) for r in jobs.attribute_searches(spark, folder).collect() if r.search_id in dated}


def test_purchases_count_within_thirty_days_and_the_latest_wins(spark, tmp_path):
    # Made-up searches and purchases.
    day, gap = dt.datetime(2024, 3, 1), dt.timedelta(days=30)
    search = lambda i, session, clicked, results=5: (i, session, None, "tv", results, clicked, None, None, day)
    searches = [search("Q1", "A", "P1"), search("Q2", "B", "P1"), search("Q3", "C", "P1"), search("Q4", None, "P1"), search("Q5", "A", "P1", 0), search("Q6", "D", "P9")]
    bought = [("E1", "A", "P2", day), ("E2", "A", "P1", day + gap), ("E3", "A", "P2", day + gap + dt.timedelta(microseconds=1)), ("E4", "B", "P2", day), ("E5", "B", "P1", day), ("E5", "B", "P1", day), ("E6", "C", "P1", day - 2 * gap), ("E7", "D", "P9", day)]
    _deliver(spark.createDataFrame(searches, SEARCHES.schema), tmp_path / "searches")
    _deliver(spark.createDataFrame([(e, s, None, "purchase", p, t) for e, s, p, t in bought], EVENTS.schema), tmp_path / "events")
    products = spark.createDataFrame([("P1", 9.5), ("P2", 3.0)], "product_id string, price double").withColumn("price", F.col("price").cast("decimal(10,2)"))
    found = follow_searches(spark, str(tmp_path / "searches"), str(tmp_path / "events"), products, str(tmp_path / "found"), str(tmp_path / "state"))
    rows = {r.search_id: (r.purchased_product_id, r.generated_purchase, r.revenue and float(r.revenue)) for r in found.collect()}
    assert {k: v[:2] for k, v in rows.items()} == {"Q1": ("P1", True), "Q2": ("P1", True), "Q3": (None, False), "Q4": (None, False), "Q5": ("P1", False), "Q6": ("P9", True)}
    assert rows["Q1"][2] == 9.5 and rows["Q6"][2] is None and not rows["Q5"][2]
