"""Attribution, missed searches, forecasts and recommendations: brute force, laws, and quality on later data."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import duck
from shoplens import jobs
from shoplens.operators import attribution, catalogue_search, recommendations
from shoplens.sources.tables import ShopTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


def test_channel_attribution_equals_a_join_with_all_earlier_visits(spark, folder):
    found = {r[0]: r[1:] for r in jobs.channel_attribution(spark, str(folder)).collect()}
    wanted = {r[0]: r[1:] for r in duck(folder).execute(attribution.CHANNEL_ATTRIBUTION_SQL).fetchall()}
    assert {s: r[:3] for s, r in found.items()} == {s: r[:3] for s, r in wanted.items()}
    assert {s: r[3] for s, r in found.items()} == pytest.approx({s: r[3] for s, r in wanted.items()})
    first, last, linear = (sum(float(r[i]) for r in found.values()) for i in (1, 2, 3))
    assert first == pytest.approx(last) == pytest.approx(linear)


def test_missed_search_results_equal_a_scan_of_the_catalogue(spark, folder):
    tables = ShopTables(spark, str(folder))
    products = [
        (set(catalogue_search.words_in(" ".join(x for x in (r.product_name, r.category, r.subcategory, r.brand) if x))), (r.stock or 0) > 0)
        for r in tables.products.collect()
    ]
    wanted = Counter()
    for r in tables.searches.where("results_count = 0 and search_term is not null").collect():
        wanted[re.sub(r"\s+", " ", r.search_term.lower()).strip()] += 1
    rows = jobs.missed_search_results(spark, str(folder)).collect()
    assert {r.term: r.zero_result_searches for r in rows} == {t: n for t, n in wanted.items() if t}
    for r in rows:
        words = set(catalogue_search.words_in(r.term))
        hits = [stocked for has, stocked in products if words and words <= has]
        assert (r.matching_products, r.in_stock_products) == (len(hits), sum(hits)), r.term


def test_accents_case_and_word_order_make_no_difference(spark):
    # Made-up catalogue and searches.
    products = spark.createDataFrame(
        [("Café Maker 12V", "Kitchen", None, "Ação", 3), ("Cafe cup", "Kitchen", "Cups", None, None)],
        "product_name string, category string, subcategory string, brand string, stock int",
    )
    terms = ["café  kitchen", "Kitchen CAFE", "kitchen café", "cafe cafe", "12v ação", "caf", "?!", " ", None, "12"]
    searches = spark.createDataFrame([(t, 0) for t in terms] + [("cup", 5)], "search_term string, results_count int")
    found = {r.term: tuple(r)[1:] for r in catalogue_search.missed_search_results(searches, products).collect()}
    assert found == {
        "café kitchen": (1, 2, 1), "kitchen cafe": (1, 2, 1), "kitchen café": (1, 2, 1), "cafe cafe": (1, 2, 1), "12v ação": (1, 1, 1),
        "caf": (1, 0, 0), "?!": (1, 0, 0), "12": (1, 0, 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_last_four_weeks(spark, data_root, scale):
    folder = data_root / scale
    rows = {r.product_id: r for r in jobs.demand_forecast(spark, str(folder)).collect()}
    units = "SELECT product_id, sum(quantity) FROM shop_order_items JOIN shop_orders USING (order_id) WHERE order_timestamp >= DATE '{}' AND order_timestamp < DATE '{}' GROUP BY 1"
    con = duck(folder)
    before, actual = (dict(con.execute(units.format(*days)).fetchall()) for days in (("2024-11-03", "2024-12-01"), ("2024-12-01", "2024-12-29")))
    stock = dict(con.execute("SELECT product_id, stock FROM shop_products").fetchall())
    assert {p: r.stock for p, r in rows.items()} == stock
    assert all(r.actual_units == (actual.get(p) or 0) and r.forecast_units >= 0 for p, r in rows.items())
    assert all(r.shortfall == (None if r.stock is None else max(r.forecast_units - r.stock, 0)) for r in rows.values())
    error = lambda forecast: sum((forecast(p) - r.actual_units) ** 2 for p, r in rows.items())
    assert error(lambda p: rows[p].forecast_units) <= error(lambda p: before.get(p) or 0)


def test_recommendations_meet_later_events_more_often_than_random_products(spark, folder):
    lists = defaultdict(list)
    for r in jobs.product_recommendations(spark, str(folder)).orderBy("customer_id", "rank").collect():
        lists[r.customer_id].append(r)
    tables = ShopTables(spark, str(folder))
    stocked = {r.product_id for r in tables.products.where("stock > 0").collect()}
    events = tables.events.where("event_type in ('product_view', 'add_to_cart', 'purchase') and customer_id is not null and product_id is not null")
    cut = F.lit("2024-12-01").cast("timestamp_ntz")
    bought, later, customers = defaultdict(set), defaultdict(set), set()
    for r in events.where(F.col("event_timestamp") < cut).select("customer_id", "product_id", "event_type").distinct().collect():
        customers.add(r.customer_id)
        if r.event_type == "purchase":
            bought[r.customer_id].add(r.product_id)
    for r in events.where(F.col("event_timestamp") >= cut).select("customer_id", "product_id").distinct().collect():
        later[r.customer_id].add(r.product_id)
    met = chance = 0.0
    for customer in customers:
        found, open_ = lists[customer], stocked - bought[customer]
        ids = {r.product_id for r in found}
        assert len(ids) == len(found) == min(10, len(open_)) and ids <= open_
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and all(a.score >= b.score for a, b in zip(found, found[1:]))
        if customer in later and open_:
            miss, hits = 1.0, len(open_ & later[customer])
            for i in range(len(found)):
                miss *= max(0, len(open_) - hits - i) / (len(open_) - i)
            met, chance = met + bool(ids & later[customer]), chance + 1 - miss
    assert set(lists) <= customers and met > chance


def test_recommendations_are_ranked_in_as_many_tasks_as_the_events_need(spark, data_root, monkeypatch):
    folder = str(data_root / "sf0.001")
    few = jobs.product_recommendations(spark, folder)
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 2000)
    many = jobs.product_recommendations(spark, folder)
    tasks = lambda df: df.select(F.spark_partition_id()).distinct().count()
    assert tasks(few) == 1 and tasks(many) > 8
    key = lambda r: (r.customer_id, r.rank, r.product_id, round(r.score, 9))
    assert sorted(map(key, few.collect())) == sorted(map(key, many.collect()))
