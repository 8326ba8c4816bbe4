"""Audience sketches against exact counts; persons and spelling suggestions against plain searches of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from conftest import duck
from shoplens import jobs
from shoplens.operators import audiences, corrections, identities
from shoplens.sources.tables import ShopTables

CUSTOMER = "customer_id string, name string, email string, birth_date date"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


def _plain(text: str | None) -> str | None:
    return re.sub(r"\s+", " ", (text or "").lower()).strip() or None


# ---------------------------------------------------------------- audiences

EXACT = """
SELECT '{0}' AS period, CAST(date_trunc('{0}', event_timestamp) AS DATE), event_type, count(DISTINCT session_id), count(DISTINCT customer_id)
FROM shop_events WHERE event_timestamp IS NOT NULL AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout', 'purchase') GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_audiences_of_days_weeks_and_months_are_near_the_exact_counts(spark, data_root, scale):
    con = duck(data_root / scale)
    exact = {r[:3]: r[3:] for period in ("day", "week", "month") for r in con.execute(EXACT.format(period)).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.audience_by_period(spark, str(data_root / scale)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(f - e) <= 0.05 * e for key in exact for f, e in zip(found[key], exact[key]))


def test_merged_deliveries_equal_one_and_repeated_ones_change_nothing(spark, data_root):
    events = ShopTables(spark, str(data_root / "sf0.001")).events
    half = events.where("event_timestamp < '2024-06-15 12:30:00'")
    whole, part = audiences.hourly_audience(events), audiences.hourly_audience(half)
    report = lambda hourly: sorted(audiences.audience_by_period(hourly).collect())
    assert report(audiences.merge_audiences(part, whole)) == report(whole)


# ---------------------------------------------------------------- persons


def _persons(rows) -> dict:
    """Smallest reachable id and group size per id, by walking through all shared traits."""
    holders = defaultdict(set)
    for r in rows:
        if r["customer_id"] is not None:
            holders["id", r["customer_id"]].add(r["customer_id"])
            if _plain(r["email"]):
                holders["email", _plain(r["email"])].add(r["customer_id"])
            if _plain(r["name"]) and r["birth_date"]:
                holders["person", _plain(r["name"]), r["birth_date"]].add(r["customer_id"])
    near = defaultdict(set)
    for ids in holders.values():
        if len(ids) <= 10:
            for one in ids:
                near[one] |= ids
    found = {}
    for start in sorted(near, key=str.encode):
        if start not in found:
            group, queue = {start}, [start]
            while queue:
                new = near[queue.pop()] - group
                group |= new
                queue += new
            found |= {one: (start, len(group)) for one in group}
    return found


def test_persons_equal_a_walk_through_all_shared_traits(spark, folder):
    rows = jobs.customer_identities(spark, str(folder)).collect()
    assert {r.customer_id: (r.person_id, r.ids) for r in rows} == _persons(ShopTables(spark, str(folder)).customers.collect())
    assert len({r.customer_id for r in rows}) == len(rows)


def test_long_chains_join_and_common_values_link_nobody(spark):
    # Made-up customers.
    day = dt.date(1990, 1, 1)
    chain = [(f"K{i:02d}", f"N{(i + 1) // 2}", f"m{i // 2}@x", day) for i in range(40)]
    random.Random(1).shuffle(chain)
    shop = [(f"S{i:02d}", None, "shop@x", None) for i in range(11)]
    few = [(f"T{i:02d}", "  Ana  LIMA ", None, day) for i in range(10)] + [("T99", "ana lima", " ", None), ("U1", "Aná Lima", "", day), (None, "ana lima", "m1@x", day)]
    rows = identities.customer_identities(spark.createDataFrame(chain + shop + few + chain[:3], CUSTOMER)).collect()
    found = {r.customer_id: (r.person_id, r.ids) for r in rows}
    assert len(rows) == len(found) == 63
    assert {found[k[0]] for k in chain} == {("K00", 40)}
    assert all(found[s[0]] == (s[0], 1) for s in shop)
    assert {found[f"T{i:02d}"] for i in range(10)} == {("T00", 10)} and found["T99"] == ("T99", 1) and found["U1"] == ("U1", 1)
    assert identities.customer_identities(spark.createDataFrame([], CUSTOMER)).collect() == []


# ---------------------------------------------------------------- spelling suggestions


def _changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggestions(searches) -> dict:
    found, failed = defaultdict(int), defaultdict(int)
    for term, results in searches:
        if _plain(term):
            found[_plain(term)] += (results or 0) > 0
            failed[_plain(term)] += results == 0
    wanted = {}
    for term, n in failed.items():
        if n and not found[term]:
            near = [(_changes(term, w), -k, w.encode()) for w, k in found.items() if k and abs(len(w) - len(term)) <= 2]
            best = min((x for x in near if x[0] <= 2), default=(None, 0, None))
            wanted[term] = (n, best[2] and best[2].decode(), best[0])
    return wanted


def test_suggestions_equal_a_comparison_with_all_terms(spark, folder):
    searches = ShopTables(spark, str(folder)).searches.select("search_term", "results_count").collect()
    assert {r.term: tuple(r)[1:] for r in jobs.search_corrections(spark, str(folder)).collect()} == _suggestions(searches)


def test_suggestions_for_random_short_terms(spark):
    # Made-up searches over a small alphabet, so that many terms are near one another.
    draw = random.Random(7)
    terms = ["".join(draw.choice("aé b😀") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    searches = [(t, draw.choice([0, 0, 0, 3, None, -1])) for t in terms] + [(None, 0), (" ", 0), ("", 4)]
    rows = corrections.search_corrections(spark.createDataFrame(searches, "search_term string, results_count int")).collect()
    assert {r.term: tuple(r)[1:] for r in rows} == _suggestions(searches)
