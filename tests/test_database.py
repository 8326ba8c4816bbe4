"""Ranges and statements of the database source and sink. No database is needed: conditions are tried on a DataFrame."""

from __future__ import annotations

import random

import pytest

from shoplens.schemas import ORDERS
from shoplens.sources.database import key_ranges, publish_sql, split_points_sql


@pytest.mark.parametrize("parts", [1, 2, 7, 50])
def test_every_row_is_in_exactly_one_range(spark, parts):
    draw = random.Random(parts)
    # Made-up ids, of which one holds a third of the rows.
    ids = [f"O{draw.randrange(900):07d}" for _ in range(400)] + ["O0000450"] * 200 + [None] * 9
    known = sorted(i for i in ids if i)
    ranges = key_ranges("order_id", [known[len(known) * i // parts] for i in range(1, parts)])
    rows = spark.createDataFrame([(i,) for i in ids], "order_id string")
    sizes = [rows.where(r).count() for r in ranges]
    assert sum(sizes) == len(ids) and len(ranges) <= parts
    assert rows.where(" OR ".join(f"({r})" for r in ranges)).count() == len(ids)


def test_ranges_quote_values_and_leave_out_missing_points():
    assert key_ranges("name", []) == key_ranges("name", [None]) == ["1 = 1"]
    assert key_ranges("name", ["D'Ávila", "D'Ávila"]) == ["name < 'D''Ávila' OR name IS NULL", "name >= 'D''Ávila'"]


def test_statements():
    assert "ARRAY[0.25, 0.5, 0.75]" in split_points_sql("orders", "order_id", 4)
    replace, append = (publish_sql("orders_new", "orders", ORDERS, r) for r in (True, False))
    assert replace[0] == "DELETE FROM orders" and "ON CONFLICT" not in replace[1] and replace[-1] == append[-1] == "DROP TABLE orders_new"
    assert append[0].endswith("ON CONFLICT (order_id) DO NOTHING") and not any("DELETE" in s for s in append)
