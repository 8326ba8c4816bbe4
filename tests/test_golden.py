"""Reports, dimensions and checks on the hand-worked shop, with values derived by hand, plus one
fault at a time injected into it: each fault must make exactly its check fail."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_tables import appended, edited, shop
from shoplens.operators import products, quality, reports, star

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return shop(spark)


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_executive_overview(t):
    got = reports.executive_overview(t["sessions"], t["orders"], t["customers"])
    assert got.columns == ["sessions", "customers", "orders", "revenue", "average_order_value", "conversion_rate"]
    assert _rows(got) == [(4, 2, 3, D("344.45"), D("114.82"), D("75.00"))]


def test_funnel(t):
    assert _rows(reports.funnel(t["events"])) == [(3, 3, 1, 1, 2)]


def test_search_performance(t):
    got = reports.search_performance(t["searches"], t["products"])
    assert sorted(_rows(got)) == sorted(
        [
            ("tênis", 3, 0, D("0.00"), 2, D("66.67"), 2, D("66.67"), D("250.00")),
            ("capa invisivel", 1, 1, D("100.00"), 0, D("0.00"), 0, D("0.00"), D("0.00")),
        ]
    )


def test_channel_performance(t):
    got = reports.channel_performance(t["sessions"], t["orders"])
    assert sorted(_rows(got), key=repr) == sorted(
        [
            ("organic", 2, 3, D("344.45"), D("150.00"), D("114.82")),
            ("email", 1, 0, D("0.00"), D("0.00"), D("0.00")),
            (None, 1, 0, D("0.00"), D("0.00"), D("0.00")),
        ],
        key=repr,
    )


def test_product_performance_keeps_order_fan_out(t):
    got = products.product_performance(t["products"], t["events"], t["orders"], t["order_items"])
    cols = ["product_id", "product_views", "add_to_carts", "purchases", "add_to_cart_rate", "product_conversion_rate", "revenue"]
    assert sorted(_rows(got, cols)) == [
        ("P00001", 3, 1, 1, D("33.33"), D("33.33"), D("250.00")),
        ("P00002", 1, 0, 4, D("0.00"), D("400.00"), D("161.20")),
        ("P00003", 0, 0, 0, None, None, D("0.00")),
    ]


def test_dimensions(t):
    dc = star.dim_customer(t["customers"])
    assert sorted(_rows(dc, ["customer_id", "customer_key"])) == [("C00001", 1), ("C00002", 2), ("C00003", 3)]
    assert "email" not in dc.columns
    dd = star.dim_date(t["sessions"], t["events"], t["searches"], t["orders"]).orderBy("date_key")
    got = _rows(dd, ["date_key", "day_of_week", "is_weekend"])
    assert got == [
        (20240228, 3, False),
        (20240229, 4, False),
        (20240301, 5, False),
        (20240302, 6, True),
        (20240303, 7, True),
    ]


def _failing(report):
    return {r["check_id"]: r["violations"] for r in report.where(~F.col("passed")).collect()}


def test_quality_report(t):
    report = quality.quality_report(t, dt.date(2024, 3, 4))
    assert report.count() == 24
    assert _failing(report) == {"DQ07": 1, "DQ12": 1, "DQ14": 1}
    summary = quality.quality_summary(report).first()
    assert (summary["passed"], summary["total"], summary["failed"], summary["status"]) == (21, 24, 3, "FAILED")
    earlier = quality.quality_report(t, dt.date(2024, 3, 3))
    assert _failing(earlier) == {"DQ07": 1, "DQ08": 2, "DQ12": 1, "DQ14": 1}


BASE_FAILURES = {"DQ07", "DQ12", "DQ14"}

FAULTS = [
    (appended("customers", "C00003,Cliente Três B,c3b@example.com,2000-12-31,Belém,PA,2024-04-01,New"), {"DQ01"}),
    (appended("products", "P00002,Bonés Beta 2,Acessórios,Bonés,Beta,40.3,20.0,5,3.0,True"), {"DQ03"}),
    (appended("sessions", "S3,C00002,2024-03-03 10:00:00,mobile,email,90,3"), {"DQ06"}),
    (appended("events", "E12,S3,C00002,product_view,P00001,2024-03-03 10:00:50"), {"DQ09"}),
    (appended("orders", "O4,,C00002,2024-03-03 12:00:00,300.0,0,0.0,0.0,300.0,boleto,completed"), {"DQ13"}),
    (appended("order_items", "OI4,O4,P00003,1,300.0,300.0"), {"DQ17"}),
    (appended("searches", "SRCH4,S3,C00002,capa invisivel,0,,False,0.0,2024-03-03 10:01:00"), {"DQ21"}),
    (edited("products", "125.0,50.0", "0,50.0"), {"DQ04"}),
    (edited("products", "125.0,50.0", ",50.0"), {"DQ04"}),
    (edited("products", "5,3.0", "-1,3.0"), {"DQ05"}),
    (edited("orders", "300.0,boleto", "-0.01,boleto"), {"DQ16"}),
    (edited("order_items", "OI1,O1,P00001,2", "OI1,O1,P00001,0"), {"DQ20"}),
    (edited("searches", "capa invisivel,0", "capa invisivel,-1"), {"DQ24"}),
    (edited("events", "E12,S3", "E12,S9"), {"DQ10"}),
    (edited("events", "E12,S3,C00002", "E12,S3,C00009"), {"DQ11"}),
    (edited("orders", "O1,S1", "O1,S9"), {"DQ14"}),
    (edited("orders", "O4,,C00002", "O4,,C00009"), {"DQ15"}),
    (edited("order_items", "OI4,O4", "OI4,O9"), {"DQ18"}),
    (edited("order_items", "OI4,O4,P00003", "OI4,O4,P00009"), {"DQ19"}),
    (edited("searches", "SRCH4,S3", "SRCH4,S9"), {"DQ22"}),
    (edited("searches", "8,,False", "8,P00009,False"), {"DQ23"}),
    (edited("events", "E12,S3,C00002,product_view,P00001", "E12,S3,C00002,product_view,P00009"), set()),
    (edited("searches", "SRCH4,S3,C00002", "SRCH4,S3,C00009"), set()),
]


@pytest.mark.parametrize("change,extra", FAULTS, ids=[f"{next(iter(c))}-{sorted(x)}" for c, x in FAULTS])
def test_each_fault_fails_its_check(spark, change, extra):
    report = quality.quality_report(shop(spark, change), dt.date(2024, 3, 4))
    assert set(_failing(report)) == BASE_FAILURES | extra


def test_null_customer_ids(spark):
    """One NULL id fails only the not-NULL check; two also fail uniqueness.  A NULL parent key
    matches the anonymous session's NULL customer, so that reference check then passes."""
    one = edited("customers", "C00003,Cliente Três", ",Cliente Três")
    got = set(_failing(quality.quality_report(shop(spark, one), dt.date(2024, 3, 4))))
    assert got == (BASE_FAILURES - {"DQ07"}) | {"DQ02"}
    two = {"customers": one["customers"] + ",Cliente Quatro,c4@example.com,1999-01-01,Natal,RN,2024-01-01,New\n"}
    got = set(_failing(quality.quality_report(shop(spark, two), dt.date(2024, 3, 4))))
    assert got == (BASE_FAILURES - {"DQ07"}) | {"DQ01", "DQ02"}


def test_constraints_catch_references_the_report_skips(spark):
    for change, table, column in [
        (edited("events", "E12,S3,C00002,product_view,P00001", "E12,S3,C00002,product_view,P00009"), "events", "product_id"),
        (edited("searches", "SRCH4,S3,C00002", "SRCH4,S3,C00009"), "searches", "customer_id"),
    ]:
        got = quality.constraint_violations(shop(spark, change)).where("violations > 0")
        assert (table, column, "foreign_key") in _rows(got, ["table_name", "column_name", "constraint_type"])


def test_empty_tables(spark):
    empty = {k: v.limit(0) for k, v in shop(spark).items()}
    assert _rows(reports.executive_overview(empty["sessions"], empty["orders"], empty["customers"])) == [
        (0, 0, 0, D("0.00"), D("0.00"), None)
    ]
    assert _rows(reports.funnel(empty["events"])) == [(0, 0, 0, 0, 0)]
    assert reports.search_performance(empty["searches"], empty["products"]).count() == 0
    assert star.dim_date(empty["sessions"], empty["events"], empty["searches"], empty["orders"]).count() == 0
    report = quality.quality_report(empty, dt.date(2024, 3, 4))
    assert report.where("passed").count() == 24
