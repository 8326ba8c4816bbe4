"""Jobs that write tables: exact round trips and reruns that change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_tables import TEXT
from shoplens import jobs
from shoplens.plans import raw_load
from shoplens.plans.raw_load import load_landing_with_quarantine, load_raw_all_or_nothing, load_raw_with_quarantine
from shoplens.schemas import ORDERS, RAW_TABLES
from shoplens.sources.csv import BOM, read_csv, write_csv
from shoplens.sources.storage import Warehouse
from shoplens.sources.tables import ShopTables


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_orders_survive_a_csv_round_trip(spark, sf, tmp_path):
    back = jobs.export_orders_csv(spark, sf, str(tmp_path / "orders_csv"))
    assert back.columns == ORDERS.column_names
    assert _same(back, ShopTables(spark, sf).orders)


def test_dirty_orders_survive_a_csv_round_trip(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    back = jobs.export_orders_csv(spark, folder, str(tmp_path / "orders_csv"))
    assert _same(back, ShopTables(spark, folder).orders)


def test_exports_keep_empty_text_apart_from_null(spark, tmp_path):
    spec = RAW_TABLES["order_items"]
    rows = [("OI1", "", None), ("OI2", None, "two\nlines, \"quoted\""), ("OI3", " ", "P1")]
    df = spark.createDataFrame(rows, "order_item_id string, order_id string, product_id string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name not in df.columns]
    write_csv(df.select("*", *rest), str(tmp_path / "items"))
    back = read_csv(spark, str(tmp_path / "items"), spec, exported=True)
    assert sorted(tuple(r) for r in back.select(*df.columns).collect()) == rows


def test_large_landing_files_are_split_among_tasks(spark, tmp_path):
    header, *lines = TEXT["order_items"].strip().split("\n")
    (tmp_path / "order_items.csv").write_text(BOM + "\n".join([header, *lines * 20_000]), encoding="utf-8")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    try:
        got = read_csv(spark, str(tmp_path / "order_items.csv"), RAW_TABLES["order_items"])
        assert got.rdd.getNumPartitions() > 3
        assert got.where("order_item_id = 'OI1'").count() == 20_000 and got.count() == 80_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_landing_csv_with_bom_and_reordered_columns(spark, tmp_path):
    header, *lines = TEXT["order_items"].strip().split("\n")
    cols = header.split(",")
    order = list(reversed(range(len(cols))))
    text = BOM + ",".join(cols[i] for i in order) + "\n"
    text += "\n".join(",".join(line.split(",")[i] for i in order) for line in lines) + "\n"
    path = tmp_path / "order_items.csv"
    path.write_text(text.replace(",2,125.0", ",2.0,125.0"), encoding="utf-8")
    got = read_csv(spark, str(path), RAW_TABLES["order_items"])
    assert got.columns == RAW_TABLES["order_items"].column_names
    rows = {r["order_item_id"]: (r["quantity"], str(r["line_total"])) for r in got.collect()}
    assert rows == {"OI1": (2, "250.00"), "OI2": (1, "40.30"), "OI3": (1, "40.30"), "OI4": (1, "300.00")}


def test_missing_landing_file_names_the_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        read_csv(spark, str(tmp_path / "nothing_here.csv"), RAW_TABLES["orders"])


def test_star_load_twice_equals_once(spark, sf, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="t_star")
    first = {r["table_name"]: r["row_count"] for r in jobs.star_schema_load(spark, sf, wh).collect()}
    snapshot = {name: wh.read("star", name).collect() for name in first}
    second = {r["table_name"]: r["row_count"] for r in jobs.star_schema_load(spark, sf, wh).collect()}
    assert first == second
    for name, rows in snapshot.items():
        again = wh.read("star", name)
        assert _same(again, spark.createDataFrame(rows, again.schema)), name
    assert first["fact_events"] == jobs.fact_events(spark, sf).count()
    assert first["dim_customer"] == jobs.dim_customer(spark, sf).count()
    keys = wh.read("star", "dim_product").agg(F.min("product_key"), F.max("product_key"), F.count("*")).first()
    assert (keys[0], keys[1]) == (1, keys[2])
    assert spark.table("t_star_star.fact_orders").count() == first["fact_orders"]


def test_later_jobs_leave_the_customers_of_stored_facts_alone(spark, sf, tmp_path):
    wh = Warehouse(spark, str(tmp_path), prefix="t_alone")
    tables = ShopTables(spark, sf)
    customers = lambda layer: {
        r["order_id"]: r["customer_id"]
        for r in wh.read(layer, "fact_orders").join(wh.read(layer, "dim_customer"), "customer_key").select("order_id", "customer_id").collect()
    }
    jobs.fact_orders(spark, sf, wh)
    before = customers("fact_orders")
    # A made-up customer that sorts first, so that all keys of a new dimension move on by one.
    folder = str(tmp_path / "later")
    first = tables.customers.limit(1).withColumn("customer_id", F.lit("A000000000"))
    tables.customers.unionByName(first).write.parquet(f"{folder}/shop_customers.parquet")
    tables.sessions.write.parquet(f"{folder}/shop_sessions.parquet")
    jobs.fact_sessions(spark, folder, wh)
    jobs.dim_customer(spark, folder, wh)
    assert before and customers("fact_orders") == before


def test_quarantine_keeps_valid_rows_and_explains_rejects(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="t_quarantine")
    report = {r["table_name"]: r for r in load_raw_with_quarantine(ShopTables(spark, folder).as_dict(), wh).collect()}
    quarantine = wh.read("raw", "quarantine")
    for name in RAW_TABLES:
        r = report[name]
        assert r["rows"] == r["loaded"] + r["quarantined"]
        assert wh.read("raw", name).count() == r["loaded"]
        rejected_keys = quarantine.where(F.col("table_name") == name).select("key_value").distinct().count()
        assert (r["quarantined"] == 0) == (rejected_keys == 0)
    published = wh.read("raw", "customers")
    assert published.where("customer_id IS NULL").count() == 0
    assert published.groupBy("customer_id").count().where("count > 1").count() == 0


def _write_landing(folder, **texts) -> str:
    folder.mkdir()
    for name, text in {**TEXT, **texts}.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_strict_load_replaces_all_tables_or_none(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="t_atomic")
    clean = _write_landing(tmp_path / "clean")
    report = {r["table_name"]: tuple(r)[1:] for r in load_raw_all_or_nothing(spark, clean, wh).collect()}
    assert report["customers"] == (3, 0, True) and report["events"] == (12, 0, True)
    before = {name: sorted(wh.read("raw", name).collect(), key=repr) for name in RAW_TABLES}

    # One more customer, and a write that fails at the third table.
    more = _write_landing(tmp_path / "more", customers=TEXT["customers"] + "C00004,Cliente Quatro,c4@example.com,1990-01-01,Natal,RN,2024-05-01,New\n")
    store, writes = Warehouse._store, []

    def failing(self, df, path):
        writes.append(path)
        if sum("/raw/" in p for p in writes) == 3:
            raise OSError("made up: the disk is full")
        return store(self, df, path)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_store", failing)
        with pytest.raises(OSError):
            load_raw_all_or_nothing(spark, more, wh)
    assert {name: sorted(wh.read("raw", name).collect(), key=repr) for name in RAW_TABLES} == before
    assert spark.table("t_atomic_raw.customers").count() == 3

    load_raw_all_or_nothing(spark, more, wh)
    assert wh.read("raw", "customers").count() == spark.table("t_atomic_raw.customers").count() == 4
    left = {p.name.partition("-")[0] for p in (tmp_path / "wh" / "raw").iterdir()}
    assert left == {*RAW_TABLES, "_lists"} and len(list((tmp_path / "wh" / "raw").iterdir())) == 8


def test_key_rules_read_the_staged_tables_and_not_the_landing_files(spark, tmp_path, monkeypatch):
    read, judge = [], raw_load.with_key_reasons

    def recording(tables, *rest):
        judged = judge(tables, *rest)
        read.extend(file for df in judged.values() for file in df.inputFiles())
        return judged

    monkeypatch.setattr(raw_load, "with_key_reasons", recording)
    # Made up: an order line that comes twice, and one of an order that is not there.
    first = TEXT["order_items"].strip().split("\n")[1]
    lines = TEXT["order_items"].strip() + f"\n{first}\n" + ",".join(["OI99", "O404", *first.split(",")[2:]]) + "\n"
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="t_parsed_once")
    load_landing_with_quarantine(spark, _write_landing(tmp_path / "landing", order_items=lines), wh)
    assert read and not [file for file in read if file.endswith(".csv")]
    found = wh.read("raw", "quarantine").groupBy("table_name", "reason").count().collect()
    assert sorted(map(tuple, found)) == [("order_items", "duplicate_key:order_item_id", 2), ("order_items", "unknown_reference:order_id", 1)]


def test_key_rules_join_no_tables_and_count_every_row(spark, monkeypatch):
    empty = {name: spark.createDataFrame([], spec.schema) for name, spec in RAW_TABLES.items()}
    # Made up: a session that comes five times, and two events and a search of a session that is not there.
    rows = {"sessions": ["S1"] * 5 + ["S2"], "events": ["S1", "S9", "S9", None], "searches": ["S9", "S2"]}
    made = {
        name: spark.createDataFrame([(f"{name}{i}" if name != "sessions" else s, s) for i, s in enumerate(ids)], "id string, ref string")
        for name, ids in rows.items()
    }
    tables = dict(empty)
    for name, df in made.items():
        key = RAW_TABLES[name].key
        known = {key: F.col("id")} | ({} if name == "sessions" else {"session_id": F.col("ref")})
        tables[name] = df.select(*[known.get(c.name, F.lit(None)).cast(c.dtype).alias(c.name) for c in RAW_TABLES[name].columns])
    problems = raw_load.key_problems(tables)
    assert "Join" not in problems._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, problems.collect())) == [
        ("events", "unknown_reference:session_id", "S9", 2),
        ("searches", "unknown_reference:session_id", "S9", 1),
        ("sessions", "duplicate_key:session_id", "S1", 5),
    ]
    monkeypatch.setattr(raw_load, "COPIES_AT_ONCE", 2)
    assert [tuple(r) for r in raw_load._repeated_keys(problems).collect()] == [("sessions", "S1", "duplicate_key:session_id")] * 5


def test_layer_starts_with_empty_tables_and_keeps_filled_ones(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), prefix="t_layer")
    wh.replace(spark.createDataFrame([("O1",)], "order_id string"), "raw", "orders")
    wh.create_layer("raw", list(RAW_TABLES.values()))
    assert [wh.read("raw", name).count() for name in ("orders", "customers")] == [1, 0]


def test_views_answer_sql_with_the_reports(spark, sf):
    sizes = {r["view_name"]: r["row_count"] for r in jobs.register_views(spark, sf).collect()}
    assert set(sizes) == {
        "vw_executive_overview", "vw_funnel", "vw_search_performance", "vw_channel_performance", "vw_product_performance",
    }
    via_sql = sorted(spark.sql("SELECT * FROM vw_channel_performance").collect(), key=repr)
    assert via_sql == sorted(jobs.channel_performance(spark, sf).collect(), key=repr)
    assert sizes["vw_product_performance"] == ShopTables(spark, sf).products.count()
