"""Erasing customers: nothing of them is left in any file, and all other figures stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans.erasure import erase_customers
from shoplens.plans.star_load import load_star_schema
from shoplens.schemas import STAR_TABLES
from shoplens.sources.storage import Warehouse
from shoplens.sources.tables import ShopTables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_customers_leave_no_trace_and_change_no_figure(spark, data_root, tmp_path, scale):
    raw = ShopTables(spark, str(data_root / scale)).as_dict()
    warehouse = Warehouse(spark, str(tmp_path / "tables"), prefix="erasure_test")
    with warehouse.replacing("raw") as put:
        for name, df in raw.items():
            put(df, name)
    load_star_schema(raw, warehouse, updatable=True)
    tables = {"star": list(STAR_TABLES), "raw": list(raw)}
    read = lambda: {name: warehouse.read(layer, name) for layer, names in tables.items() for name in names}
    asked = lambda: warehouse.read("raw", "customers").where(F.col("customer_id").endswith("1"))
    ids = {r.customer_id for r in asked().collect()}
    dim = {r.customer_id: r.customer_key for r in read()["dim_customer"].collect()}
    keys = {dim[i] for i in ids}
    before = {name: df.toPandas() for name, df in read().items()}

    found = {r.table_name: (r.row_count, r.erased_rows) for r in erase_customers(asked(), warehouse, tables).collect()}
    assert ids and set(found) == set(before)
    for name, df in read().items():
        old, new = before[name], df.toPandas()
        column = next((c for c in ("customer_id", "customer_key") if c in old), None)
        named = old[column].isin(ids if column == "customer_id" else keys) if column else old.index < 0
        if name in ("customers", "dim_customer"):
            wanted = old[~named]
        else:
            wanted = old if column is None else old.assign(**{column: old[column].mask(named)})
        assert found[name] == (len(wanted), named.sum()), name
        rows = lambda frame: sorted(map(repr, frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)))
        assert rows(new) == rows(wanted), name

    files = [str(f) for f in (tmp_path / "tables").rglob("*.parquet")]
    for file in files:
        kept = spark.read.parquet(file)
        if "customer_id" in kept.columns:
            assert kept.where(F.col("customer_id").isin(*ids)).isEmpty(), file
    again = erase_customers(spark.createDataFrame([(i,) for i in ids], "customer_id string"), warehouse, tables).collect()
    assert {r.table_name: (r.row_count, r.erased_rows) for r in again} == {name: (n, 0) for name, (n, _) in found.items()}
