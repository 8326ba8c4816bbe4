"""The nightly batch: landing CSV files → raw layer → star schema → quality report → KPI views.

Every step replaces whole tables, so it can be repeated safely.  The raw layer is loaded either
strictly (all or nothing: any rejected row stops the batch and leaves the earlier tables in
place) or with a quarantine (valid rows are published, rejected rows kept with their reasons, and
the batch goes on).  Finished steps are appended to
a run log in the warehouse; rerunning with the same ``run_id`` after a failure skips the steps
that already finished and resumes at the first that did not.  The views are session objects and
are registered on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import quality_report
from shoplens.plans.raw_load import load_landing_with_quarantine, load_raw_all_or_nothing
from shoplens.plans.star_load import load_star_schema
from shoplens.plans.views import register_views
from shoplens.schemas import RAW_TABLES
from shoplens.sources.storage import Warehouse

STEPS = ("raw_layer", "star_schema", "quality_report", "kpi_views")
LOG_SCHEMA = "run_id string, step string, status string, finished_at timestamp"


def _finished_steps(spark: SparkSession, warehouse: Warehouse, run_id: str) -> set[str]:
    if not warehouse.exists("runs", "steps"):
        return set()
    log = warehouse.read("runs", "steps").where((F.col("run_id") == run_id) & (F.col("status") == "done"))
    return {r["step"] for r in log.select("step").distinct().collect()}


def _log(spark: SparkSession, warehouse: Warehouse, run_id: str, step: str, status: str) -> None:
    row = spark.createDataFrame([(run_id, step, status, dt.datetime.now())], LOG_SCHEMA)
    warehouse.append(row, "runs", "steps")


def raw_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read("raw", name) for name in RAW_TABLES}


def nightly_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    run_id: str,
    as_of: dt.date,
    fail_at: str | None = None,
    raw_mode: str = "strict",
) -> DataFrame:
    """Run (or resume) the nightly batch and return ``step, status`` for each step.

    ``raw_mode`` is ``"strict"`` or ``"quarantine"``; in quarantine mode the raw step's status is
    ``quarantined`` when some rows were set aside.  ``fail_at`` names a step that raises before
    it runs, to exercise a restart.
    """
    if raw_mode not in ("strict", "quarantine"):
        raise ValueError(f"raw_mode must be 'strict' or 'quarantine', not {raw_mode!r}")
    done = _finished_steps(spark, warehouse, run_id)
    statuses = []
    for step in STEPS:
        if step in done and step != "kpi_views":
            statuses.append((step, "skipped"))
            continue
        if step == fail_at:
            raise RuntimeError(f"nightly refresh stopped before step {step}")
        if step == "raw_layer" and raw_mode == "quarantine":
            report = load_landing_with_quarantine(spark, landing_dir, warehouse)
            set_aside = sum(r["quarantined"] for r in report.select("quarantined").collect())
            _log(spark, warehouse, run_id, step, "done")
            statuses.append((step, "quarantined" if set_aside else "done"))
            continue
        if step == "raw_layer":
            report = load_raw_all_or_nothing(spark, landing_dir, warehouse)
            if not all(r["loaded"] for r in report.select("loaded").collect()):
                _log(spark, warehouse, run_id, step, "rejected")
                statuses.append((step, "rejected"))
                break
        elif step == "star_schema":
            load_star_schema(raw_tables(warehouse), warehouse)
        elif step == "quality_report":
            warehouse.replace(quality_report(raw_tables(warehouse), as_of), "quality", "report")
        elif step == "kpi_views":
            register_views(spark, raw_tables(warehouse)).collect()
        _log(spark, warehouse, run_id, step, "done")
        statuses.append((step, "done"))
    return spark.createDataFrame(statuses, "step string, status string")
