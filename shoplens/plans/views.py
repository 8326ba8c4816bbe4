"""SQL access to the five KPI reports.

Each report is registered as a temporary view named ``vw_<report>``; registering again
replaces the earlier definition, so a refresh followed by a new registration shows new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import products, reports

VIEW_NAMES = (
    "vw_executive_overview",
    "vw_funnel",
    "vw_search_performance",
    "vw_channel_performance",
    "vw_product_performance",
)


def kpi_reports(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    s, o, c = raw["sessions"], raw["orders"], raw["customers"]
    return {
        "vw_executive_overview": reports.executive_overview(s, o, c),
        "vw_funnel": reports.funnel(raw["events"]),
        "vw_search_performance": reports.search_performance(raw["searches"], raw["products"]),
        "vw_channel_performance": reports.channel_performance(s, o),
        "vw_product_performance": products.product_performance(raw["products"], raw["events"], o, raw["order_items"]),
    }


def register_views(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Register the five KPI views (replacing earlier ones) and return ``view_name, row_count``
    as a plain ``SELECT *`` on each returns now."""
    for name, df in kpi_reports(raw).items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(name).alias("view_name"), F.col("row_count").cast("bigint")
        )
        for name in VIEW_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
