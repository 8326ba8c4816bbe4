"""A small hand-made shop, worked out by hand (all names, e-mails and amounts are made up).

It covers unsorted keys, a customer without sessions, an anonymous session with no channel, a
date-only timestamp, a leap day, a session crossing midnight, a day with no activity, skipped
funnel steps, two orders in one session, a cancelled order, an order without a session, an
unviewed product, the exact free-shipping threshold and a half-cent discount.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import RAW_TABLES
from shoplens.sources.conform import conform_schema

TEXT = {
    "customers": """customer_id,name,email,birth_date,city,state,signup_date,customer_segment
C00002,Cliente Dois,c2@example.com,1985-07-01,Recife,PE,2024-03-01,New
C00001,Cliente Um,c1@example.com,1990-01-15,São Paulo,SP,2023-01-01,Loyal
C00003,Cliente Três,c3@example.com,2000-12-31,Belém,PA,2024-04-01,New
""",
    "products": """product_id,product_name,category,subcategory,brand,price,cost,stock,rating,is_active
P00001,Tênis Alfa 1,Calçados,Tênis,Alfa,125.0,50.0,10,4.5,True
P00002,Bonés Beta 2,Acessórios,Bonés,Beta,40.3,20.0,5,3.0,True
P00003,Óculos Alfa 3,Acessórios,Óculos,Alfa,300.0,100.0,0,5.0,False
""",
    "sessions": """session_id,customer_id,session_start,device,traffic_source,session_duration_seconds,pages_viewed
S1,C00001,2024-02-28,mobile,organic,300,5
S2,C00001,2024-02-29 23:59:00,desktop,organic,200,4
S3,C00002,2024-03-03 10:00:00,mobile,email,90,3
S4,,2024-03-03 11:00:00,tablet,,20,1
""",
    "events": """event_id,session_id,customer_id,event_type,product_id,event_timestamp
E01,S1,C00001,page_view,,2024-02-28 00:00:00
E02,S1,C00001,product_view,P00001,2024-02-28 00:00:30
E03,S1,C00001,add_to_cart,P00001,2024-02-28 00:01:00
E04,S1,C00001,checkout,P00001,2024-02-28 00:02:00
E05,S1,C00001,purchase,P00001,2024-02-28 00:03:00
E06,S2,C00001,page_view,,2024-02-29 23:59:00
E07,S2,C00001,product_view,P00002,2024-02-29 23:59:30
E08,S2,C00001,purchase,P00002,2024-03-01 00:01:00
E09,S2,C00001,purchase,P00002,2024-03-01 00:02:00
E10,S3,C00002,page_view,,2024-03-03 10:00:00
E11,S3,C00002,product_view,P00001,2024-03-03 10:00:20
E12,S3,C00002,product_view,P00001,2024-03-03 10:00:50
""",
    "searches": """search_id,session_id,customer_id,search_term,results_count,clicked_product_id,generated_purchase,revenue,search_timestamp
SRCH1,S1,C00001,tênis,12,P00001,True,125.0,2024-02-28 00:00:10
SRCH2,S1,C00001,tênis,12,P00001,True,125.0,2024-02-28 00:04:00
SRCH3,S3,C00002,tênis,8,,False,0.0,2024-03-03 10:00:05
SRCH4,S3,C00002,capa invisivel,0,,False,0.0,2024-03-03 10:01:00
""",
    "orders": """order_id,session_id,customer_id,order_timestamp,subtotal,discount_percentage,discount_amount,shipping_cost,total_amount,payment_method,order_status
O1,S1,C00001,2024-02-28 00:03:00,250.0,0,0.0,0.0,250.0,pix,completed
O2,S2,C00001,2024-03-01 00:01:00,40.3,15,6.05,10.0,44.25,credit_card,completed
O3,S2,C00001,2024-03-01 00:02:00,40.3,0,0.0,9.9,50.2,pix,cancelled
O4,,C00002,2024-03-03 12:00:00,300.0,0,0.0,0.0,300.0,boleto,completed
""",
    "order_items": """order_item_id,order_id,product_id,quantity,unit_price,line_total
OI1,O1,P00001,2,125.0,250.0
OI2,O2,P00002,1,40.3,40.3
OI3,O3,P00002,1,40.3,40.3
OI4,O4,P00003,1,300.0,300.0
""",
}


def rows_of_text(text: str) -> tuple[list[str], list[list[str | None]]]:
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    return header, [[v if v != "" else None for v in row] for row in reader]


def typed_table(spark: SparkSession, entity: str, text: str) -> DataFrame:
    """The CSV text as a DataFrame in the entity's declared types."""
    header, rows = rows_of_text(text)
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in header))
    good, _ = conform_schema(raw, RAW_TABLES[entity])
    return good


def shop(spark: SparkSession, changes: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All seven raw tables; ``changes`` replaces the text of some of them."""
    text = {**TEXT, **(changes or {})}
    return {entity: typed_table(spark, entity, t) for entity, t in text.items()}


def edited(entity: str, old: str, new: str) -> dict[str, str]:
    """A change to one table's text: the first ``old`` replaced by ``new``."""
    assert old in TEXT[entity], old
    return {entity: TEXT[entity].replace(old, new, 1)}


def appended(entity: str, line: str) -> dict[str, str]:
    """A change to one table's text: one more row at the end."""
    return {entity: TEXT[entity] + line + "\n"}
