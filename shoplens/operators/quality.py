"""Data quality of the raw layer.

Checks count violations rather than return a boolean, so a report says how bad a table is.
All checks of one table are fused into one aggregate.  Where a table's key and the references to it
are checked together, their values are grouped together too, without a join; single reference checks
reduce the child to one row per distinct value (with its row count) before the anti-join.  Either way
a hot value costs one row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import round_cents, seconds_between
from shoplens.operators.joins import has_at_most
from shoplens.schemas import RAW_TABLES, ALL_INPUT_TABLES, TableSpec

#: Rows of the largest parent table whose keys Spark may merge into few tasks.
MERGED_PARENT_ROWS = 1_000_000

# ---------------------------------------------------------------- check primitives


def not_null_violations(df: DataFrame, col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def range_violations(pred: Column) -> Column:
    """Rows failing ``pred``; a NULL fails."""
    return F.count_if(~F.coalesce(pred, F.lit(False)))


def value_counts(child: DataFrame, col: str) -> DataFrame:
    return child.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def value_usage(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per distinct ``value`` of several columns (NULL included), the number of rows that hold it in each of them.

    ``columns`` names each count and its table and column.  With a key and all references to it, this tells
    repeated keys and missing ones at once: every column is shuffled once, and nothing is sorted or joined.
    """
    rows = [df.select(F.col(col).alias("value"), F.lit(i).alias("_column")) for i, (df, col) in enumerate(columns.values())]
    counts = [F.count_if(F.col("_column") == i).alias(name) for i, name in enumerate(columns)]
    return reduce(DataFrame.unionByName, rows).groupBy("value").agg(*counts)


def missing_references(child: DataFrame, col: str, parent: DataFrame, key: str, null_matches_null: bool) -> DataFrame:
    """Per distinct child value absent from the parent key: ``(value, rows)``.

    With ``null_matches_null`` a NULL child value is missing unless the parent holds a NULL key
    (the membership rule of a data frame library); otherwise NULL is never reported.

    Ids compress so well that Spark would merge shuffle partitions of many millions of them into one task.
    It keeps partitions apart whose number is given, here for both sides of the join with a large parent.
    """
    counts = value_counts(child, col).withColumnRenamed(col, "value")
    keys = parent.select(F.col(key).alias("_k"))
    if not has_at_most(keys, MERGED_PARENT_ROWS):
        keys = keys.repartition(int(parent.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_k")
    keys = keys.distinct()
    if null_matches_null:
        return counts.join(keys, counts["value"].eqNullSafe(keys["_k"]), "left_anti")
    return counts.where(F.col("value").isNotNull()).join(keys, counts["value"] == keys["_k"], "left_anti")


def reference_violations(child: DataFrame, col: str, parent: DataFrame, key: str, null_matches_null: bool) -> DataFrame:
    return missing_references(child, col, parent, key, null_matches_null).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")
    )


# ---------------------------------------------------------------- the 24-check report


@dataclass(frozen=True)
class Check:
    check_id: str
    table: str
    description: str


CHECKS = (
    Check("DQ01", "customers", "customer_id is unique"),
    Check("DQ02", "customers", "customer_id is not null"),
    Check("DQ03", "products", "product_id is unique"),
    Check("DQ04", "products", "price is greater than 0"),
    Check("DQ05", "products", "stock is not negative"),
    Check("DQ06", "sessions", "session_id is unique"),
    Check("DQ07", "sessions", "customer_id exists in customers"),
    Check("DQ08", "sessions", "session_start is not after the start of the as-of day"),
    Check("DQ09", "events", "event_id is unique"),
    Check("DQ10", "events", "session_id exists in sessions"),
    Check("DQ11", "events", "customer_id exists in customers"),
    Check("DQ12", "orders", "order count equals purchase event count"),
    Check("DQ13", "orders", "order_id is unique"),
    Check("DQ14", "orders", "session_id exists in sessions"),
    Check("DQ15", "orders", "customer_id exists in customers"),
    Check("DQ16", "orders", "total_amount is not negative"),
    Check("DQ17", "order_items", "order_item_id is unique"),
    Check("DQ18", "order_items", "order_id exists in orders"),
    Check("DQ19", "order_items", "product_id exists in products"),
    Check("DQ20", "order_items", "quantity is greater than 0"),
    Check("DQ21", "searches", "search_id is unique"),
    Check("DQ22", "searches", "session_id exists in sessions"),
    Check("DQ23", "searches", "clicked_product_id exists in products when present"),
    Check("DQ24", "searches", "results_count is not negative"),
)


def _row(check_id: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(check_id).alias("check_id"), F.col("violations").cast("bigint"))


def _unpivot(agg: DataFrame, ids: list[str]) -> DataFrame:
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("check_id"), F.col(i).cast("bigint").alias("violations")) for i in ids])
        ).alias("r")
    ).select("r.*")


def _key_checks(unique: str, table: DataFrame, key: str, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The check ``unique`` of a table's key, which counts rows beyond the first of each value (NULL is one), and
    those of ``references`` to it.  A NULL reference is missing unless the table holds a NULL key."""
    usage = value_usage({unique: (table, key), **references})
    own = F.col(unique)
    violations = {unique: F.when(own > 0, own - 1)} | {check: F.when(own == 0, F.col(check)) for check in references}
    return _unpivot(usage.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(check) for check, n in violations.items()]), list(violations))


def quality_report(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Run the 24 checks over raw rows (repeats included) and report each one:
    ``check_id, table_name, description, violations, passed``.  Nothing stops on a failure."""
    c, p, s = tables["customers"], tables["products"], tables["sessions"]
    e, o, i, q = tables["events"], tables["orders"], tables["order_items"], tables["searches"]
    midnight = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    clicks = q.where(F.col("clicked_product_id").isNotNull())
    parts = [
        _key_checks("DQ01", c, "customer_id", {"DQ07": (s, "customer_id"), "DQ11": (e, "customer_id"), "DQ15": (o, "customer_id")}),
        _key_checks("DQ03", p, "product_id", {"DQ19": (i, "product_id"), "DQ23": (clicks, "clicked_product_id")}),
        _key_checks("DQ06", s, "session_id", {"DQ10": (e, "session_id"), "DQ14": (o, "session_id"), "DQ22": (q, "session_id")}),
        _key_checks("DQ09", e, "event_id", {}),
        _key_checks("DQ13", o, "order_id", {"DQ18": (i, "order_id")}),
        _key_checks("DQ17", i, "order_item_id", {}),
        _key_checks("DQ21", q, "search_id", {}),
        _unpivot(c.agg(not_null_violations(c, "customer_id").alias("DQ02")), ["DQ02"]),
        _unpivot(
            p.agg(range_violations(F.col("price") > 0).alias("DQ04"), range_violations(F.col("stock") >= 0).alias("DQ05")),
            ["DQ04", "DQ05"],
        ),
        _unpivot(s.agg(range_violations(F.col("session_start") <= midnight).alias("DQ08")), ["DQ08"]),
        _row(
            "DQ12",
            o.agg(F.count(F.lit(1)).alias("n"))
            .unionByName(e.agg((-F.count_if(F.col("event_type") == "purchase")).alias("n")))
            .agg(F.abs(F.sum("n")).alias("violations")),
        ),
        _unpivot(o.agg(range_violations(F.col("total_amount") >= 0).alias("DQ16")), ["DQ16"]),
        _unpivot(i.agg(range_violations(F.col("quantity") > 0).alias("DQ20")), ["DQ20"]),
        _unpivot(q.agg(range_violations(F.col("results_count") >= 0).alias("DQ24")), ["DQ24"]),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    spark = rows.sparkSession
    meta = spark.createDataFrame(
        [(ch.check_id, ch.table, ch.description) for ch in CHECKS], "check_id string, table_name string, description string"
    )
    return (
        F.broadcast(meta)
        .join(rows, "check_id")
        .select("check_id", "table_name", "description", "violations", (F.col("violations") == 0).alias("passed"))
    )


def quality_summary(report: DataFrame) -> DataFrame:
    """One row: checks passed, total and failed, and ``PASSED`` only when none failed."""
    agg = report.agg(F.count_if("passed").cast("bigint").alias("passed"), F.count(F.lit(1)).cast("bigint").alias("total"))
    failed = (F.col("total") - F.col("passed")).cast("bigint")
    return agg.select(
        "passed", "total", failed.alias("failed"), F.when(failed == 0, "PASSED").otherwise("FAILED").alias("status")
    )


# ---------------------------------------------------------------- declared constraints


def foreign_keys(specs: dict[str, TableSpec] = RAW_TABLES) -> list[tuple[str, str, str]]:
    """``(child table, column, parent table)`` for every declared reference between ``specs``."""
    return [(t.name, col, parent) for t in specs.values() for col, parent in t.references if parent in specs]


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key plus non-NULL rows beyond the first of each key value."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0))
        .cast("bigint")
        .alias("violations")
    )


def constraint_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = RAW_TABLES) -> DataFrame:
    """One row per declared primary key and foreign key with its violation count; a NULL
    foreign key is allowed."""
    parts = []
    for name, spec in specs.items():
        parts.append(
            primary_key_violations(tables[name], spec.key).select(
                F.lit(name).alias("table_name"), F.lit(spec.key).alias("column_name"),
                F.lit("primary_key").alias("constraint_type"), "violations",
            )
        )
    for child, col, parent in foreign_keys(specs):
        v = reference_violations(tables[child], col, tables[parent], specs[parent].key, False)
        parts.append(
            v.select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit("foreign_key").alias("constraint_type"), "violations",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_references(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = RAW_TABLES) -> DataFrame:
    """Each non-NULL foreign-key value absent from its parent, with the rows carrying it."""
    parts = []
    for child, col, parent in foreign_keys(specs):
        m = missing_references(tables[child], col, tables[parent], specs[parent].key, False)
        parts.append(
            m.select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("value").cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = ALL_INPUT_TABLES) -> DataFrame:
    """First-column values on two or more rows: ``copies`` (rows) and ``versions`` (distinct
    whole rows; 1 means exact repeats only)."""
    parts = []
    for name, df in tables.items():
        key = specs[name].key
        whole = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per = whole.groupBy(key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        parts.append(
            per.where(F.col("copies") >= 2).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries of an id are identical, so any copy is kept."""
    return events.dropDuplicates(["event_id"])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, repeats and NULLs included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def length_violations(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = RAW_TABLES) -> DataFrame:
    """Every text value longer than its declared length, one row per value and input row."""
    from shoplens.sources.conform import length_problems

    parts = [length_problems(tables[n], specs[n], n) for n in specs if n in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- business-rule checks


def order_amount_checks(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose amounts break the pricing arithmetic or disagree with their lines (where all of these have a total):
    ``order_id, rule, expected, recorded``."""
    out_type = "decimal(20,2)"
    o = orders
    total_expected = o["subtotal"] - o["discount_amount"] + o["shipping_cost"]
    discount_expected = round_cents(o["subtotal"] * o["discount_percentage"] / 100)
    rules = o.select(
        "order_id",
        F.array(
            F.when(total_expected != o["total_amount"], F.struct(F.lit("total").alias("rule"), total_expected.cast(out_type).alias("expected"), o["total_amount"].cast(out_type).alias("recorded"))),
            F.when(discount_expected != o["discount_amount"], F.struct(F.lit("discount").alias("rule"), discount_expected.cast(out_type).alias("expected"), o["discount_amount"].cast(out_type).alias("recorded"))),
        ).alias("r"),
        "subtotal",
    )
    arithmetic = rules.select("order_id", F.explode(F.array_compact("r")).alias("x")).select("order_id", "x.*")

    lines = order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.when(F.count("line_total") == F.count(F.lit(1)), F.sum("line_total")).alias("line_sum"),
        F.min(
            F.when(
                F.col("line_total") != F.col("unit_price") * F.col("quantity"),
                F.struct("order_item_id", (F.col("unit_price") * F.col("quantity")).alias("e"), F.col("line_total").alias("rec")),
            )
        ).alias("bad_line"),
    )
    joined = o.select("order_id", "subtotal").join(lines, "order_id")
    sums = joined.where(F.col("subtotal").isNotNull() & F.col("line_sum").isNotNull() & (F.col("subtotal") != F.col("line_sum"))).select(
        "order_id", F.lit("lines").alias("rule"), F.col("line_sum").cast(out_type).alias("expected"), F.col("subtotal").cast(out_type).alias("recorded")
    )
    arith_lines = joined.where(F.col("bad_line").isNotNull()).select(
        "order_id", F.lit("line_arithmetic").alias("rule"),
        F.col("bad_line.e").cast(out_type).alias("expected"), F.col("bad_line.rec").cast(out_type).alias("recorded"),
    )
    return arithmetic.unionByName(sums).unionByName(arith_lines)


def event_time_anomalies(events: DataFrame, sessions: DataFrame, future_after: dt.datetime) -> DataFrame:
    """Distinct events with no timestamp, a timestamp before their session's start, or one after
    ``future_after``: ``event_id, session_id, anomaly, gap_seconds``."""
    ev = events.select("event_id", "session_id", "event_timestamp").dropDuplicates(["event_id"])
    starts = sessions.where(F.col("session_id").isNotNull()).select("session_id", "session_start").dropDuplicates(["session_id"])
    joined = ev.join(starts, "session_id", "left")
    ts, start = F.col("event_timestamp"), F.col("session_start")
    limit = F.lit(future_after).cast("timestamp_ntz")
    flags = F.array(
        F.when(ts.isNull(), F.struct(F.lit("no_timestamp").alias("anomaly"), F.lit(None).cast("bigint").alias("gap_seconds"))),
        F.when(start.isNotNull() & (start > ts), F.struct(F.lit("before_session").alias("anomaly"), seconds_between(start, ts).alias("gap_seconds"))),
        F.when(ts > limit, F.struct(F.lit("future").alias("anomaly"), F.lit(None).cast("bigint").alias("gap_seconds"))),
    )
    return joined.select("event_id", "session_id", F.explode(F.array_compact(flags)).alias("a")).select(
        "event_id", "session_id", "a.anomaly", "a.gap_seconds"
    )


# ---------------------------------------------------------------- reference SQL


def _constraint_sql() -> str:
    parts = []
    for spec in RAW_TABLES.values():
        t = f"shop_{spec.name}"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{spec.key}' AS column_name, 'primary_key' AS constraint_type, "
            f"CAST(count(*) FILTER (WHERE {spec.key} IS NULL) + count({spec.key}) - count(DISTINCT {spec.key}) AS BIGINT) "
            f"AS violations FROM {t}"
        )
    for child, col, parent in foreign_keys():
        pk = RAW_TABLES[parent].key
        parts.append(
            f"SELECT '{child}', '{col}', 'foreign_key', CAST(count(*) AS BIGINT) FROM shop_{child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM shop_{parent} WHERE {pk} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


def _orphan_sql() -> str:
    parts = []
    for child, col, parent in foreign_keys():
        pk = RAW_TABLES[parent].key
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS column_name, {col} AS value, CAST(count(*) AS BIGINT) AS rows "
            f"FROM shop_{child} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pk} FROM shop_{parent} WHERE {pk} IS NOT NULL) GROUP BY {col}"
        )
    return "\nUNION ALL\n".join(parts)


def _duplicate_sql() -> str:
    parts = []
    for name, spec in ALL_INPUT_TABLES.items():
        t = "checkout_terms" if name == "checkout_terms" else f"shop_{name}"
        parts.append(
            f"SELECT '{name}' AS table_name, CAST({spec.key} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS copies, "
            f"CAST(count(DISTINCT ({', '.join(spec.column_names)})) AS BIGINT) AS versions "
            f"FROM {t} WHERE {spec.key} IS NOT NULL GROUP BY {spec.key} HAVING count(*) >= 2"
        )
    return "\nUNION ALL\n".join(parts)


def _length_sql() -> str:
    parts = []
    for spec in RAW_TABLES.values():
        for col, limit in spec.text_limits:
            parts.append(
                f"SELECT '{spec.name}' AS table_name, CAST({spec.key} AS VARCHAR) AS key_value, '{col}' AS column_name, "
                f"CAST(length({col}) AS INTEGER) AS length FROM shop_{spec.name} WHERE length({col}) > {limit}"
            )
    return "\nUNION ALL\n".join(parts)


def _row_counts_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{stored}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {stored}"
        for stored in ("checkout_terms" if n == "checkout_terms" else f"shop_{n}" for n in ALL_INPUT_TABLES)
    )


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()
ORPHAN_REFERENCES_SQL = _orphan_sql()
DUPLICATE_KEYS_SQL = _duplicate_sql()
LENGTH_VIOLATIONS_SQL = _length_sql()
ROW_COUNTS_SQL = _row_counts_sql()

DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

EVENT_TIME_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_timestamp FROM shop_events),
s AS (SELECT DISTINCT session_id, session_start FROM shop_sessions)
SELECT event_id, session_id, 'no_timestamp' AS anomaly, CAST(NULL AS BIGINT) AS gap_seconds FROM e
WHERE event_timestamp IS NULL
UNION ALL
SELECT e.event_id, e.session_id, 'before_session', CAST((epoch_us(s.session_start) - epoch_us(e.event_timestamp)) // 1000000 AS BIGINT)
FROM e JOIN s ON s.session_id = e.session_id WHERE s.session_start > e.event_timestamp
UNION ALL
SELECT event_id, session_id, 'future', NULL FROM e WHERE event_timestamp > TIMESTAMP '2025-07-01 00:00:00'"""

ORDER_AMOUNT_CHECKS_SQL = """
WITH l AS (SELECT order_id, sum(line_total) AS line_sum FROM shop_order_items GROUP BY order_id
      HAVING count(line_total) = count(*)),
bad AS (SELECT order_id, unit_price * quantity AS e, line_total AS rec,
               row_number() OVER (PARTITION BY order_id ORDER BY order_item_id COLLATE "C") AS r
        FROM shop_order_items WHERE line_total <> unit_price * quantity)
SELECT order_id, 'total' AS rule, CAST(subtotal - discount_amount + shipping_cost AS DECIMAL(20,2)) AS expected,
       CAST(total_amount AS DECIMAL(20,2)) AS recorded
FROM shop_orders WHERE total_amount <> subtotal - discount_amount + shipping_cost
UNION ALL
SELECT order_id, 'discount', CAST(round(subtotal * discount_percentage * 0.01, 2) AS DECIMAL(20,2)),
       CAST(discount_amount AS DECIMAL(20,2))
FROM shop_orders WHERE discount_amount <> round(subtotal * discount_percentage * 0.01, 2)
UNION ALL
SELECT o.order_id, 'lines', CAST(l.line_sum AS DECIMAL(20,2)), CAST(o.subtotal AS DECIMAL(20,2))
FROM shop_orders o JOIN l ON l.order_id = o.order_id WHERE o.subtotal <> l.line_sum
UNION ALL
SELECT o.order_id, 'line_arithmetic', CAST(b.e AS DECIMAL(20,2)), CAST(b.rec AS DECIMAL(20,2))
FROM shop_orders o JOIN bad b ON b.order_id = o.order_id AND b.r = 1"""


def _quality_report_sql() -> str:
    def in_parent(col: str, parent: str, key: str) -> str:
        return (
            f"CASE WHEN {col} IS NULL THEN NOT EXISTS (SELECT 1 FROM {parent} WHERE {key} IS NULL) "
            f"ELSE {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) END"
        )

    def unique(table: str, col: str) -> str:
        return f"SELECT count(*) - count(DISTINCT {col}) - CASE WHEN count(*) > count({col}) THEN 1 ELSE 0 END FROM {table}"

    def failing(table: str, pred: str) -> str:
        return f"SELECT count(*) FILTER (WHERE NOT coalesce({pred}, false)) FROM {table}"

    def orphans(table: str, col: str, parent: str, key: str) -> str:
        return f"SELECT count(*) FILTER (WHERE {in_parent(col, parent, key)}) FROM {table}"

    body = {
        "DQ01": unique("shop_customers", "customer_id"),
        "DQ02": "SELECT count(*) - count(customer_id) FROM shop_customers",
        "DQ03": unique("shop_products", "product_id"),
        "DQ04": failing("shop_products", "price > 0"),
        "DQ05": failing("shop_products", "stock >= 0"),
        "DQ06": unique("shop_sessions", "session_id"),
        "DQ07": orphans("shop_sessions", "customer_id", "shop_customers", "customer_id"),
        "DQ08": failing("shop_sessions", "session_start <= TIMESTAMP '2025-07-01 00:00:00'"),
        "DQ09": unique("shop_events", "event_id"),
        "DQ10": orphans("shop_events", "session_id", "shop_sessions", "session_id"),
        "DQ11": orphans("shop_events", "customer_id", "shop_customers", "customer_id"),
        "DQ12": "SELECT abs((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM shop_events WHERE event_type = 'purchase'))",
        "DQ13": unique("shop_orders", "order_id"),
        "DQ14": orphans("shop_orders", "session_id", "shop_sessions", "session_id"),
        "DQ15": orphans("shop_orders", "customer_id", "shop_customers", "customer_id"),
        "DQ16": failing("shop_orders", "total_amount >= 0"),
        "DQ17": unique("shop_order_items", "order_item_id"),
        "DQ18": orphans("shop_order_items", "order_id", "shop_orders", "order_id"),
        "DQ19": orphans("shop_order_items", "product_id", "shop_products", "product_id"),
        "DQ20": failing("shop_order_items", "quantity > 0"),
        "DQ21": unique("shop_searches", "search_id"),
        "DQ22": orphans("shop_searches", "session_id", "shop_sessions", "session_id"),
        "DQ23": "SELECT count(*) FROM shop_searches WHERE clicked_product_id IS NOT NULL AND clicked_product_id NOT IN "
        "(SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)",
        "DQ24": failing("shop_searches", "results_count >= 0"),
    }
    rows = [
        f"SELECT '{c.check_id}' AS check_id, '{c.table}' AS table_name, '{c.description}' AS description, "
        f"CAST(({body[c.check_id]}) AS BIGINT) AS violations"
        for c in CHECKS
    ]
    return "WITH r AS (\n" + "\nUNION ALL\n".join(rows) + "\n)\nSELECT *, violations = 0 AS passed FROM r"


QUALITY_REPORT_SQL = _quality_report_sql()

QUALITY_SUMMARY_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL}),
g AS (SELECT CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total FROM r)
SELECT passed, total, total - passed AS failed, CASE WHEN total = passed THEN 'PASSED' ELSE 'FAILED' END AS status FROM g"""
