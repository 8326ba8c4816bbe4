"""Loading the raw layer.

Every row is judged by four rules: its first column is NULL, its first-column value occurs on
more than one row, a text value exceeds its declared length (or a value does not parse), or a
non-NULL reference is absent from the parent table's first column.  The typed tables are staged
once in the warehouse, so landing files are parsed once, and so are the values that break a key
rule, which all tables are then checked against.  All raw tables change together: a write that
fails leaves every earlier table as it was.

* :func:`load_raw_all_or_nothing` publishes the seven raw tables only when no row is rejected;
  otherwise the previous tables stay untouched and readable.
* :func:`load_raw_with_quarantine` publishes the valid rows and writes the rejected ones, once
  per reason, to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.joins import lookup_join
from shoplens.operators.quality import value_usage
from shoplens.schemas import RAW_TABLES, TableSpec
from shoplens.sources.conform import typed_value
from shoplens.sources.csv import read_csv_text
from shoplens.sources.storage import Warehouse

REASONS = "_reasons"
# Rules that compare a value with other rows.
DUPLICATE, UNKNOWN = "duplicate_key", "unknown_reference"
#: Rows of one repeated key that are written out at a time.
COPIES_AT_ONCE = 100_000


def _reason(rule: str, column: str) -> str:
    return f"{rule}:{column}"


def _reasons(flags: list[tuple[Column, str]]) -> Column:
    """The reasons whose flag is true. Few rows have any, so lists are put together only for those."""
    listed = F.array_compact(F.array(*[F.when(flag, F.lit(reason)) for flag, reason in flags]))
    return F.when(reduce(Column.__or__, [flag for flag, _ in flags]), listed).otherwise(F.array().cast("array<string>"))


def _value_problems(text: DataFrame, spec: TableSpec) -> list[tuple[Column, str]]:
    problems = []
    for c in spec.columns:
        raw = F.col(c.name)
        if not isinstance(c.dtype, T.StringType):
            problems.append((raw.isNotNull() & typed_value(raw, c.dtype).isNull(), _reason("bad_value", c.name)))
        if c.max_length is not None:
            problems.append((F.char_length(raw) > c.max_length, _reason("too_long", c.name)))
    return problems


def with_value_reasons(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of a text table with ``_reasons`` for values that do not parse or are too long."""
    cols = [typed_value(F.col(c.name), c.dtype).alias(c.name) for c in spec.columns]
    return text.select(*cols, _reasons(_value_problems(text, spec)).alias(REASONS))


def with_length_reasons(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows with ``_reasons`` for text beyond its declared length."""
    problems = [(F.char_length(F.col(n)) > m, _reason("too_long", n)) for n, m in spec.text_limits]
    return typed.select(*spec.column_names, _reasons(problems).alias(REASONS))


def key_problems(tables: dict[str, DataFrame], specs: dict[str, TableSpec] = RAW_TABLES) -> DataFrame:
    """``table_name, reason, value, rows`` of each key value on several rows and each reference without a parent row.

    Parent keys are taken from all parent rows, rejected or not."""
    parts = []
    for name, df in tables.items():
        key = specs[name].key
        references = {f"{child}.{col}": (child, col) for child in tables for col, parent in specs[child].references if parent == name}
        usage = value_usage({"own": (df, key)} | {ref: (tables[child], col) for ref, (child, col) in references.items()})
        own = F.col("own")
        found = [F.when(own > 1, F.struct(F.lit(name).alias("table_name"), F.lit(_reason(DUPLICATE, key)).alias("reason"), own.alias("rows")))]
        for ref, (child, col) in references.items():
            rows = F.col(f"`{ref}`")
            unknown = F.struct(F.lit(child).alias("table_name"), F.lit(_reason(UNKNOWN, col)).alias("reason"), rows.alias("rows"))
            found.append(F.when((own == 0) & (rows > 0), unknown))
        broken = usage.where(F.col("value").isNotNull() & (own != 1)).select("value", F.explode(F.array_compact(F.array(*found))).alias("p"))
        parts.append(broken.select("p.table_name", "p.reason", F.col("value").cast("string"), "p.rows"))
    return reduce(DataFrame.unionByName, parts)


def with_key_reasons(
    tables: dict[str, DataFrame], problems: DataFrame, specs: dict[str, TableSpec] = RAW_TABLES, rules: tuple[str, ...] = (DUPLICATE, UNKNOWN)
) -> dict[str, DataFrame]:
    """Add the reasons of NULL keys and of the given rules of :func:`key_problems` to each table's ``_reasons``.

    Only rules that some value breaks are looked up."""
    broken = {(r["table_name"], r["reason"]) for r in problems.select("table_name", "reason").distinct().collect()}
    out = {}
    for name, df in tables.items():
        spec = specs[name]
        judged, flags = df, [(F.col(spec.key).isNull(), _reason("null_key", spec.key))]
        for rule, col in [(DUPLICATE, spec.key), *((UNKNOWN, col) for col, _ in spec.references)]:
            reason = _reason(rule, col)
            if rule in rules and (name, reason) in broken:
                values = problems.where((F.col("table_name") == name) & (F.col("reason") == reason))
                flag = f"_{rule}_{col}"
                judged = lookup_join(judged, values.select(F.col("value").alias(col), F.lit(True).alias(flag)), col, source=df)
                flags.append((F.col(flag).isNotNull(), reason))
        found = reduce(Column.__or__, [flag for flag, _ in flags])
        judged = judged.withColumn(REASONS, F.when(found, F.concat(REASONS, _reasons(flags))).otherwise(F.col(REASONS)))
        out[name] = judged.select(*spec.column_names, REASONS)
    return out


@contextmanager
def _checked(typed: dict[str, DataFrame], warehouse: Warehouse, specs: dict[str, TableSpec]) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """The tables as staged, and their :func:`key_problems`."""
    with warehouse.staged(typed) as staged, warehouse.staged({"problems": key_problems(staged, specs)}) as found:
        yield staged, found["problems"]


def _report(staged: dict[str, DataFrame]) -> list[Row]:
    """Rows and rejected rows of each table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.size(REASONS) > 0).cast("bigint").alias("rejected"),
        ).select(F.lit(name).alias("table_name"), "rows", "rejected")
        for name, df in staged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.collect()


def read_landing_tables(spark: SparkSession, landing_dir: str, specs: dict[str, TableSpec] = RAW_TABLES) -> dict[str, DataFrame]:
    """Text tables of ``<landing_dir>/<entity>.csv`` (a file or a folder of part files)."""
    return {name: read_csv_text(spark, f"{landing_dir.rstrip('/')}/{name}.csv", spec) for name, spec in specs.items()}


def load_raw_all_or_nothing(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, specs: dict[str, TableSpec] = RAW_TABLES
) -> DataFrame:
    """Refresh the raw tables from landing CSV files, all or nothing.

    Returns ``table_name, rows, rejected, loaded``; ``loaded`` is true on every row only when no
    table has a rejected row, and only then are the raw tables replaced.
    """
    texts = read_landing_tables(spark, landing_dir, specs)
    with _checked({n: with_value_reasons(t, specs[n]) for n, t in texts.items()}, warehouse, specs) as (staged, problems):
        report = _report(with_key_reasons(staged, problems, specs))
        ok = all(r["rejected"] == 0 for r in report)
        if ok:
            with warehouse.replacing("raw") as put:
                for name, df in staged.items():
                    put(df.drop(REASONS), name, specs[name])
    rows = [(r["table_name"], r["rows"], r["rejected"], ok) for r in report]
    return spark.createDataFrame(rows, "table_name string, rows bigint, rejected bigint, loaded boolean")


def load_raw_with_quarantine(
    tables: dict[str, DataFrame], warehouse: Warehouse, specs: dict[str, TableSpec] = RAW_TABLES
) -> DataFrame:
    """Publish the valid rows of each table and quarantine the rejected ones with their reasons.

    Returns ``table_name, rows, loaded, quarantined``.  The quarantine table holds
    ``table_name, key_value, reason`` once per rejected row and reason.
    """
    return _publish_with_quarantine({n: with_length_reasons(df, specs[n]) for n, df in tables.items()}, warehouse, specs)


def load_landing_with_quarantine(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, specs: dict[str, TableSpec] = RAW_TABLES
) -> DataFrame:
    """Like :func:`load_raw_with_quarantine`, reading the landing CSV files; values that do not
    parse are rejected too."""
    texts = read_landing_tables(spark, landing_dir, specs)
    return _publish_with_quarantine({n: with_value_reasons(t, specs[n]) for n, t in texts.items()}, warehouse, specs)


def _repeated_keys(problems: DataFrame) -> DataFrame:
    """``table_name, key_value, reason`` of every row with a repeated key, told from the number of rows of each."""
    repeated = problems.where(F.col("reason").startswith(_reason(DUPLICATE, "")))
    blocks = repeated.withColumn("_before", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1, F.lit(COPIES_AT_ONCE).cast("bigint"))))
    copies = F.least(F.col("rows") - F.col("_before"), F.lit(COPIES_AT_ONCE)).cast("int")
    each = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    return each.select("table_name", F.col("value").alias("key_value"), "reason")


def _publish_with_quarantine(typed: dict[str, DataFrame], warehouse: Warehouse, specs: dict[str, TableSpec]) -> DataFrame:
    """Rows with repeated keys are looked up only to leave them out; the quarantine takes them from the problems found."""
    spark = warehouse.spark
    with _checked(typed, warehouse, specs) as (staged, problems), warehouse.replacing("raw") as put:
        judged = with_key_reasons(staged, problems, specs, (UNKNOWN,))
        rejects, rows = [_repeated_keys(problems)], []
        for name, df in judged.items():
            key = specs[name].key
            repeated = problems.where((F.col("table_name") == name) & (F.col("reason") == _reason(DUPLICATE, key)))
            repeated = repeated.select(F.col("value").alias(key), F.lit(True).alias("_repeated"))
            unique = lookup_join(df.where(F.size(REASONS) == 0).drop(REASONS), repeated, key, source=staged[name])
            valid = put(unique.where(F.col("_repeated").isNull()).drop("_repeated"), name, specs[name])
            total, loaded = staged[name].count(), valid.count()
            rows.append((name, total, loaded, total - loaded))
            rejects.append(df.where(F.size(REASONS) > 0).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.explode(REASONS).alias("reason"),
            ))
        put(reduce(DataFrame.unionByName, rejects), "quarantine")
    return spark.createDataFrame(rows, "table_name string, rows bigint, loaded bigint, quarantined bigint")
