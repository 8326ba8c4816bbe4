"""Conforming text columns to a declared schema.

Each value is cast with ``try_cast`` so one bad field never fails the job; instead the row is
reported with a reason.  Integers written as ``3.0`` are accepted (cast through a decimal), and
text longer than its declared length is a violation, as a database insert would reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import TableSpec


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A text value cast to ``dtype``; NULL when it does not parse."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        dec = value.try_cast("decimal(38,6)")
        whole = F.when(dec == F.floor(dec), dec)
        return whole.try_cast(dtype)
    return F.trim(value).try_cast(dtype)


def conform_schema(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to ``spec``; return ``(rows, rejects)``.

    ``rows`` holds every input row in declared types.  ``rejects`` holds one row per rejected
    value: ``(key_value, column_name, reason)``, where reason is ``bad_value`` for a value that
    does not parse and ``too_long`` for text beyond its declared length.
    """
    typed_cols, problems = [], []
    for c in spec.columns:
        raw = F.col(c.name)
        typed = typed_value(raw, c.dtype)
        typed_cols.append(typed.alias(c.name))
        if not isinstance(c.dtype, T.StringType):
            problems.append(
                F.when(raw.isNotNull() & typed.isNull(), F.struct(F.lit(c.name).alias("column_name"), F.lit("bad_value").alias("reason")))
            )
        if c.max_length is not None:
            problems.append(
                F.when(F.char_length(raw) > c.max_length, F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("reason")))
            )
    rows = df.select(*typed_cols)
    rejects = (
        df.select(F.col(spec.key).alias("key_value"), F.explode(F.array_compact(F.array(*problems))).alias("p"))
        .select("key_value", "p.column_name", "p.reason")
    )
    return rows, rejects


def length_problems(df: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """Every text value longer than its declared length, one row per value and input row:
    ``(table_name, key_value, column_name, length)``.  Lengths count characters; NULL never
    violates."""
    checks = [
        F.when(F.char_length(F.col(name)) > limit, F.struct(F.lit(name).alias("column_name"), F.char_length(F.col(name)).alias("length")))
        for name, limit in spec.text_limits
    ]
    return df.select(
        F.lit(table_name or spec.name).alias("table_name"),
        F.col(spec.key).cast("string").alias("key_value"),
        F.explode(F.array_compact(F.array(*checks))).alias("v"),
    ).select("table_name", "key_value", "v.column_name", F.col("v.length").cast("int").alias("length"))
