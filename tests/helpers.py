"""Comparison helpers: rows as sortable, hashable tuples."""

from __future__ import annotations

import decimal
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The DataFrame holds exactly the rows (with multiplicity) that ``sql`` returns in DuckDB."""
    got = Counter(rows_of(spark_df.collect()))
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = Counter(rows_of(rel.fetchall()))
    assert spark_df.columns == cols
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    assert sum(got.values()) == sum(want.values()), f"row counts differ; missing {missing} extra {extra}"
    assert got == want, f"missing {missing} extra {extra}"
