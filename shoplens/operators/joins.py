"""Joins that stay balanced when one key holds a large share of the rows.

A dimension is broadcast only after counting it under a bound (``limit(bound + 1).count()``),
so what is broadcast never grows past that bound with the data.  Above the bound the join is a
shuffle join in which the rows of a frequent key are dealt to several tasks and the matching
dimension rows are copied to each; rows without a key stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows of one key that a single task joins in a shuffle join.
ROWS_PER_TASK = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds no more than ``rows`` rows (reads at most ``rows + 1``)."""
    return df.limit(rows + 1).count() <= rows


def _dealt_join(big: DataFrame, small: DataFrame, key: str, how: str, rows_per_task: int, source: DataFrame) -> DataFrame:
    """Shuffle join that deals each key's rows to as many tasks as they need. Keys with more rows than
    ``rows_per_task`` are at most ``rows / rows_per_task`` many, so they are broadcast with their shares."""
    known = big.where(F.col(key).isNotNull())
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    shares = F.broadcast(counts.select(key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_shares")))
    of = F.coalesce("_shares", F.lit(1))
    # A hash of the whole row, so a recomputed task deals its rows as before.
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    share = F.when(F.col("_shares").isNull(), F.lit(0)).otherwise(F.pmod(row, F.col("_shares")).cast("int"))
    dealt = known.join(shares, key, "left").withColumn("_share", share).drop("_shares")
    copies = small.join(shares, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), of - 1))).drop("_shares")
    # Each task keeps its part of the lookup table in a hash table, so the many probe rows are not sorted.
    joined = dealt.join(copies.hint("shuffle_hash"), [key, "_share"], how).drop("_share")
    if how == "inner":
        return joined
    return joined.unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    rows_per_task: int = ROWS_PER_TASK,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join (``left`` or ``inner``) a probe table to a lookup table on ``key`` without a straggler task.

    ``small`` is broadcast when it is proven to hold at most ``broadcast_limit`` rows. Otherwise rows are
    shuffled by key, and a key's rows are spread so that no task gets more than about ``rows_per_task`` of
    them. Rows with a NULL key match nothing and are not shuffled. Frequent keys are counted in ``source``, by
    default ``big``: a stored table with at least as many rows of each key spares computing ``big`` twice.
    """
    if has_at_most(small, broadcast_limit):
        return big.join(F.broadcast(small), key, how)
    return _dealt_join(big, small, key, how, rows_per_task, big if source is None else source)


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into a single row (no cross join)."""
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in combined.columns])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group joins its own row)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
