"""Global numbering and ranking without funnelling a whole table through one task.

``dense_keys`` numbers rows 1..n in key order: rows are range-partitioned on the key, numbered
inside their partition, and shifted by the total size of the partitions before them.  The range
partition is checkpointed to the shared checkpoint folder so that every row keeps the partition
(and therefore the number) it was given, even when tasks are recomputed.

``count_below`` gives, for every distinct value, how many rows hold a smaller one, the same way.
``top_k_per_group`` keeps the first ``k`` rows per group in two salted rounds, so a group holding
a third of the rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _POS = "_range_part", "_range_pos"


def _offsets_expr(sizes: list[tuple[int, int]], part_col: str) -> Column:
    """Map literal from partition id to the number of rows in all earlier partitions."""
    running, pairs = 0, []
    for part, n in sorted(sizes):
        pairs += [F.lit(part), F.lit(running)]
        running += n
    if not pairs:
        return F.lit(0).cast("bigint")
    return F.create_map(*pairs)[F.col(part_col)].cast("bigint")


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def dense_keys(
    df: DataFrame, order: list[str | Column], name: str, partitions: int | None = None, first: int = 1
) -> DataFrame:
    """Add a bigint column ``name`` numbering the rows from ``first`` on in ``order`` (ascending, NULLs first).

    The order must be total (ties broken) for the numbering to be reproducible.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    tagged = _ranged(df, cols, partitions)
    stats = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first")).collect()
    firsts = {r[_PART]: r["first"] for r in stats}
    first_pos = (
        F.create_map(*[x for p, f in sorted(firsts.items()) for x in (F.lit(p), F.lit(f))])[F.col(_PART)]
        if firsts
        else F.lit(0)
    )
    offset = _offsets_expr([(r[_PART], r["n"]) for r in stats], _PART)
    key = (offset + (F.col(_POS) - first_pos) + first).cast("bigint")
    return tagged.withColumn(name, key).drop(_PART, _POS)


def count_below(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Per distinct non-NULL ``value``: ``rows`` holding it, ``below`` = rows with a smaller
    value and ``total`` = all non-NULL rows.  Works for any orderable type."""
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    tagged = _ranged(hist, [F.col(value).asc()], partitions)
    within = Window.partitionBy(_PART).orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, -1)
    stats = tagged.groupBy(_PART).agg(F.sum("rows").alias("n")).collect()
    offset = _offsets_expr([(r[_PART], r["n"]) for r in stats], _PART)
    total = sum(r["n"] for r in stats)
    return tagged.select(
        value,
        "rows",
        (offset + F.coalesce(F.sum("rows").over(within), F.lit(0))).cast("bigint").alias("below"),
        F.lit(total).cast("bigint").alias("total"),
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank", salt_buckets: int = 32
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be total), ranked 1..k.

    Each group is first cut to ``k`` rows inside ``salt_buckets`` hash buckets, then the
    survivors (at most ``k * salt_buckets`` per group) are ranked; the answer is exact.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
