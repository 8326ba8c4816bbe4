"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept


def groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of ``links`` (a, b: long).

    In each round every node points its larger neighbours, and itself, to the smallest node it knows;
    then every node does so with its smaller neighbours only. Both keep groups connected, and after a
    few rounds (about the logarithm of the longest chain) all point straight to the smallest. Only
    two-column rows are shuffled, and each round starts from a stored table.
    """
    links = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        low = links.join(least, "a")
        links = kept(low.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least).where("a != b").distinct())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
