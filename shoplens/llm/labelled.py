"""Bounded samples of labelled documents, for operators that fit something to labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int, learn: Column | None = None) -> DataFrame:
    """Texts of about ``bound`` labelled documents at most: doc_id, text and ``label``.

    ``learn`` restricts the labels that may be used. Which documents are taken depends on a hash of
    their id alone. The sampled ids are few by that bound, so they are broadcast and no text is
    shuffled. An id with several labels takes the largest; rows with a NULL in either are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = (known.where(learn) if learn is not None else known).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).alias(label))
    share = min(1.0, bound / max(1, known.count()))
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
