"""A training corpus from raw documents: clean, without duplicates or benchmark text, in batches.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before kept,
and the folder with the further tables, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` applies them to the stored documents, with a written table between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontamination, jaccard, packing, suffixes, toxicity
from shoplens.llm.tables import kept


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard.distinct_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes or more that the corpus repeats."""
    return suffixes.without_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def batch_by_length(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and padded length of each document."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("length batches", batch_by_length),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches of the documents that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
