"""Spelling suggestions for search terms that find nothing, taken from terms that do.

Terms are compared only where they can be near. A working term is cut into three parts. Two changes spoil at most two
of them, so the third stands unchanged in any term within that distance, at most two places away from where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import normalize_term

# Code points that may be inserted, deleted or replaced between a term and its suggestion.
MOST_CHANGES = 2


def _parts(length: str, most: int) -> str:
    """SQL for the parts of a term of this ``length``: number, first place (from 0) and size."""
    cut = lambda i: f"cast(floor({length} * {i} / {most + 1}) as int)"
    return "array(" + ", ".join(f"struct({i} as part, {cut(i)} as start, {cut(i + 1)} - {cut(i)} as size)" for i in range(most + 1)) + ")"


def near_terms(asked: DataFrame, known: DataFrame, most: int = MOST_CHANGES) -> DataFrame:
    """Pairs of an asked ``term`` and a ``known`` one (string columns of the same name on either side) at most ``most``
    changes apart, with their ``distance``."""
    index = known.select(F.col("term").alias("suggestion"), F.length("term").alias("length")).select(
        "suggestion", "length", F.expr(f"inline({_parts('length', most)})")
    )
    index = index.select("suggestion", "length", "part", F.expr("substring(suggestion, start + 1, size)").alias("text"))
    lengths = F.explode(F.sequence(F.greatest(F.length("term") - most, F.lit(1)), F.length("term") + most)).alias("length")
    wanted = asked.select("term", lengths).select("term", "length", F.expr(f"inline({_parts('length', most)})"))
    places = F.explode(F.sequence(F.greatest(F.col("start") - most, F.lit(0)), F.col("start") + most)).alias("place")
    wanted = wanted.select("term", "length", "part", "size", places).select("term", "length", "part", F.expr("substring(term, place + 1, size)").alias("text"))
    pairs = wanted.distinct().join(index, ["length", "part", "text"]).select("term", "suggestion").distinct()
    return pairs.withColumn("distance", F.levenshtein("term", "suggestion", most)).where("distance >= 0")


def search_corrections(searches: DataFrame, most: int = MOST_CHANGES) -> DataFrame:
    """Per normalised term that never found anything: how often, and the nearest term that did, if one is at most ``most``
    changes away. Of equally near terms, the one with the most successful searches is taken, then the first in order."""
    terms = searches.select(normalize_term("search_term").alias("term"), "results_count").where("term is not null")
    terms = terms.groupBy("term").agg(F.count_if(F.col("results_count") > 0).alias("found"), F.count_if(F.col("results_count") == 0).alias("zero_result_searches"))
    failed, working = terms.where("found = 0 and zero_result_searches > 0"), terms.where("found > 0")
    near = near_terms(failed, working, most).join(working.select(F.col("term").alias("suggestion"), "found"), "suggestion")
    best = near.groupBy("term").agg(F.min(F.struct("distance", -F.col("found"), "suggestion")).alias("best"))
    return failed.join(best, "term", "left").select("term", "zero_result_searches", "best.suggestion", "best.distance")
