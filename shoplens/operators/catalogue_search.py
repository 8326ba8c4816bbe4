"""Searching the catalogue by words, to find out what a failed search should have found.

The catalogue is turned into an inverted index: one row per word and product. A search looks up only its rarest
word and checks the others on the products found there. Searches with the same words are answered once.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import category, normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import normalize_term


def words_in(text: str | None) -> list[str]:
    """Different words of a text, sorted: runs of letters and decimal digits, in lower case and without accents."""
    plain = (c for c in normalize("NFD", (text or "").lower()) if category(c)[0] != "M")
    return sorted(set("".join(c if category(c)[0] == "L" or category(c) == "Nd" else " " for c in plain).split()))


def search_words(text: Column) -> Column:
    """``words_in`` as a column. Spark has no function that takes letters and accents apart."""

    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(words_in)

    return F.pandas_udf(split, "array<string>")(text)


def matching_products(searches: DataFrame, products: DataFrame) -> DataFrame:
    """For the different ``words`` arrays of ``searches``: how many products have all of the words in their name,
    category, subcategory and brand, and how many of these are in stock. Searches without any such product have no row."""
    catalogue = products.select(
        (F.coalesce("stock", F.lit(0)) > 0).alias("in_stock"), search_words(F.concat_ws(" ", "product_name", "category", "subcategory", "brand")).alias("has")
    )
    index = catalogue.select(F.explode("has").alias("word"), "has", "in_stock")
    sizes = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    asked = searches.select("words").distinct()
    rarest = asked.select("words", F.explode("words").alias("word")).join(sizes, "word").groupBy("words").agg(F.min(F.struct("n", "word")).alias("rarest"))
    found = rarest.select("words", F.col("rarest.word").alias("word")).join(index, "word").where(F.size(F.array_except("words", "has")) == 0)
    return found.groupBy("words").agg(F.count(F.lit(1)).alias("matching_products"), F.count_if("in_stock").alias("in_stock_products"))


def missed_search_results(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Per normalised term with searches that found nothing: the number of those, and of the products that have all of
    the term's words. Accents and the order of words make no difference; a term without words matches none."""
    failed = searches.where("results_count = 0").select(normalize_term("search_term").alias("term")).where("term is not null")
    terms = failed.groupBy("term").agg(F.count(F.lit(1)).alias("zero_result_searches")).withColumn("words", search_words(F.col("term")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return terms.join(matching_products(terms, products), "words", "left").select(
        "term", "zero_result_searches", zero("matching_products"), zero("in_stock_products")
    )
