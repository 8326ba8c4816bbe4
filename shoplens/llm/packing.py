"""Batches of documents with little padding, from length buckets chosen to fit the corpus.

Documents of one batch are padded to a common length. The histogram of all token lengths decides
where buckets end: dynamic programming finds the boundaries with the least padding over the whole
corpus. Batches then fill up inside each bucket to a budget of padded tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import kept

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BUCKETS = 32
#: Padded tokens of a batch. A longer document is a batch of its own.
TOKEN_BUDGET = 32_768
#: Steps of the histogram within each doubling of length.
STEPS = 32
#: Rows of a bucket that are put into batches together.
TOGETHER = 10_000
#: Words whose token counts a task remembers.
REMEMBERED = 400_000


class TokenCounter(dict):
    """Number of tokens of a text. Tokens never span a single space and the word before it, so texts are
    counted word by word, and words seen before are looked up."""

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = len(self.encode(" " + word))
        return n

    def count(self, text: str) -> int:
        if "  " in text or text.endswith(" "):
            return len(self.encode(text))
        first, *rest = text.split(" ")
        return len(self.encode(first)) + sum(map(self.__getitem__, rest))


def token_lengths(docs: DataFrame, ranks: str | None = None, ends: int = 1) -> DataFrame:
    """doc_id and ``n_tokens`` of every whole text, with ``ends`` more for the marks that close it. NULL
    texts have only these. ``ranks`` names a tokenizer's rank file that every machine has; the default is
    ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
        for batch in batches:
            yield pd.Series([counter.count(text) + ends if text else ends for text in batch], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"), F.pandas_udf(count, "long")(F.col("text").cast("string")).alias("n_tokens"))


def best_boundaries(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets that need the least padding in all, given for each bin of
    the histogram, by length, its longest document, its number of documents and of tokens."""
    n = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    held = np.concatenate([[0], np.cumsum(tokens)]).astype(float)
    # padding[i, j]: of bins i..j-1 in one bucket
    padding = np.concatenate([[0], longest])[None, :] * (n[None, :] - n[:, None]) - (held[None, :] - held[:, None])
    padding[np.tril_indices(len(n))] = np.inf
    least, cuts = np.full(len(n), np.inf), []
    least[0] = 0
    for _ in range(min(buckets, len(longest))):
        through = least[:, None] + padding
        cuts.append(through.argmin(0))
        least = through.min(0)
    ends, at = [], len(longest)
    for cut in reversed(cuts):
        ends.append(int(longest[at - 1]))
        at = cut[at]
    return ends[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """``lengths`` (doc_id, n_tokens) with ``padded_to``, the length of the row's bucket, and ``batch``.

    A batch holds rows of one bucket and at most ``token_budget`` padded tokens, or one row that is
    longer. Buckets with many rows are filled in parts of about ``TOGETHER`` rows, each of which may end
    in a batch that isn't full. An empty table gives an empty result."""
    fine = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) * STEPS)
    bins = lengths.groupBy(fine.alias("bin")).agg(
        F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("rows"), F.sum("n_tokens").alias("tokens")
    ).toPandas().sort_values("bin")
    if bins.empty:
        return lengths.withColumns({"padded_to": F.col("n_tokens"), "batch": F.lit("")})
    ends = best_boundaries(*(bins[c].to_numpy() for c in ("longest", "rows", "tokens")), buckets)
    padded = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("n_tokens")), 1).cast("long")
    of = np.searchsorted(ends, bins["longest"])
    parts = [ceil(bins["rows"][of == i].sum() / TOGETHER) for i in range(len(ends))]
    n_parts = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(ends, parts) for x in pair]), F.col("padded_to").cast("int"))
    order = F.xxhash64("doc_id", "n_tokens")
    rows = lengths.withColumn("padded_to", padded).withColumn("_part", F.pmod(order, n_parts))
    place = F.row_number().over(Window.partitionBy("padded_to", "_part").orderBy(order)) - 1
    batch = F.floor(place / F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1)))))
    return rows.select("doc_id", "n_tokens", "padded_to", F.concat_ws("-", "padded_to", "_part", batch).alias("batch"))


def packed_documents(docs: DataFrame, ranks: str | None = None, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Batches for all ``docs`` (doc_id, text); see ``pack``."""
    return pack(kept(token_lengths(docs, ranks)), buckets, token_budget)
