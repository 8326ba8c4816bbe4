"""Documents in blocks of a few megabytes, for operators that ask about the whole corpus and then
return to each text.

A block is one row: document ids and texts, compressed together. Its number stays the same
wherever the stored row is read, so answers find their way back by it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import kept
from shoplens.llm.words import text_groups

BLOCK = "block long, ids array<long>, others array<string>, lengths binary, texts binary"
BLOCK_BYTES = 4 << 20


def blocks_of(docs: DataFrame, others: Sequence[str] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) as stored blocks. A NULL text counts as empty, a NULL id stays; a
    text longer than ``block_bytes`` has a block to itself. Further columns named in ``others`` are kept as
    one JSON string per document."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            rows = []
            for first, texts in text_groups(batch["text"].tolist(), block_bytes):
                own = ids.iloc[first : first + len(texts)]
                rows.append({
                    "block": next(number), "ids": [None if i is pd.NA else int(i) for i in own],
                    "others": batch["others"].iloc[first : first + len(texts)].tolist(),
                    "lengths": np.array([len(t) for t in texts], np.int64).tobytes(),
                    "texts": zstandard.compress(b"".join(texts), 1),
                })
            yield pd.DataFrame(rows, columns=["block", "ids", "others", "lengths", "texts"])

    json = F.to_json(F.struct(*others)) if others else F.lit(None).cast("string")
    return kept(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), json.alias("others")).mapInPandas(pack, BLOCK))


def texts_of(row) -> list[bytes]:
    """The texts of a block, as UTF-8."""
    ends = np.cumsum(np.frombuffer(row.lengths, np.int64)).tolist()
    data = zstandard.decompress(row.texts, max_output_size=max(1, ends[-1]))
    return [data[start:end] for start, end in zip([0, *ends], ends)]
