"""Intermediate tables of the corpus operators, and exact corpus-wide counts of 64-bit keys.

``kept`` writes a DataFrame once, as Parquet below the cluster's shared checkpoint folder, and reads
it back: the plan starts anew there, and a lost executor costs no recomputation of what came before.

``totals`` answers "how often does each of my keys occur in the whole corpus?" for blocks of
documents. A block sends each distinct key once, with its own count, so a key that fills a third of
the corpus travels once per block. Keys go out sorted, in packed columns, to the task that owns
their range of hash values; the sums come back in the order in which they were asked for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import text_groups
from shoplens.sources.storage import shared_work_dir

REQUEST = "block long, part int, keys binary, counts binary"
#: Bits of the hash that a bit map tells apart.
_MAP_BITS = 24
_ANSWER = "block long, part int, totals binary, firsts binary, distinct long, occurrences long"


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to and read from the shared folder; the files go when the session ends."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path.toString())
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(path.toString())


def partitions(spark: SparkSession) -> int:
    """Parts into which packed columns are dealt: as many as the session gives to a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def planes(values: np.ndarray) -> bytes:
    """Integers as one run per byte position, which Spark's shuffle compression shrinks well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def sorted_planes(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as the steps between them."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def from_sorted_planes(raw: bytes) -> np.ndarray:
    return np.cumsum(from_planes(raw, np.uint64), dtype=np.uint64)


def even_splitters(parts: int) -> np.ndarray:
    """Splitters that cut the range of all 64-bit hashes into equal parts."""
    return np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)


def packed(part: np.ndarray, **columns: np.ndarray) -> Iterator[dict]:
    """One dict per part: its number, and each column's values there as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    columns = {name: values[order] for name, values in columns.items()}
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield {"part": int(part[start])} | {name: planes(values[start:end]) for name, values in columns.items()}


def unpacked(column: pd.Series, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(from_planes(raw, dtype) for raw in column)])


def requests(block: int, keys: np.ndarray, counts: np.ndarray, splitters: np.ndarray) -> Iterator[dict]:
    """Rows of ``REQUEST`` for a block's sorted distinct keys; ``splitters`` are the first keys of all
    parts but the lowest, so equal keys always meet in one part."""
    bounds = np.concatenate([[0], np.searchsorted(keys, splitters), [len(keys)]])
    for part in np.flatnonzero(np.diff(bounds)):
        span = slice(bounds[part], bounds[part + 1])
        yield {"block": block, "part": int(part), "keys": sorted_planes(keys[span]), "counts": planes(counts[span].astype(np.uint32))}


def _sum_up(group: pd.DataFrame) -> pd.DataFrame:
    keys = [from_sorted_planes(raw) for raw in group["keys"]]
    found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, weights=unpacked(group["counts"], np.uint32), minlength=len(found)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    out = group[["block", "part"]].copy()
    leads = np.zeros(len(at), bool)
    leads[first] = True
    # Most counts are small. Compressed, the answers to many blocks fit into the memory of one task.
    out["totals"] = [zstandard.compress(planes(total[at[end - len(k) : end]]), 1) for k, end in zip(keys, ends)]
    out["firsts"] = [np.packbits(leads[end - len(k) : end]).tobytes() for k, end in zip(keys, ends)]
    out["distinct"], out["occurrences"] = 0, 0
    out.iloc[0, -2:] = [int((total > 0).sum()), int(total.sum())]
    return out


def totals(asked: DataFrame) -> DataFrame:
    """For rows of ``REQUEST``: block, part and the keys' corpus-wide counts, in the order asked.

    ``firsts`` has a bit for each key, set for one of the blocks that asked for it. ``distinct`` and ``occurrences`` sum, over all rows, to the number of keys that occur and to
    the number of their occurrences."""
    return asked.groupBy("part").applyInPandas(_sum_up, _ANSWER)


def by_block(answers: DataFrame, name: str) -> DataFrame:
    """One row per block, with its answers in the order of their parts in column ``name``."""
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals", "firsts"))).alias(name))


def joined(answers: list | None) -> tuple[np.ndarray, np.ndarray]:
    """A block's counts, aligned with the sorted keys it asked for, and which of them it is the first to ask for."""
    counts, firsts = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for one in answers if answers is not None else ():
        counts.append(from_planes(zstandard.decompress(one["totals"]), np.int64))
        firsts.append(np.unpackbits(np.frombuffer(one["firsts"], np.uint8), count=len(counts[-1])).astype(bool))
    return np.concatenate(counts), np.concatenate(firsts)


def cell_counts(texts: DataFrame, cells_of: Callable[[list[bytes]], np.ndarray], cells: int) -> np.ndarray:
    """How often ``cells_of`` names each of ``cells`` cells, over all rows of ``texts`` (one column).

    Each task adds up its own rows; then the sums of one slice of cells meet in one task, which holds
    no more than the slice however many rows there are. The result has ``cells`` numbers."""
    size = min(cells, 1 << 12)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.uint32)
        for batch in batches:
            for _, group in text_groups(batch.iloc[:, 0].tolist()):
                np.add.at(total, cells_of(group), np.uint32(1))
        for low in range(0, cells // size, 64):
            used = [i for i in range(low, min(low + 64, cells // size)) if total[i * size : (i + 1) * size].any()]
            yield pd.DataFrame({"part": np.array(used, np.int32), "counts": [planes(total[i * size : (i + 1) * size].astype(np.int64)) for i in used]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch["part"], batch["counts"]):
                sums[part] = sums.get(part, 0) + from_planes(raw, np.int64)
        yield pd.DataFrame({"part": np.array(list(sums), np.int32), "counts": [planes(x) for x in sums.values()]})

    out = np.zeros(cells, np.int64)
    for row in texts.mapInPandas(count, "part int, counts binary").repartition("part").mapInPandas(add, "part int, counts binary").collect():
        out[row.part * size : (row.part + 1) * size] = from_planes(row.counts, np.int64)
    return out


def _map_words(keys: DataFrame) -> DataFrame:
    """The bit map of the 64-bit ``key``'s low bits, as rows of 64 flags: 262,144 at most."""
    return keys.groupBy(_map_word().alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(key, 64) as int))")).alias("bits"))


def _map_word() -> Column:
    return F.shiftright(F.pmod("key", F.lit(1 << _MAP_BITS)), 6).cast("int")


def bit_map(keys: DataFrame) -> np.ndarray:
    """Flags by the low bits of the 64-bit ``key``: 2 MB, however many keys there are."""
    words = _map_words(keys).toPandas()
    out = np.zeros(1 << (_MAP_BITS - 6), np.int64)
    out[words["at"]] = words["bits"]
    return out


def sieved(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, and without any shuffle of them. Rows whose
    key only shares its low bits with one of ``keys`` stay, so an exact join has to follow."""
    flagged = rows.withColumn("at", _map_word()).join(F.broadcast(_map_words(keys)), "at")
    return flagged.where(F.expr("getbit(bits, cast(pmod(key, 64) as int)) = 1")).drop("at", "bits")


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.astype(np.int64)
    return bits[(keys & ((1 << _MAP_BITS) - 1)) >> 6] >> (keys & 63) & 1 == 1
