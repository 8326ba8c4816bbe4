"""Collocations: short phrases whose words stand together more often than their parts suggest.

Counting works on suffixes: every word of a text starts one, cut after the longest phrase length. Each
block of texts sends its different suffixes once, with their counts, to the task that owns their two
leading words, so a passage that fills a third of the corpus travels once per block. That task sorts
pointers to its suffixes by multikey three-way quicksort: pointers are parted by one word into less,
equal and greater, and the equal ones again by the next word. The size of an equal part is the count of
its phrase. A part that is too small for any frequent phrase is given up, with all longer phrases in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import int_div
from shoplens.llm.tables import kept, partitions, planes, unpacked
from shoplens.llm.words import mix, text_groups, words_of
from shoplens.operators.joins import lookup_join
from shoplens.operators.ranking import top_k_per_group

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS = BREAKS | np.isin(np.arange(256), list(b" \t"))
#: Bytes of text whose suffixes one block sends together, and whose suffixes one task sorts at a time.
BLOCK_BYTES, PART_BYTES = 1 << 20, 4 << 20
#: Parts up to this size are sorted at once, as parting them further would take longer.
SMALL = 4096
_SUFFIXES = "lang string, part int, single boolean, texts binary, counts binary"
_COUNTS = "lang string, phrase string, size int, count long"


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> bytes:
    """The byte ranges of ``data``, each with its last byte replaced by a line feed."""
    ends = np.cumsum(size)
    out = data[np.repeat(start - ends + size, size) + np.arange(ends[-1])]
    out[ends - 1] = ord("\n")
    return out.tobytes()


def _suffixes(texts: list[bytes], longest: int, parts: int) -> Iterator[dict]:
    """Different suffixes of the texts with their counts, packed by the part that owns their leading words:
    those of two words or more, and apart from them (``single``) each word alone."""
    words = words_of(texts, _ENDS)
    n = len(words.hashes)
    if not n:
        return
    # The words again, each followed by one blank; a suffix is then one range of bytes.
    inside = ~_ENDS[words.data]
    data = np.where(inside, words.data, np.uint8(ord(" ")))[inside | np.append(False, inside[:-1])]
    ends = np.cumsum(words.end - words.start + 1)
    starts = np.append(0, ends[:-1])
    piece = np.cumsum(BREAKS[words.data])[words.start]
    left = np.searchsorted(piece, piece, side="right") - np.arange(n)
    for single in (True, False):
        at = np.arange(n) if single else np.flatnonzero(left > 1)
        length = np.minimum(left[at], 1 if single else longest)
        key = owner = words.hashes[at]
        for i in range(1, 1 if single else longest):
            following = np.where(length > i, words.hashes[np.minimum(at + i, n - 1)], np.uint64(0))
            key = mix(key * np.uint64(31) + following)
            owner = key if i == 1 else owner
        _, one, count = np.unique(key, return_index=True, return_counts=True)
        part = (owner[one] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, one, count = part[order], one[order], count[order].astype(np.uint32)
        start, size = starts[at[one]], ends[at[one] + length[one] - 1] - starts[at[one]]
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        for low, high in zip(bounds, bounds[1:]):
            yield {"part": int(part[low]), "single": single, "texts": _slices(data, start[low:high], size[low:high]), "counts": planes(count[low:high])}


def _word_keys(texts: list[bytes], longest: int) -> np.ndarray:
    """One row per line of the texts: the hashes of its words, then zeros."""
    out = [np.zeros((0, longest), np.uint64)]
    for _, group in text_groups(texts):
        words = words_of(group, _ENDS, lower=False)
        first = np.flatnonzero(np.append(True, words.data[words.end[:-1]] == ord("\n")))
        size = np.diff(first, append=len(words.hashes))
        rows = np.zeros((len(first), longest), np.uint64)
        for d in range(longest):
            rows[size > d, d] = words.hashes[first[size > d] + d]
        out.append(rows)
    return np.concatenate(out)


def _equal_runs(keys: np.ndarray, counts: np.ndarray, rows: np.ndarray, depth: int, least: int) -> Iterator[tuple[int, int, int]]:
    """What ``frequent_parts`` finds in a small part, whose rows agree in the words before ``depth``."""
    rows = rows[np.lexsort(keys[rows, depth:].T[::-1])]
    sums = np.append(0, np.cumsum(counts[rows]))
    starts_run = np.arange(len(rows)) == 0
    for d in range(depth, keys.shape[1]):
        starts_run[1:] |= keys[rows[1:], d] != keys[rows[:-1], d]
        start = np.flatnonzero(starts_run)
        total = np.diff(sums[np.append(start, len(rows))])
        good = (total >= least) & (keys[rows[start], d] != 0)
        yield from zip(rows[start[good]].tolist(), [d + 1] * int(good.sum()), total[good].tolist())


def frequent_parts(keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of pointers to the rows of ``keys`` (one column per word, 0 after the
    last). Gives, for every leading run of words that occurs ``least`` times or more by the rows' ``counts``:
    a row that starts with it, its number of words, and its count."""
    open_parts = [(np.arange(len(keys)), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if counts[rows].sum() < least:
            continue
        if len(rows) <= SMALL:
            yield from _equal_runs(keys, counts, rows, depth, least)
            continue
        word = keys[rows, depth]
        pivot = np.sort(word[:: len(word) // 9])[4]
        open_parts += [(rows[word < pivot], depth), (rows[word > pivot], depth)]
        equal = rows[word == pivot]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < keys.shape[1]:
                open_parts.append((equal, depth + 1))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Per ``lang``: every phrase of up to ``longest`` words that occurs ``least`` times or more in ``text``,
    with its number of words (``size``) and occurrences. Rows of size 0 sum to all words of the language."""
    spark = docs.sparkSession
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(partitions(spark), held // PART_BYTES + 1)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, group in text_groups(texts.tolist(), BLOCK_BYTES):
                    if rows := list(_suffixes(group, longest, parts)):
                        yield pd.DataFrame(rows).assign(lang=lang)[["lang", "part", "single", "texts", "counts"]]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (lang, single), group in rows.groupby(["lang", "single"]):
            texts, counts = group["texts"].tolist(), unpacked(group["counts"], np.uint32).astype(np.int64)
            if single:
                out.append((lang, "", 0, int(counts.sum())))
            lines = b"".join(texts)
            ends = np.append(-1, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")))
            for row, size, total in frequent_parts(_word_keys(texts, 1 if single else longest), counts, least):
                if single or size > 1:
                    phrase = b" ".join(lines[ends[row] + 1 : ends[row + 1]].split(b" ", size)[:size])
                    out.append((lang, phrase.decode("utf-8", "replace"), size, total))
        return pd.DataFrame(out, columns=["lang", "phrase", "size", "count"])

    return docs.select("lang", "text").mapInPandas(suffixes, _SUFFIXES).groupBy("part").applyInPandas(count, _COUNTS)


def _key(phrase: str) -> Column:
    """Language and phrase as one key; phrases hold no line feed."""
    return F.concat_ws("\n", "lang", phrase).alias("key")


def _span(start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, covering: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are lower-cased (A-Z) and end at blanks and tabs; phrases end at ``.,;:!?`` and line ends. A phrase of
    2 to ``longest`` words that occurs a >= ``least`` times is cut in two at each place. A cut into parts
    that occur l and r times scores floor(1,000,000 a a / (l r)), and the lowest cut counts, the first one
    among equals. A phrase inside a longer one that has ``covering`` percent of its occurrences is left out.
    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Equal scores rank by a,
    then by the phrase's bytes. A NULL lang counts as ``und``, a NULL text as empty; repeated rows count
    each time. Languages without such a phrase have no rows, nor has an empty table."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = kept(phrase_counts(texts, longest, least))
    known = counts.where("size > 0").select(_key("phrase"), "count")
    phrases = counts.where("size > 1").withColumnRenamed("count", "a")
    size, cut = F.col("size"), F.col("cut")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    sides = {"l": _span(F.lit(1), cut), "r": _span(cut + 1, size - cut)}
    for name, side in sides.items():
        cuts = cuts.withColumn("part", side).withColumn("key", _key("part"))
        cuts = lookup_join(cuts, known.withColumnRenamed("count", name), "key", "inner", broadcast_limit=0).drop("key", "part")
    a, l, r = (F.col(c).cast("decimal(38,0)") for c in "alr")
    scored = cuts.withColumn("score", int_div(F.lit(1_000_000).cast("decimal(38,0)") * a * a, l * r).cast("long"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = phrases.where("size > 2").withColumn("words", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("words") + 1)))
    covers = inner.withColumn("part", _span(F.col("start"), F.col("words"))).groupBy(_key("part")).agg(F.max("a").alias("longer"))
    open_ = lookup_join(best.withColumn("key", _key("phrase")), covers, "key", broadcast_limit=0)
    open_ = open_.where(F.coalesce(100 * F.col("longer") < covering * F.col("a"), F.lit(True))).select("lang", "phrase", "a", "best.*")

    ranked = top_k_per_group(open_, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
