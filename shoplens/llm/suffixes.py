"""Removal of long byte strings that the corpus repeats, by comparing sorted suffixes.

Every position starts a suffix, and a string of 200 bytes is repeated if two suffixes begin with it.
Suffixes are named by the 64-bit hash of their leading bytes. Splitters sampled from the corpus cut
these names into ranges; each range is sorted in a task of its own, where equal ones are neighbours. A
splitter is the first name of its range, so equal suffixes never lie on both sides of a boundary.

Most text is not repeated, and its suffixes need not be sorted. Within any 200 bytes, the 50-byte piece
with the smallest hash marks an anchor; equal strings have equal anchors at equal places. So the
anchors are compared first, each as the piece alone and with all bytes of the strings it may stand for.
An anchor whose piece occurs nowhere else rules all its strings out; one whose surroundings occur
elsewhere proves them all repeated. Only where neither holds are the suffixes themselves compared, with
one example of each proven surrounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.blocks import blocks_of, texts_of
from shoplens.llm.tables import REQUEST, by_block, joined, kept, partitions, requests, totals
from shoplens.llm.words import mix, prefix_hashes, span_hashes

LENGTH, PIECE = 200, 50
#: Blocks that the splitters are sampled from.
SAMPLE_BLOCKS = 8


@dataclass
class Anchors:
    """Anchors of some texts in order: names of piece and surroundings, and the strings each stands for,
    which begin at ``start[i] .. start[i] + count[i] - 1``."""

    piece: np.ndarray
    around: np.ndarray
    start: np.ndarray
    count: np.ndarray
    sums: np.ndarray

    def strings(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and name of every string that the anchors ``of`` stand for."""
        count = self.count[of]
        at = np.repeat(self.start[of] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return at, span_hashes(self.sums, at, at + self.length)

    length: int = LENGTH


def _low_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors_of(data: np.ndarray, lengths: np.ndarray, length: int = LENGTH, piece: int = PIECE) -> Anchors:
    """The anchors of texts that lie one after another in ``data``."""
    sums = prefix_hashes(data)
    none = np.zeros(0, np.int64)
    strings = np.maximum(0, lengths - length + 1)
    if not strings.any():
        return Anchors(none.view(np.uint64), none.view(np.uint64), none, none, sums, length)
    places = np.arange(len(data) - piece + 1)
    # The upper half orders pieces by their bytes alone; the lower one lets the first of equals win.
    order = (span_hashes(sums, places, places + piece) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    low = (_low_in_windows(order, length - piece + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.cumsum(lengths) - lengths
    at = np.repeat(begin - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    anchor, text = low[at], np.repeat(np.arange(len(lengths)), strings)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    anchor, text = anchor[first], text[first]
    left = np.maximum(begin[text], anchor - length + piece)
    right = np.minimum(begin[text] + lengths[text], anchor + length)
    name = span_hashes(sums, anchor, anchor + piece)
    around = mix(span_hashes(sums, left, right) + (anchor - left).astype(np.uint64) + np.uint64(1))
    return Anchors(name, around, at[first], np.diff(np.append(first, len(at))), sums, length)


def _groups(row, length: int, piece: int) -> Iterator[tuple[int, list[bytes], np.ndarray, Anchors]]:
    """The block's texts in groups that bound the memory taken, with their anchors."""
    texts, first, size = texts_of(row), 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > 1 << 20 or i == len(texts) - 1:
            group = texts[first : i + 1]
            data = np.frombuffer(b"".join(group), np.uint8)
            lengths = np.array([len(t) for t in group], np.int64)
            yield first, group, data, anchors_of(data, lengths, length, piece)
            first, size = i + 1, 0


def _count(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *names]), return_counts=True)


def _look_up(keys: np.ndarray, values: np.ndarray, of: np.ndarray) -> np.ndarray:
    return values[np.searchsorted(keys, of)] if len(keys) else values[:0]


def _anchor_names(row, length: int, piece: int) -> tuple[np.ndarray, np.ndarray]:
    return _count([names for *_, found in _groups(row, length, piece) for names in (found.piece, found.around)])


def _states(found: Anchors, keys: np.ndarray, answers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By anchor: whether its strings are proven repeated, open, and to be compared as suffixes."""
    n_piece = _look_up(keys, answers[0], found.piece)
    n_around, example = _look_up(keys, answers[0], found.around), _look_up(keys, answers[1], found.around)
    proven = n_around > 1
    unsettled = (n_piece > 1) & ~proven
    return proven, unsettled, unsettled | (proven & example & (n_piece > n_around))


def _suffix_names(row, length: int, piece: int) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = _anchor_names(row, length, piece)
    answers = joined(row.anchors)
    names = []
    for *_, found in _groups(row, length, piece):
        names.append(found.strings(np.flatnonzero(_states(found, keys, answers)[2]))[1])
    return _count(names)


def _ask(blocks: DataFrame, names: Callable, splitters: np.ndarray) -> DataFrame:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(requests(row.block, *names(row), splitters), columns=["block", "part", "keys", "counts"])

    return totals(blocks.mapInPandas(ask, REQUEST))


def sampled_splitters(blocks: DataFrame, names: Callable, parts: int) -> np.ndarray:
    """Bounds of ``parts`` ranges that hold about equally many names, from those of a few blocks."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = names(row)[0]
                yield pd.DataFrame({"name": found[:: max(1, len(found) // 1000)].view(np.int64)})

    found = np.sort(blocks.limit(SAMPLE_BLOCKS).mapInPandas(sample, "name long").toPandas()["name"].to_numpy(np.int64).view(np.uint64))
    return np.unique(found[np.linspace(0, len(found) - 1, parts + 1).astype(int)[1:-1]]) if len(found) else found


def repeated_strings(docs: DataFrame, others: tuple[str, ...] = (), length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the bytes that lie in a repeated string: ``text``, what
    remains (without characters cut in half), with ``n_bytes`` before, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` (of the bytes that remain) and the
    columns ``others`` as one JSON string.

    A string of ``length`` UTF-8 bytes is repeated if it also begins anywhere else, be it in the same text
    and overlapping. Matches never cross texts. NULL texts are empty, shorter ones than ``length`` stay.
    """
    blocks = blocks_of(docs, others)
    anchor_names = lambda row: _anchor_names(row, length, piece)
    splitters = sampled_splitters(blocks, anchor_names, partitions(docs.sparkSession))
    anchors = kept(by_block(_ask(blocks, anchor_names, splitters), "anchors"))
    known = blocks.join(anchors, "block", "left")
    suffixes = by_block(_ask(known, lambda row: _suffix_names(row, length, piece), splitters), "suffixes")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, _ = _anchor_names(row, length, piece)
                names, _ = _suffix_names(row, length, piece)
                answers, counts = joined(row.anchors), joined(row.suffixes)[0]
                for first, group, data, found in _groups(row, length, piece):
                    yield _cut_texts(row, first, group, data, found, _states(found, keys, answers), names, counts)

    schema = "doc_id long, others string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return known.join(suffixes, "block", "left").mapInPandas(cut, schema)


def _cut_texts(row, first: int, group: list[bytes], data: np.ndarray, found: Anchors, states: tuple, names: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    proven, unsettled, _ = states
    edges = np.zeros(len(data) + 1, np.int64)
    begin, number = found.start[proven], found.count[proven]
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + number - 1 + found.length, -1)
    at, name = found.strings(np.flatnonzero(unsettled))
    at = at[_look_up(names, counts, name) > 1]
    np.add.at(edges, at, 1)
    np.add.at(edges, at + found.length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    out, low = [], 0
    for i, text in enumerate(group, first):
        own = gone[low : low + len(text)]
        left = data[low : low + len(text)][~own].tobytes() if own.any() else text
        spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum())
        out.append((row.ids[i], row.others[i], len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
        low += len(text)
    frame = pd.DataFrame(out, columns=["doc_id", "others", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
    frame["doc_id"] = frame["doc_id"].astype("Int64")
    return frame


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, repeated strings cut out of ``text`` and ``n_chars`` counted anew. A document
    of which nothing remains goes."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_strings(docs, others).where("n_removed < n_bytes or n_bytes = 0")
    if others:
        cut = cut.withColumn("_o", F.from_json("others", docs.select(*others).schema))
    value = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(value.get(c, F.col("_o").getField(c) if others else None).alias(c) for c in docs.columns))
