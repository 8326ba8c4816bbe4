"""Benchmark passages in training texts, found with a distributed positional inverted index.

Every benchmark window (ten consecutive words of an item) is looked up by its rarest words. The index
stores, for each such word, the documents and positions where it stands. A posting minus the word's
place in the item is the position at which the item would begin; where the lists of several of a
window's words agree on it, the window may occur there. Where they stand close together at all, its
words may occur in another order or with others between them. The document's words then decide: equal
words in a row make an exact phrase match, the same words nearby a proximity match.

Words are compared by 64-bit hashes. Postings and matches are shuffled by word and by document; only
bit maps of fixed size, which keep most needless rows out of the shuffles, go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import bit_map, cell_counts, in_map, kept
from shoplens.llm.words import NON_LETTERS, mix, text_groups, words_of

#: Bytes outside words: all of ASCII but digits and letters.
NOT_IN_WORDS = NON_LETTERS & ~np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
WINDOW = 10
#: Words of each window that must agree on a position before a document is looked at.
ANCHORS = 2
#: Further words that may stand between those of a proximity match.
SLACK = 5
_CELL_BITS = 20


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def item_anchors(items: DataFrame, common: np.ndarray, window: int = WINDOW, anchors: int = ANCHORS) -> DataFrame:
    """item_id, place, key (hash) of the rarest words of each window of ``items`` (item_id, text), and how many
    of its anchors one window has at least. The item's words stand in its first row only, so long items take
    no more room than their text. ``common`` has word counts by cell; ties go to the earlier place."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for first, texts in text_groups(batch["text"].tolist()):
                words = words_of(texts, NOT_IN_WORDS)
                for i in np.flatnonzero(words.count):
                    own = words.hashes[words.first[i] : words.first[i] + words.count[i]]
                    length = min(window, len(own))
                    views = np.lib.stride_tricks.sliding_window_view(common[_cell(own)], length)
                    rarest = np.argsort(views, axis=1, kind="stable")[:, :anchors] + np.arange(len(views))[:, None]
                    places = np.unique(rarest)
                    out.append(pd.DataFrame({
                        "item_id": batch["item_id"].iloc[first + i], "place": places, "key": own[places].view(np.int64),
                        "item": [own.tobytes()] + [None] * (len(places) - 1), "needed": min(anchors, length),
                    }))
            if out:
                yield pd.concat(out)

    rows = items.select(F.col("item_id").cast("string"), "text").where(F.col("item_id").isNotNull())
    return rows.mapInPandas(choose, "item_id string, place long, key long, item binary, needed int")


def postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The positional index of ``docs`` (doc, text) for the words that ``wanted`` (a bit map) may hold:
    key, doc, and the word's positions in the document."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_groups(batch["text"].tolist()):
                words = words_of(texts, NOT_IN_WORDS)
                at = np.flatnonzero(in_map(wanted, words.hashes.view(np.int64)))
                at = at[np.lexsort((at, words.hashes[at], words.text[at]))]
                key, text, place = words.hashes[at], words.text[at], at - words.first[words.text[at]]
                starts = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
                if len(starts):
                    yield pd.DataFrame({
                        "key": key[starts].view(np.int64), "doc": batch["doc"].to_numpy()[first + text[starts]],
                        "places": np.split(place, starts[1:]),
                    })

    return docs.mapInPandas(index, "key long, doc long, places array<long>")


def _intersect(batches: Iterator[pd.DataFrame], window: int, slack: int) -> Iterator[pd.DataFrame]:
    """Where to look for an item in a document: positions at which ``needed`` of its lists agree that it begins,
    and (``near``) those of words with another one of the same window close by, in whatever order."""
    for batch in batches:
        out = []
        for doc, item, lists, needed in zip(batch["doc"], batch["item_id"], batch["lists"], batch["needed"]):
            at = np.concatenate([one["places"] for one in lists])
            place = np.repeat([one["place"] for one in lists], [len(one["places"]) for one in lists])
            begin = np.sort(at - place)
            runs = begin[needed - 1 :] == begin[: len(begin) - needed + 1]
            out += [(doc, item, i, False) for i in np.unique(begin[needed - 1 :][runs])]
            out += [(doc, item, i, True) for i in _close(at, place, window, slack)]
        yield pd.DataFrame(out, columns=["doc", "item_id", "at", "near"])


def _close(at: np.ndarray, place: np.ndarray, window: int, slack: int) -> np.ndarray:
    """Which positions ``at`` are followed, within a window and ``slack`` words, by another word of the same window."""
    order = np.argsort(at, kind="stable")
    at, place = at[order], place[order]
    found = np.zeros(len(at), bool)
    for lag in range(1, len(at)):
        step, apart = at[lag:] - at[:-lag], np.abs(place[lag:] - place[:-lag])
        if step.min() >= window + slack:
            break
        found[:-lag] |= (step > 0) & (step < window + slack) & (apart > 0) & (apart < window)
    return np.unique(at[found])


def _exact(words: np.ndarray, item: np.ndarray, begin: int, window: int) -> np.ndarray:
    """Places of document words inside exact windows of ``item`` laid at ``begin``."""
    length = min(window, len(item))
    low, high = max(0, begin), min(len(words), begin + len(item))
    equal = np.concatenate([[0], np.cumsum(words[low:high] == item[low - begin : high - begin])])
    whole = np.flatnonzero(equal[length:] - equal[:-length] == length) if high - low >= length else np.zeros(0, np.int64)
    return np.unique(low + whole[:, None] + np.arange(length))


def _near(words: np.ndarray, item: np.ndarray, at: int, window: int, slack: int) -> bool:
    """Whether all words of some window of ``item`` stand close together around ``at``, each as often as in the window."""
    length = min(window, len(item))
    span = length + slack
    around = words[max(0, at - span + 1) : at + span]
    runs = np.flatnonzero(np.convolve(np.isin(item, around), np.ones(length, int), "valid") == length)
    for start in runs:
        own, n = np.unique(item[start : start + length], return_counts=True)
        sums = np.pad(np.cumsum(around == own[:, None], axis=1), ((0, 0), (1, 0)))
        width = min(span, len(around))
        if (sums[:, width:] - sums[:, :-width] >= n[:, None]).all(axis=0).any():
            return True
    return False


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Matches of ``items`` (item_id, text) in ``docs`` (doc, a 64-bit key of the text, and text), one
    row per document text that has any: doc, ``hits`` (places of the words inside exact phrases),
    ``items`` (ids with exact phrases) and ``near_items`` (ids with proximity matches only).

    Items with equal texts are searched once; their ids are added to what was found."""
    named = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("id"), text_key().cast("string").alias("item_id"), "text")
    names = named.groupBy("item_id").agg(F.collect_set("id").alias("ids"))
    items = named.select("item_id", "text").dropDuplicates(["item_id"])
    common = cell_counts(docs.select("text"), lambda texts: _cell(words_of(texts, NOT_IN_WORDS).hashes), 1 << _CELL_BITS)
    anchors = kept(item_anchors(items, common, window))
    lists = postings(docs, bit_map(anchors.select("key"))).join(
        anchors.select("key", "item_id", "place", "needed"), "key"
    ).groupBy("doc", "item_id").agg(
        F.collect_set(F.struct("place", "places")).alias("lists"), F.first("needed").alias("needed")
    )
    agree = lambda batches: _intersect(batches, window, slack)
    found = kept(lists.where(F.size("lists") >= F.col("needed")).mapInPandas(agree, "doc long, item_id string, at long, near boolean"))
    hit_docs = bit_map(found.select(F.col("doc").alias("key")))
    texts = _only(docs, lambda doc: in_map(hit_docs, doc)).dropDuplicates(["doc"])
    whole = anchors.where("item is not null").groupBy("item_id").agg(F.first("item").alias("item"))
    places = [F.collect_list(F.when(F.col("near") == near, F.col("at"))).alias(name) for name, near in (("exact", False), ("near", True))]
    tried = found.groupBy("doc", "item_id").agg(*places).join(whole, "item_id")
    tried = tried.groupBy("doc").agg(F.collect_list(F.struct("item_id", "item", "exact", "near")).alias("tries"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, tries in zip(batch["doc"], batch["text"], batch["tries"]):
                words = words_of([text.encode("utf-8", "surrogatepass")], NOT_IN_WORDS).hashes
                for one in tries:
                    item = np.frombuffer(one["item"], np.uint64)
                    laid = [_exact(words, item, at, window) for at in one["exact"]]
                    if any(map(len, laid)):
                        out.append((doc, one["item_id"], np.unique(np.concatenate(laid))))
                    elif any(_near(words, item, at, window, slack) for at in one["near"]):
                        out.append((doc, one["item_id"], None))
            yield pd.DataFrame(out, columns=["doc", "item_id", "hits"])

    matches = texts.join(tried, "doc").mapInPandas(verify, "doc long, item_id string, hits array<long>").join(names, "item_id")
    every = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))
    by_doc = matches.groupBy("doc").agg(
        every(F.col("hits")).alias("hits"), every(F.when(F.col("hits").isNotNull(), F.col("ids"))).alias("items"),
        every(F.when(F.col("hits").isNull(), F.col("ids"))).alias("near"),
    )
    return by_doc.select("doc", "hits", "items", F.array_except("near", "items").alias("near_items"))


def _only(docs: DataFrame, keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keep(batch["doc"].to_numpy())]

    return docs.mapInPandas(pick, docs.schema)


def text_key(text: str | Column = "text") -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def word_count(text: Column) -> Column:
    """Number of words of a text, as this module takes them; 0 for NULL."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            counts = [words_of(texts, NOT_IN_WORDS).count for _, texts in text_groups(batch.tolist())]
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *counts]))

    return F.pandas_udf(count, "long")(text)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its words, those inside benchmark phrases, and the items
    that these come from. Equal texts are searched once. NULL and empty texts have no words and no hits;
    items without words match nothing; an item shorter than a window counts as one window."""
    texts = docs.where(F.length("text") > 0).select(text_key().alias("doc"), "text")
    found = find_passages(texts, items, window)
    rows = docs.select("doc_id", text_key().alias("doc"), word_count(F.col("text")).alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(found, "doc", "left").select(
        "doc_id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a whole benchmark window; near matches stay."""
    texts = docs.where(F.length("text") > 0).select(text_key().alias("doc"), "text")
    leaked = find_passages(texts, items, window).where(F.size("hits") > 0).select(F.col("doc").alias("_leaked"))
    return docs.join(leaked, text_key(docs["text"]) == leaked["_leaked"], "left_anti")
