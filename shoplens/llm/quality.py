"""Quality of documents: fixed rules, and likeness to a trusted part of the corpus.

Likeness compares two multinomials over hashed word n-grams (single words and pairs): one counted on
documents marked as good, one on the whole corpus. A document's score is the mean log ratio of the
two over its n-grams, so long and short texts compare; one below the threshold is not kept. Every
document is judged, and always the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import cell_counts, sieved
from shoplens.llm.words import Words, mix, prefix_hashes, shingles, span_hashes, text_groups, words_of

#: Cells of the hashed n-gram counts.
CELLS = 1 << 20
#: Mean log ratio (natural, per n-gram) below which a document is rejected.
THRESHOLD = -0.25
#: Occurrences added to either side of each cell.
PSEUDO_COUNT = 5.0
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER_STARTS = (np.arange(256) & 0xC0) != 0x80

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _cells(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cell and text of every word and word pair."""
    pairs, text = shingles(words, 2)
    cell = np.concatenate([mix(words.hashes), pairs]) >> np.uint64(64 - CELLS.bit_length() + 1)
    return cell.astype(np.int64), np.concatenate([words.text, text])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all texts' n-grams by cell; ``CELLS`` numbers whatever the corpus holds."""
    return cell_counts(docs.select("text"), lambda texts: _cells(words_of(texts, lower=False))[0], CELLS).astype(float)


def log_ratios(target: np.ndarray, raw: np.ndarray, pseudo: float = PSEUDO_COUNT) -> np.ndarray:
    """Log of trusted over raw probability by cell. Both sides get ``pseudo`` counts more, so a cell
    that few n-grams tell about stays near 0."""
    share = target.sum() / max(1, raw.sum())
    return np.log(target + pseudo) - np.log(share * raw + pseudo)


def _sums(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, weights=values, minlength=n)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measures(texts: list[bytes]) -> tuple[dict[str, np.ndarray], Words]:
    """The fixed measures of each text: words, characters in words, symbols, lines equal to an earlier
    one, and words inside five-word runs that the text repeats."""
    words, n = words_of(texts, lower=False), len(texts)
    points = np.concatenate([[0], np.cumsum(_LETTER_STARTS[words.data])])
    by_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(words.offsets, starts, side="right") - 1
    line = mix(span_hashes(prefix_hashes(words.data), starts, ends) + line_text.astype(np.uint64))
    order = np.argsort(line, kind="stable")
    again = np.zeros(len(line), bool)
    again[order[1:]] = line[order][1:] == line[order][:-1]
    runs, run_text = shingles(words, 5)
    inside = np.zeros(len(words.hashes) + 1, np.int64)
    if len(runs):
        twice = _repeated(mix(runs + run_text.astype(np.uint64)))
        k = len(words.hashes)
        first = np.flatnonzero(words.text[: k - 4] == words.text[4:])[twice]
        np.add.at(inside, first, 1)
        np.add.at(inside, first + 5, -1)
    return {
        "n_words": words.count, "word_chars": _sums(points[words.end] - points[words.start], words.text, n),
        "n_symbols": by_text(_SYMBOLS[words.data]), "n_dup_lines": _sums(again, line_text, n),
        "n_repeat_words": _sums(np.cumsum(inside[:-1]) > 0, words.text, n),
    }, words


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Each document's measures, score and verdict. A NULL or empty text has no words: its score is 0
    and it fails the fixed rules (at least 10 words, at most a fifth of them in repeated runs)."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_groups(batch["text"].tolist()):
                out, words = measures(texts)
                cell, text = _cells(words)
                n = np.maximum(1, np.bincount(text, minlength=len(texts)))
                frame = pd.DataFrame({k: v.astype(np.int64) for k, v in out.items()})
                frame.insert(0, "doc_id", batch["doc_id"].iloc[first : first + len(texts)].astype("Int64").values)
                frame["base_failed"] = (frame["n_words"] < 10) | (100 * frame["n_repeat_words"] > 20 * frame["n_words"])
                frame["likeness"] = _sums(ratios[cell], text, len(texts)) / n
                frame["kept"] = ~frame["base_failed"] & (frame["likeness"] >= threshold)
                yield frame

    schema = f"doc_id long, {MEASURES}, base_failed boolean, likeness double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rate, schema)


def quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``judge`` for all ``docs``, trusting those that ``labels`` marks with quality 1. Without any
    such document all scores are 0 and the fixed rules decide alone.

    To find the trusted texts, a bit map of their ids drops most others where they are read; the rest is
    shuffled to the ids. The plan is the same at every size."""
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("key"), "text")
    trusted = sieved(texts, good).join(good.hint("merge"), "key", "left_semi").drop("key")
    target, raw = ngram_counts(trusted), ngram_counts(docs)
    return judge(docs, log_ratios(target, raw) if target.any() else np.zeros(CELLS), threshold)
