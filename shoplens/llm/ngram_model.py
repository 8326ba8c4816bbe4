"""Log-probabilities of texts under a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair occurs per occurrence
of the first word, how often the second word occurs at all, and an equal share for every known word and
an unknown one. The mixture depends on how frequent the first word is. Its weights are learnt by
expectation-maximisation on words that are held out of their own counts: each is judged by what the
corpus holds besides this one occurrence.

Counts cover all words of all learning documents and are exact. Blocks of documents ask for the counts
of the words and pairs that they hold, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.blocks import blocks_of, texts_of
from shoplens.llm.tables import REQUEST, by_block, even_splitters, joined, kept, partitions, requests, totals
from shoplens.llm.words import mix, text_groups, words_of

#: Name of the mark that ends every text (and stands before its first word).
END = np.uint64(0x9D8F3A5C7B1E2D47)
#: Names of single words have the highest bit set, those of pairs have not.
_WORD = np.uint64(1 << 63)
BLOCK_BYTES = 6 << 20
#: Classes of first words, by the binary logarithm of their count.
CLASSES = 48
#: Steps of the histogram of held-out estimates in each doubling.
STEPS = 8


@dataclass
class Tokens:
    """Tokens of a block in order: names of the word and of the pair it ends, and its text."""

    word: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    first: np.ndarray  # whether the token is its text's first
    learn: np.ndarray  # by text


def tokens_of(row) -> Tokens:
    word, text = [], []
    for first, texts in text_groups(texts_of(row)):
        words = words_of(texts)
        ends = words.first + words.count
        word.append(np.insert(words.hashes, ends, END) | _WORD)
        text.append((np.insert(words.text, ends, np.arange(len(texts))) + first).astype(np.int32))
    word, text = np.concatenate(word), np.concatenate(text)
    first = np.diff(text, prepend=-1) != 0
    before = np.where(first, END | _WORD, np.roll(word, 1))
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word) & ~_WORD
    return Tokens(word, pair, text, first, np.array(["true" in other for other in row.others]))


def _names(found: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct names, their counts in learning texts, and the place of each token's word and pair."""
    learn = found.learn[found.text]
    pairs, pair = np.unique(found.pair, return_inverse=True)
    pair_counts, pair = np.bincount(pair[learn], minlength=len(pairs)), pair.astype(np.int32)
    words, word = np.unique(found.word, return_inverse=True)
    counts = np.concatenate([pair_counts, np.bincount(word[learn], minlength=len(words))])
    # Names of words are larger than those of pairs, so they follow them.
    return np.concatenate([pairs, words]), counts, (word + len(pairs)).astype(np.int32), pair


@dataclass
class Counts:
    """By token: how often its word, the word before it and the pair occur in learning texts."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def counts_of(row, found: Tokens, texts_seen: int) -> Counts:
    _, _, word, pair = _names(found)
    known = joined(row.counts)[0]
    word, pair = known[word], known[pair]
    return Counts(word, np.where(found.first, texts_seen, np.roll(word, 1)), pair)


def word_class(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(count + 1).astype(np.int64), CLASSES - 1)


def learn_mixture(held_out: pd.DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and equal share by class of first words, from a table of held-out tokens:
    class, the two estimates' probabilities, and number of tokens. Classes start from, and those
    without tokens stay at, the weights for all tokens together. After an unseen word (class 0) no pair
    is known, so the word and the equal share have all the weight."""

    def expect(rows: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
        p = np.column_stack([rows["p_pair"], rows["p_word"], np.full(len(rows), uniform)])
        n = rows["n"].to_numpy(float)[:, None]
        for _ in range(rounds):
            share = p * weights
            weights = (share / share.sum(1, keepdims=True) * n).sum(0) + 1e-3
            weights /= weights.sum()
        return weights

    every = expect(held_out, np.full(3, 1 / 3)) if len(held_out) else np.array([0.3, 0.6, 0.1])
    out = np.tile(every, (CLASSES, 1))
    for kind, rows in held_out.groupby("kind"):
        out[kind] = expect(rows, every)
    out[0, 0] = 0
    out[0] /= out[0].sum()
    return out


def interpolated(counts: Counts, tokens: int, uniform: float, mixture: np.ndarray) -> np.ndarray:
    """Probability of each token after the word before it; over all words and the unknown one, they sum to 1."""
    kind = word_class(counts.before)
    p = mixture[kind, 0] * counts.pair / np.maximum(1, counts.before)
    p += mixture[kind, 1] * counts.word / max(1, tokens)
    p += mixture[kind, 2] * uniform
    return p


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), with counts from the rows where ``learn`` holds:

    ``n_tokens`` (words and one end mark), ``n_known`` (those that learning texts hold), ``train_tokens`` (all
    tokens of learning texts), ``base_score`` (log10 probability under single-word counts, each raised by 0.1) and
    ``score`` (log10 probability under the mixture). NULL and empty texts have the end mark only; words are
    split at white space, A-Z in lower case. Without any learning text every token is unknown.
    """
    learning = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = blocks_of(learning, ["learn"], BLOCK_BYTES)
    half = even_splitters(2 * partitions(docs.sparkSession))
    first_word_part = int(np.searchsorted(half, _WORD)) + 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                names, counts, *_ = _names(tokens_of(row))
                yield pd.DataFrame(requests(row.block, names, counts, half), columns=["block", "part", "keys", "counts"])

    answers = kept(totals(blocks.mapInPandas(ask, REQUEST)))
    words = answers.where(F.col("part") >= first_word_part).agg(F.sum("distinct"), F.sum("occurrences")).first()
    vocabulary, tokens = int(words[0] or 0), int(words[1] or 0)
    n_texts = learning.where("learn").count()
    uniform = 1 / (vocabulary + 1)
    counted = by_block(answers, "counts")

    def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = tokens_of(row)
                counts, own = counts_of(row, found, n_texts), found.learn[found.text]
                fine = lambda p: np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-30)) * STEPS), 1).astype(np.int64)
                pair = fine((counts.pair[own] - 1) / np.maximum(1, counts.before[own] - 1))
                word = fine((counts.word[own] - 1) / max(1, tokens - 1))
                # The three numbers of a cell as one; estimates have exponents from -100 * STEPS to 1.
                span = 100 * STEPS + 2
                cells, n = np.unique((word_class(counts.before[own] - 1) * span + pair + span - 2) * span + word + span - 2, return_counts=True)
                yield pd.DataFrame({
                    "kind": cells // span**2, "pair": cells // span % span - span + 2, "word": cells % span - span + 2, "n": n,
                })

    table = blocks.join(counted, "block").mapInPandas(held_out, "kind long, pair long, word long, n long").groupBy(
        "kind", "pair", "word"
    ).agg(F.sum("n").alias("n")).toPandas()
    for name in ("pair", "word"):
        table[f"p_{name}"] = np.where(table[name] <= 0, 2.0 ** (table[name] / STEPS), 0.0)
    mixture = learn_mixture(table, uniform)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = tokens_of(row)
                counts, n = counts_of(row, found, n_texts), len(found.learn)
                p = interpolated(counts, tokens, uniform, mixture)
                base = np.log10((counts.word + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
                by_text = lambda values: np.bincount(found.text, weights=values, minlength=n)
                yield pd.DataFrame({
                    "doc_id": pd.array(row.ids, "Int64"), "learnt_from": found.learn,
                    "n_tokens": np.bincount(found.text, minlength=n), "n_known": by_text(counts.word > 0).astype(np.int64),
                    "train_tokens": tokens, "base_score": by_text(base), "score": by_text(np.log10(p)),
                })

    schema = "doc_id long, learnt_from boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.join(counted, "block", "left").mapInPandas(score, schema)
