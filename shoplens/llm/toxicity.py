"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicon voters, each a word or word beginning that the labelled
documents tie to toxicity, and pattern voters (shouting, piled-up exclamation marks and the like).
A generative model treats each document's true class as hidden and estimates, by
expectation-maximisation, how often each voter speaks up in either class; the given labels are one
more voter that may err. Voters that agree more than the class explains count for less. A linear
classifier over many more terms then learns the model's posterior labels, and scores every text.

Only the discovery and the fit use labelled rows, and of those a bounded sample; terms, voters and
weights are few by their own bounds and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import labelled_sample
from shoplens.llm.words import NON_LETTERS, mix, prefix_hashes, span_hashes, text_groups, words_of

#: Labelled documents that the model is fitted on, at most (about).
SAMPLE_ROWS = 20_000
#: Terms of the linear classifier, and how many of them are lexicon voters.
TERMS, VOTERS = 1024, 200
#: A term must be in so many toxic sample documents.
LEAST_TOXIC = 4
#: Lengths in bytes of the word beginnings that count as terms, besides whole words.
BEGINNINGS = (4, 5, 6)
PATTERNS = 4
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_LETTER = ~NON_LETTERS | _UPPER


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each word, and of its beginnings if it is longer than they are."""
    words = words_of(texts, NON_LETTERS)
    sums, length = prefix_hashes(words.data), words.end - words.start
    found, text = [words.hashes], [words.text]
    for n in BEGINNINGS:
        longer = length > n
        found.append(mix(span_hashes(sums, words.start[longer], words.start[longer] + n) + np.uint64(n)))
        text.append(words.text[longer])
    return np.concatenate(found), np.concatenate(text)


def patterns_of(texts: list[bytes]) -> np.ndarray:
    """Votes of the pattern voters, one row per text: shouting, exclamation marks, question marks and
    asterisks, each in more than a usual share of the text's characters."""
    out = np.zeros((len(texts), PATTERNS), bool)
    for i, text in enumerate(texts):
        if text:
            data = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            marks = data[[ord("!"), ord("?"), ord("*")]] / len(text)
            out[i] = [data[_UPPER].sum() > 0.5 * data[_LETTER].sum() > 0, *(marks > 0.02)]
    return out


@dataclass
class Model:
    """Sorted hashes of the classifier's terms, their weights and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    constant: float
    voters: pd.DataFrame  # by voter: how often it speaks in toxic and clean documents, and its say

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Text and term index of every known term in each text, once each."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = np.zeros(1 << 16, bool)
        seen[self.terms >> np.uint64(48)] = True
        found, text = terms_of(texts)
        likely = seen[found >> np.uint64(48)]
        found, text = found[likely], text[likely]
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        hit = self.terms[at] == found
        both = np.unique(text[hit] * len(self.terms) + at[hit])
        return both // len(self.terms), both % len(self.terms)

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, term = self.present(texts)
        odds = self.constant + np.bincount(text, weights=self.weights[term], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def find_terms(sample: DataFrame) -> np.ndarray:
    """Hashes of the terms most tied to label 1 in ``sample`` (text, toxic), strongest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            label = batch["toxic"].to_numpy()
            for first, texts in text_groups(batch["text"].tolist()):
                found, text = terms_of(texts)
                order = np.argsort(found, kind="stable")
                found, text = found[order], text[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                found, toxic = found[new], label[first + text[new]] == 1
                starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
                if len(starts):
                    size = np.diff([*starts, len(found)])
                    yield pd.DataFrame({"term": found[starts].view(np.int64), "toxic": np.add.reduceat(toxic, starts, dtype=np.int64), "n": size})

    classes = sample.groupBy().agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = classes[0] or 0, classes[1] - (classes[0] or 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    rate = (F.col("toxic") + 0.1) / toxic, (F.col("n") - F.col("toxic") + 1.0) / clean
    known = sample.select("text", "toxic").mapInPandas(count, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    strength = F.col("toxic") * F.log(rate[0] / rate[1])
    best = known.where((F.col("toxic") >= LEAST_TOXIC) & (rate[0] > 3 * rate[1])).orderBy(strength.desc(), "term").limit(TERMS)
    return best.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, pd.DataFrame]:
    """Posterior probability of class 1 for each row of ``votes``, and each voter's rates.

    Voters are independent given the class but for their excess correlation, which shares out the say
    of voters that repeat one another. ``labels`` (0/1) is a voter whose error rates are estimated
    too, held to at most a tenth."""
    votes = votes.astype(np.float32)
    posterior = np.where(labels == 1, 0.95, 0.05)
    say = np.ones(votes.shape[1])
    for i in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        p1, p0 = (posterior @ votes + 0.5) / (toxic + 1), ((1 - posterior) @ votes + 0.5) / (clean + 1)
        if i == rounds // 2:
            rest = votes - np.outer(posterior, p1) - np.outer(1 - posterior, p0)
            spread = np.sqrt((rest**2).sum(0)) + 1e-9
            excess = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
            say = 1 / np.where(excess > 0.2, excess, 0).sum(0).clip(1)
        miss = min(0.1, (posterior @ (labels == 0) + 0.5) / (toxic + 1))
        alarm = min(0.1, ((1 - posterior) @ (labels == 1) + 0.5) / (clean + 1))
        spoken, silent = np.log(p1 / p0) * say, np.log((1 - p1) / (1 - p0)) * say
        odds = np.log(toxic / clean) + votes @ (spoken - silent) + silent.sum()
        odds += np.where(labels == 1, np.log((1 - miss) / alarm), np.log(miss / (1 - alarm)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, pd.DataFrame({"in_toxic": p1, "in_clean": p0, "say": say})


def linear_classifier(present: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression on ``target`` probabilities (accelerated descent)."""
    x = np.hstack([present.astype(np.float32), np.ones((len(present), 1), np.float32)])
    target = target.astype(np.float32)
    hold = np.array([penalty] * present.shape[1] + [0.0], np.float32)
    bound = np.float32(0.25 * np.linalg.norm(x.T @ x, 2) + penalty)
    at = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target) + hold * ahead
        new = ahead - slope / bound
        at, ahead = new, new + np.float32(i / (i + 3)) * (new - at)
    return at[:-1].astype(float), float(at[-1])


def fit(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> Model:
    """The model for ``docs`` (doc_id, text), from ``labels`` (doc_id, toxic) that ``learn`` admits.
    If these hold one class only, every text scores that class's share."""
    sample = labelled_sample(docs, labels, "toxic", sample_rows, learn)
    terms = find_terms(sample)
    strongest = {int(t): i for i, t in enumerate(terms)}
    terms = np.sort(terms)
    blank = Model(terms, np.zeros(len(terms)), 0.0, pd.DataFrame())

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in text_groups(batch["text"].tolist()):
                text, term = blank.present(texts)
                held = np.split(term.astype(np.int16), np.searchsorted(text, np.arange(1, len(texts))))
                label = batch["toxic"].iloc[first : first + len(texts)]
                yield pd.DataFrame({"toxic": label, "terms": [t.tobytes() for t in held], "patterns": [p.tobytes() for p in patterns_of(texts)]})

    seen = sample.mapInPandas(look, "toxic int, terms binary, patterns binary").toPandas()
    if not len(terms):
        share = (seen["toxic"].sum() + 0.5) / (len(seen) + 1) if len(seen) else 0.5
        return Model(terms, np.zeros(0), float(np.log(share / (1 - share))), pd.DataFrame())
    present = np.zeros((len(seen), len(terms)), np.float32)
    for i, raw in enumerate(seen["terms"]):
        present[i, np.frombuffer(raw, np.int16)] = 1
    lexicon = [i for i, t in enumerate(terms) if strongest[int(t)] < VOTERS]
    patterns = np.array([np.frombuffer(p, bool) for p in seen["patterns"]])
    posterior, voters = label_model(np.hstack([present[:, lexicon], patterns]), seen["toxic"].to_numpy())
    return Model(terms, *linear_classifier(present, posterior), voters)


def scorer(model: Model):
    """A function of a text column that gives the probability (0 to 1) that each text is toxic. NULL and
    empty texts get the score of a text without any known term."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.score(texts) for _, texts in text_groups(batch.tolist()))]))

    return F.pandas_udf(score, "double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, learning from all ``labels``."""
    return docs.where(scorer(fit(docs, labels))(F.col("text").cast("string")) < threshold)
