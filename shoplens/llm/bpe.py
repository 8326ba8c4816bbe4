"""Byte-level BPE: texts to token ids and back, by the merge rules of a tokenizer's JSON file.

A text is cut at special tokens and then into words by the tokenizer's split pattern. A short word is
merged in place: one array holds the boundaries of its parts, another the rank of each adjacent pair.
The smallest rank is found by a scan, the boundary inside that pair goes, and the two ranks beside it
are looked up anew. Long runs without a blank use a heap instead, as scans would take time that grows
with the square of their length. Tasks remember the ids of short words, which repeat.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longest word, in bytes, that is merged by scans and whose ids are remembered.
SHORT = 128
#: Words that a task remembers.
REMEMBERED = 250_000
#: Characters of a long text that are split at once.
AT_ONCE = 1 << 20
_NONE = 1 << 62
_WORD_END = regex.compile(r"\S(?= \S)")


def _letters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: the byte's own where
    it has a visible one in Latin-1, else the next free one from U+0100 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def _recent() -> frozenset[str]:
    """Letters and digits too new for Python's own Unicode tables. Libraries disagree about these."""
    unknown = "".join(chr(c) for c in range(0x80, 0x110000) if category(chr(c)) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


class Bpe(dict):
    """A tokenizer. As a dictionary, it holds the ids of words, as bytes of 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path} is no byte-level BPE tokenizer")
        if spec["pre_tokenizer"].get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} changes the blanks around words or special tokens")
        letters = _letters_of_bytes()
        raw = lambda token: bytes(map(letters.__getitem__, token))
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(left), raw(right)): rank for rank, (left, right) in enumerate(merges)}
        self.byte_ranks = {left + right: rank for (left, right), rank in self.ranks.items() if len(left) == len(right) == 1}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in self.special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(SPLIT)
        self.own_split = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def _scanned(self, word: bytes) -> list[int]:
        """Ids of a short word."""
        rank, bounds = self.ranks.get, list(range(len(word) + 1))
        ranks = [self.byte_ranks.get(word[i : i + 2], _NONE) for i in range(len(word))]
        while (least := min(ranks)) < _NONE:
            at = ranks.index(least)
            del bounds[at + 1], ranks[at + 1]
            start, end = bounds[at], bounds[at + 1]
            part = word[start:end]
            ranks[at] = rank((part, word[end : bounds[at + 2]]), _NONE) if end < len(word) else _NONE
            if at:
                ranks[at - 1] = rank((word[bounds[at - 1] : start], part), _NONE)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _heaped(self, word: bytes) -> list[int]:
        """The same for a word of any length."""
        n = len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(a: int) -> tuple[int, int, int] | None:
            """Rank, start and end of the part at ``a`` and the one after it, if they merge."""
            if a < 0 or (b := end[a]) >= n or (rank := self.ranks.get((word[a:b], word[b : end[b]]))) is None:
                return None
            return rank, a, end[b]

        heap = [found for a in range(n) if (found := pair(a))]
        heapq.heapify(heap)
        while heap:
            rank, a, stop = heapq.heappop(heap)
            b = end[a]
            # A pair that was offered before one of its parts grew or went is out of date.
            if b and b < n and end[b] == stop and self.ranks.get((word[a:b], word[b:stop])) == rank:
                end[a], end[b] = stop, 0
                if stop < n:
                    before[stop] = a
                for found in (pair(a), pair(before[a])):
                    if found:
                        heapq.heappush(heap, found)
        ids, a = [], 0
        while a < n:
            ids.append(self.ids[word[a : end[a]]])
            a = end[a]
        return ids

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        if len(raw) > SHORT:
            return np.array(self._heaped(raw), "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = np.array(self._scanned(raw), "<u4").tobytes()
        return found

    def _split(self, text: str) -> Iterator[list[str]]:
        """Words of a text without special tokens. Long texts are cut before a single blank between two
        words, where the pattern always starts a new word."""
        start = 0
        while start < len(text):
            cut = _WORD_END.search(text, start + AT_ONCE) if len(text) - start > AT_ONCE else None
            piece = text[start : cut.end()] if cut else text[start:]
            start += len(piece)
            if piece.isascii() or _recent().isdisjoint(piece):
                yield self.words.findall(piece)
            else:
                yield [piece[a:b] for _, (a, b) in self.own_split.pre_tokenize_str(piece)]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out += map(self.__getitem__, chain.from_iterable(self._split(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ``encode``'s ids, special tokens included. Unknown ids give nothing, and bytes that
        form no character give U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens.get(i, b"") for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(2)
def tokenizer(path: str) -> Bpe:
    return Bpe(path)


def _path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(text: Column, path: str | None = None) -> Column:
    """Token ids of a whole text, as binary: four bytes each, little-endian. NULL counts as empty.

    ``path`` names a tokenizer file that every machine has; the default is ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names. Texts may hold special tokens."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(_path(path))
        for batch in batches:
            yield pd.Series([bpe.encode(text) if text else b"" for text in batch], dtype=object)

    return F.pandas_udf(encode, "binary")(text.cast("string"))


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text of token ids as ``encoded`` gives them. NULL counts as no ids."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(_path(path))
        for batch in batches:
            yield pd.Series([bpe.decode(raw) if raw else "" for raw in batch], dtype=object)

    return F.pandas_udf(decode, "string")(ids)
