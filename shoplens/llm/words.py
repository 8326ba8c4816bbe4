"""Words of whole texts as flat numpy arrays, for the operators that hash or count word n-grams.

A batch of texts is taken apart in one pass over its bytes: each word gets a 64-bit hash, so
counting, joining and comparing words needs no Python object per word. Texts are cut into groups of
about a megabyte, which bounds the memory of a task however many or long the texts of a batch are;
one very long text forms a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GROUP_BYTES = 1 << 20
#: Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that end a word: space and the ASCII controls from tab to carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII bytes other than letters, once A-Z are lower-cased; all bytes of other scripts are kept.
NON_LETTERS = (np.arange(256) < 128) & ~np.isin(np.arange(256), range(ord("a"), ord("z") + 1))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of consecutive texts: one entry per word, and one per text in ``first``/``count``."""

    hashes: np.ndarray  # uint64, by word
    text: np.ndarray  # index of the word's text within the group, by word
    start: np.ndarray  # first byte of the word in ``data``
    end: np.ndarray  # byte after the word's last
    first: np.ndarray  # number of words before the text, by text
    count: np.ndarray  # words of the text, by text
    data: np.ndarray  # the texts' bytes, each followed by a line feed
    offsets: np.ndarray  # first byte of each text in ``data``, and the end


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    if len(known.get(base, ())) < n:
        table = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known[base] = np.multiply.accumulate(table)
    return known[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """H with H[0] = 0, from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def text_groups(texts: list[str | bytes | None], size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Index of the first text and the UTF-8 bytes of texts that together take about ``size``."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text if isinstance(text, bytes) else b""
        if group and held + len(raw) > size:
            yield first, group
            first, group, held = i, [], 0
        group.append(raw)
        held += len(raw) + 1
    if group:
        yield first, group


def words_of(texts: list[bytes], ends: np.ndarray = BLANKS, lower: bool = True) -> Words:
    """The maximal runs of bytes outside ``ends`` in every text, with A-Z lower-cased on demand."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~ends[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first = np.searchsorted(start, offsets)
    count = np.diff(first)
    hashes = span_hashes(prefix_hashes(data), start, end)
    return Words(hashes, np.repeat(np.arange(len(texts)), count), start, end, first[:-1], count, data, offsets)


def shingles(words: Words, n: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``n`` words; a text with fewer words (but some) gives one run
    of them all where ``whole_if_shorter``."""
    h, k = words.hashes, len(words.hashes)
    if k >= n:
        run = np.full(k - n + 1, n, dtype=np.uint64)
        for i in range(n):
            run = mix(run * np.uint64(_BASE) + h[i : k - n + 1 + i])
        same = words.text[: k - n + 1] == words.text[n - 1 :]
        found, text = run[same], words.text[: k - n + 1][same]
    else:
        found, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if whole_if_shorter and len(short := np.flatnonzero((words.count > 0) & (words.count < n))):
        run = words.count[short].astype(np.uint64)
        for i in range(n - 1):
            more = i < words.count[short]
            run[more] = mix(run[more] * np.uint64(_BASE) + h[words.first[short][more] + i])
        found, text = np.concatenate([found, run]), np.concatenate([text, short])
    return found, text
