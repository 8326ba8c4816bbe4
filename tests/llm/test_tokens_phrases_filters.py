"""Token ids against the tokenizers library; phrases and filter interactions against brute force.

All texts written out in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, filter_audit, phrases, queries

ODD_TEXTS = [
    None, "", " ", "\n\n  \n", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "it's WE'RE  don't\tI'll", "x" * 5000, "ab" * 900 + " ab",
    "naïve café 東京都 3½ ١٢٣ \U0001f600\U0001f468‍\U0001f469   　", "\x00\x07 \x1c\x1f \x85", "1234567 12,5", "﻿�", "𞤀𞤁 ꟎ \U00016ea0",
]


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Stored documents with NULLs and repeated texts, and rows with odd texts and no language."""
    made = [(10_000_000 + i, text, None, "made", 0) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS[5:9])]
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    return docs.unionByName(spark.createDataFrame(made, docs.schema)).repartition(5)


def test_token_ids_equal_the_library_and_decode_to_the_text(stored):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    rows = stored.select("text", bpe.encoded(F.col("text")).alias("ids")).withColumn("back", bpe.decoded(F.col("ids"))).collect()
    for row in rows:
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted, row.text
        assert row.back == (row.text or "") == library.decode(wanted, skip_special_tokens=False)


def test_texts_are_encoded_before_any_is_decoded(spark, data_root):
    found = queries.token_round_trip(spark, str(data_root / "sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # so a task has one Python process, not one for each direction


def test_long_words_and_pieces_of_long_texts_merge_alike(monkeypatch):
    coder = bpe.tokenizer(bpe._path(None))
    pick = random.Random(1)
    for size in [1, 2, 3, 50, 120]:
        word = "".join(pick.choices("aabtheing", k=size)).encode()
        assert coder._scanned(word) == coder._heaped(word)
    text = " ".join("".join(pick.choices("etaoin,  \n", k=9)) for _ in range(400))
    whole = coder.encode(text)
    monkeypatch.setattr(bpe, "AT_ONCE", 20)
    assert coder.encode(text) == whole


def ranked_phrases(rows, top, least):
    """Brute force of ``phrases.collocations`` over (lang, text)."""
    n, seen = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                seen.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("small,least,top", [(4096, 10, 2000), (12, 3, 40)])
def test_phrases_equal_brute_force(spark, stored, small, least, top, monkeypatch):
    monkeypatch.setattr(phrases, "SMALL", small)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50_000)
    odd = [("xx", "A b c. a B\tc; a b\x0bc? a  b c"), ("xx", "é é é é é é"), ("xx", None), (None, "a b " * 30), ("und", "a b"), ("yy", "one")]
    docs = stored.select("lang", "text").unionByName(spark.createDataFrame(odd, "lang string, text string")).withColumn("part", F.lit(1))
    found = sorted(tuple(r) for r in phrases.collocations(docs, top=top, least=least).collect())
    assert found == ranked_phrases([(r.lang, r.text) for r in docs.collect()], top, least)


def test_large_parts_are_quicksorted_to_the_same_counts():
    made = np.random.default_rng(3)
    keys = made.zipf(1.4, (60_000, 3)).astype(np.uint64) % 5000
    keys[keys[:, 1] == 0, 2] = 0
    counts = made.integers(1, 4, len(keys))
    wanted = Counter()
    for row, count in zip(keys.tolist(), counts.tolist()):
        for d in range(3):
            if not row[d]:
                break
            wanted[tuple(row[: d + 1])] += count
    found = {tuple(keys[row, :size].tolist()): total for row, size, total in phrases.frequent_parts(keys, counts, 10)}
    assert found == {run: n for run, n in wanted.items() if n >= 10}


def audited(docs, labels):
    """Brute force of ``filter_audit.interactions`` over (doc_id, lang, text) and (doc_id, quality, toxic)."""
    first, parts = {}, {}
    for doc_id, _, text in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    marks = {doc_id: (quality, toxic) for doc_id, quality, toxic in labels}
    for doc_id, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id}
        parts.setdefault(lang or "", []).append(({f for f, failed in fails.items() if failed}, *marks.get(doc_id, (0, 0))))
    out = []
    for part, found in parts.items():
        removed_by, rows = Counter(), []
        for order in permutations("ABCDE"):
            for i, f in enumerate(order):
                before = set(order[:i])
                here = [d for d in found if f in d[0] and not d[0] & before]
                removed_by[f] += len(here)
                rows.append((f, (part, "".join(order), i + 1, sum(not d[0] & (before | {f}) for d in found), len(here), sum(f in d[0] and bool(d[0] & before) for d in found),
                                 sum(d[0] == {f} for d in found), sum(d[1] == 1 for d in here), sum(d[2] == 1 for d in here))))
        out += [(*row, removed_by[f]) for f, row in rows]
    return sorted(out)


@pytest.mark.parametrize("rows_per_task", [filter_audit.ROWS_PER_TASK, 2])
def test_filter_interactions_equal_brute_force(spark, data_root, stored, rows_per_task, monkeypatch):
    monkeypatch.setattr(filter_audit.repeats, "__defaults__", (rows_per_task,))
    copies = spark.createDataFrame([(-i, "the same # text", "de") for i in range(1, 40)], "doc_id long, text string, lang string")
    docs = stored.select("doc_id", "text", "lang").unionByName(copies).withColumn("bits", F.lit("a clashing name"))
    labels = spark.read.parquet(str(data_root / "sf0.001" / "labels.parquet")).select("doc_id", "quality", "toxic")
    labels = labels.unionByName(spark.createDataFrame([(-3, 1, 1), (-4, None, 1), (999_999_999, 1, 1)], "doc_id long, quality int, toxic int").select(*[F.col(f.name).cast(f.dataType) for f in labels.schema]))
    found = sorted(tuple(r) for r in filter_audit.interactions(docs, labels).collect())
    assert found == audited([(r.doc_id, r.lang, r.text) for r in docs.collect()], [tuple(r) for r in labels.collect()])


def test_documents_that_share_an_id_or_have_none(spark):
    docs = spark.createDataFrame([(1, "a # b", "de"), (1, "A", "en"), (None, "a # b", None), (None, "a # b", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1), (1, 1, 0)], "doc_id long, quality int, toxic int")
    counts = {(r.part, r.bits): r.n for r in filter_audit.failure_counts(docs, labels).collect()}
    assert counts == {("de", 1 + 4 + 8 + 32): 1, ("", 1 + 8): 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert filter_audit.interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert docs.select(bpe.encoded(F.col("text"))).count() == 0
