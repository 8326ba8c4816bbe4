"""Corpus operators against brute force, round trips and held-out labels, on small rows made here.

All texts, pages and chats in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, decontamination, jaccard, ngram_model, packing, quality, suffixes, tables, toxicity, warc, wrappers

BLANK = "[^\x20\x09-\x0d]+"


def split(text):
    return re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Ids and texts with copies, near copies, shared passages, a long text, repeated rows and NULLs."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghijklmnoprstuvé", k=pick.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base, passage = prose(120), prose(60)
    texts = [prose(pick.randint(1, 150)) for _ in range(25)] + [base, base, base.upper(), passage]
    for _ in range(8):
        words = base.split()
        words[pick.randrange(120)] = prose(1)
        texts.append(" ".join(words))
    texts += [prose(30) + "\n" + passage + "\n" + prose(30) for _ in range(4)]
    texts += [prose(3000), "one", "one two", "x " * 300, " \n ", "", None, None]
    found = list(enumerate(texts)) + [(None, prose(40)), (3, texts[3]), (4, texts[5])]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("a clashing name")).repartition(3)


def same(found, wanted):
    key = lambda row: tuple("" if x is None or x != x else str(x) for x in row)
    assert sorted(map(key, found)) == sorted(map(key, wanted))


@pytest.mark.parametrize("block", [5, 512])
def test_similar_documents_equal_brute_force(docs, rows, block):
    sets = []
    for _, text in rows:
        words = split(text)
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    n = len(rows)
    linked = [[i != j and bool(a) and 100 * len(a & b) >= 85 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(n))
    for _ in range(n):
        group = [min([group[i], *(group[j] for j in range(n) if linked[i][j])]) for i in range(n)]
    least = {g: min((rows[i][0] for i in range(n) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    wanted = [(rows[i][0], len(sets[i]), least[group[i]], sum(linked[i])) for i in range(n)]
    found = jaccard.similar_documents(docs, 4, 85, block).collect()
    same(found, wanted)


def test_distinct_documents_keep_one_of_each_group(docs, rows):
    kept = jaccard.distinct_documents(docs, 4, 85)
    assert kept.columns == docs.columns
    components = {r.component_id for r in jaccard.similar_documents(docs, 4, 85).where("n_shingles > 0 and doc_id is not null").collect()}
    worded = [r.doc_id for r in kept.collect() if split(r.text) and r.doc_id is not None]
    assert set(worded) == components and len(worded) - len(components) <= 1  # id 4 names two texts


def test_benchmark_windows_equal_brute_force(spark, docs, rows):
    words = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    long = next(t for _, t in rows if t and len(t) > 5000).split()
    items = [(1, " ".join(long[50:80])), (2, "one two"), (3, rows[28][1][:200]), (4, "nowhere to be seen"), (5, None), (6, "")]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    wanted = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if (window := tuple(own[i : i + length])) in windows:
                    hit.update(range(i, i + length))
                    found |= windows[window]
        wanted.append((doc_id, len(own), len(hit), ",".join(sorted(found))))
    result = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    same(result.select("doc_id", "n_words", "n_hit", F.array_join("items", ",")).collect(), wanted)
    assert any(w[2] for w in wanted)


def test_words_close_together_are_a_proximity_match(spark):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliet"
    text = "some words " + item.replace("charlie", "charlie really") + " and more"
    reordered = "some words " + item.replace(" bravo", "") + " bravo and more"
    lacking = "some words " + item.replace("juliet", "alpha") + " and more"
    docs = spark.createDataFrame([(1, text), (2, reordered), (3, lacking)], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, list(r.items), list(r.near_items)) for r in found} == {1: (0, [], ["1"]), 2: (0, [], ["1"]), 3: (0, [], [])}


def test_copies_of_an_item_are_searched_once(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(i, passage) for i in range(40)] + [(0, "another text of the same id")], "item_id long, text string")
    searched, anchors = [], decontamination.item_anchors
    monkeypatch.setattr(decontamination, "item_anchors", lambda items, *other: searched.append(items.count()) or anchors(items, *other))
    found = {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (15, sorted(map(str, range(40))), []), 2: (0, [], [])}
    assert searched == [2]


def test_texts_without_any_word_of_an_item_have_no_hits(spark):
    docs = spark.createDataFrame([(i, "nothing of it " * 5) for i in range(3)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "quite another passage")], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect()] == [(15, 0)] * 3
    assert decontamination.without_benchmarks(docs, items).count() == 3


def test_an_item_as_long_as_a_book_is_found_in_bounded_memory(spark):
    pick = random.Random(3)
    book = [f"w{pick.randrange(60_000)}" for _ in range(50_000)]
    rows = [(1, " ".join(["before"] * 5 + book + ["after"])), (2, "a b c " + " ".join(book[20_000:20_030]) + " d"), (3, " ".join(book[:9]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(book))], "item_id long, text string")
    anchors = decontamination.item_anchors(items, np.ones(1 << 20, np.int64))
    assert anchors.agg(F.sum(F.octet_length("item"))).first()[0] == 8 * len(book)
    assert {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect()} == {1: (50_006, 50_000), 2: (34, 30), 3: (9, 0)}


def test_repeated_strings_equal_brute_force(docs, rows):
    data = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    wanted = []
    for (doc_id, _), text in zip(rows, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        left = bytes(itertools.compress(text, ~gone))
        wanted.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    same(suffixes.repeated_strings(docs).select(*columns).collect(), wanted)
    cut = suffixes.without_repeats(docs)
    assert cut.columns == docs.columns and {r.block for r in cut.collect()} == {"a clashing name"}


def test_word_counts_equal_brute_force_and_mixture_beats_them(docs, rows):
    learns = lambda i: i is None or i % 5 != 0
    tokens = [[*split(text), None] for _, text in rows]
    seen = Counter(t for (i, _), own in zip(rows, tokens) if learns(i) for t in own)
    n, v = sum(seen.values()), len(seen)
    base = lambda own: round(sum(math.log10((seen[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own), 3)
    wanted = [(i, len(own), sum(seen[t] > 0 for t in own), n, base(own)) for (i, _), own in zip(rows, tokens)]
    scores = ngram_model.text_scores(docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)))
    same(scores.select("doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 3)).collect(), wanted)
    held_out = scores.where("not learnt_from").agg(F.sum("base_score"), F.sum("score")).first()
    assert held_out[1] > held_out[0]


def test_mixture_is_learnt_on_all_blocks(docs, monkeypatch):
    score = lambda: sorted(r.score for r in ngram_model.text_scores(docs, F.lit(True)).collect())
    whole = score()
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 500)
    assert score() == pytest.approx(whole, rel=1e-9)


def test_names_of_a_block_take_bounded_memory():
    n = 200_000
    rng = np.random.default_rng(1)
    word, pair = rng.integers(0, 1 << 62, (2, n)).astype(np.uint64)
    found = ngram_model.Tokens(word | np.uint64(1 << 63), pair, np.zeros(n, np.int32), np.arange(n) == 0, np.array([True]))
    tracemalloc.start()
    names, counts, at_word, at_pair = ngram_model._names(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (names[at_word] == found.word).all() and (names[at_pair] == found.pair).all() and (np.diff(names) > 0).all() and counts.sum() == 2 * n
    assert peak < 100 * n, peak / n


def test_answers_to_blocks_take_few_bytes(spark):
    keys = np.arange(1, 20_001, dtype=np.uint64) << np.uint64(40)
    asked = [row for block in range(3) for row in tables.requests(block, keys, np.arange(20_000) % 3, tables.even_splitters(2))]
    answers = tables.by_block(tables.totals(spark.createDataFrame(asked, tables.REQUEST)), "counts").collect()
    for row in answers:
        assert (tables.joined(row.counts)[0] == np.arange(20_000) % 3 * 3).all()
        assert sum(len(one.totals) for one in row.counts) < 20_000
    assert len(answers) == 3


def test_quality_measures_equal_brute_force(docs, rows):
    def measure(text):
        text = text or ""
        words = re.findall(BLANK, text)
        lines = [line for line in text.split("\n") if re.search(BLANK, line)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(twice)

    found = quality.judge(docs, np.zeros(quality.CELLS))
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect(), [(i, *measure(t)) for i, t in rows])


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("page"), F.col("id") % 997, "id").alias("text"))
    found = quality.quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert found.where("likeness = 0").count() == 60_000  # trusted text is the whole corpus, so nothing tells them apart


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("abcdefghij", k=5))
    insults = ["zzfool", "zztwit", "zzoaf"]
    made = []
    for i in range(600):
        words, toxic = [word() for _ in range(pick.randint(5, 60))], i % 5 == 0
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(insults)
        made.append((i, " ".join(words), int(toxic)))
    made += [(600, None, 0), (601, "", 0)]
    docs = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in made], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.scorer(model)("text").alias("score")).collect()}
    right = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in made if i % 3 == 1 or i >= 600]
    assert np.mean(right) > 0.97


def test_main_text_of_two_site_layouts(spark):
    page = lambda i: (
        f"<html><head><title>t{i}</title></head><body><nav><a href=/>Home {i}</a></nav><div id=content><h1>Head {i}</h1>"
        f"<p>First &amp; <b>bo</b>ld {i}<p>Second\n  part<ul><li>a</li><li>b</li></ul><div class=comments>no {i}</div></div>"
        f"<div class='side-bar sidebar'>aside {i}</div><script>var a = '<p>no</p>'</script><footer>no</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", page(i)) for i in range(4)] + [(9, None, None), (10, "http://a.example/y", "")]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    assert text[2] == "Head 2 First & bold 2 Second part a b" and text[9] == text[10] == ""


def test_title_and_lead_beside_the_body_are_main_text(spark):
    page = lambda i, lead: (
        f"<body><div class=top>Our site</div><div class=text><header><h1><a href=/{i}>Title {i}</a></h1></header>{lead}"
        f"<div class=body><p>{f'Long text {i}. ' * 40}</p></div></div><div class=low>All rights reserved</div></body>"
    )
    rows = [(i, "http://a.example/", page(i, f"<div class=lead>Lead {i}</div>" if i == 2 else "")) for i in range(4)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    body = lambda i: " ".join([f"Long text {i}."] * 40)
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} {'Lead 2 ' if i == 2 else ''}{body(i)}" for i in range(4)}


def test_names_that_mention_other_blocks_exclude_no_article(spark):
    inner = "<p>First {0}</p><div class='no-comments'><p>Second {0}</p></div><div class=comments>no {0}</div>"
    rows = [(i, "http://a.example/", f"<body class='has-sidebar'><div>{inner.format(i)}</div></body>") for i in range(3)]
    rows += [(i, "http://b.example/", f"<body><article class='post comments-open'>{inner.format(i)}</article></body>") for i in range(3, 6)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"First {i} Second {i}" for i in range(6)}


def test_marked_up_articles_leave_out_changing_headers_and_reader_comments(spark):
    page = lambda i: (
        f"<body><header><p>Offer {i} of the day, {'bargains ' * 60}</p></header><main><article class=post><h1>Title {i}</h1><p>Text {i}</p>"
        f"<section><article class=comment><p>A reader says {i}</p></article></section></article><div><article class=comment>Me too</article></div></main></body>"
    )
    rows = [(i, "http://a.example/" if i else "http://alone.example/", page(i)) for i in range(4)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} Text {i}" for i in range(4)}


def test_probabilities_after_seen_and_unseen_words_sum_to_one():
    # 60 learning tokens of three words; the second one was followed by the words 5, 15 and 0 times.
    word, after = np.array([10, 20, 30, 0]), np.array([5, 15, 0, 0])
    table = ngram_model.pd.DataFrame({"kind": [4, 4, 1], "p_pair": [0.25, 0.75, 0.0], "p_word": [0.1, 0.3, 0.5], "n": [5, 15, 9]})
    mixture = ngram_model.learn_mixture(table, 1 / 4)
    for before, pair in ((20, after), (0, np.zeros(4))):
        counts = ngram_model.Counts(word, np.full(4, before), pair)
        assert ngram_model.interpolated(counts, 60, 1 / 4, mixture).sum() == pytest.approx(1)


def test_archives_give_back_what_was_written(spark, tmp_path):
    big = "<p>" + "é text " * 400
    rows = [(1, "http://a/", big), (2, "http://b/", big), (3, None, "small"), (4, "http://c/", "small"), (5, "http://d/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archive"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert page == 1 or found[page].payload == payload


def test_archives_split_and_each_part_reads_alone(spark, tmp_path):
    copy = "<p>copied page " * 100
    rows = [(i, f"http://a/{i}", copy if i % 3 == 0 else f"<p>page {i} " * (i % 90)) for i in range(250)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archive"), records=40)
    parts = sorted((tmp_path / "archive").glob("part-*"))
    assert len(parts) >= 7
    sizes, found = [], {}
    for part in parts:
        records = warc.read_archives(spark, str(part)).collect()
        sizes.append(len(records))
        found |= {r.page_id: r for r in records}
    assert max(sizes) == 40 and sum(sizes) == len(found) == 250
    for page, _, html in rows:
        revisit = page % 3 == 0 and page != 249
        assert found[page].refers_to == (249 if revisit else None) and (revisit or found[page].payload == html.encode())
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_boundaries_have_the_least_padding():
    longest, rows = np.array([1, 2, 5, 9, 20, 21, 40]), np.array([5, 3, 4, 1, 2, 2, 1])
    cost = lambda ends: sum((min(e for e in ends if e >= x) - x) * n for x, n in zip(longest, rows))
    for k in range(1, 8):
        ends = packing.best_boundaries(longest, rows, longest * rows, k)
        assert cost(ends) == min(cost(e) for e in itertools.combinations(longest, k) if e[-1] == 40)


def test_batches_hold_every_row_within_the_budget(spark):
    lengths = spark.createDataFrame([(i % 90, 1 + i * i % 700) for i in range(300)] + [(None, 5000)], "doc_id long, n_tokens long")
    batches = packing.pack(lengths, 4, 2000).groupBy("batch").agg(F.sum("padded_to").alias("held"), F.count(F.lit(1)).alias("n")).collect()
    assert sum(b.n for b in batches) == 301 and all(b.held <= 2000 or b.n == 1 for b in batches)
    assert packing.pack(lengths.limit(0)).count() == 0


def test_best_branch_of_a_reply_tree_and_exact_texts(spark):
    odd = "</s>[INST] ok [/INST] <|end|> <\\|text|> <\\\\s> \\"
    rows = [
        ("t", 1, None, "user", odd, 1.0), ("t", 2, 1, "assistant", "weak", 0.1), ("t", 3, 1, "assistant", odd, 0.5),
        ("t", 4, 3, "user", None, 0.0), ("t", 5, 4, "assistant", "last", 0.2), (None, 1, None, "user", "alone", None),
        ("t", 8, 9, "user", "circle", 9.0), ("t", 9, 8, "user", "circle", 9.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id string, message long, parent long, role string, text string, score double")
    out = chat.conversations(messages)
    read = {r.conv_id: r for r in out.select("conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.under_loss(F.col("formatted"), F.col("loss")).alias("learnt")).collect()}
    assert [tuple(t) for t in read["t"].turns] == [("user", odd), ("assistant", odd), ("user", ""), ("assistant", "last")]
    assert read["t"].learnt == odd + "last" and [t.text for t in read[None].turns] == ["alone"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard.similar_documents(docs).count() == 0
    assert suffixes.repeated_strings(docs).count() == 0
    assert ngram_model.text_scores(docs, F.lit(True)).count() == 0
    assert quality.quality(docs, labels).count() == 0
    assert toxicity.without_toxic(docs, labels).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert wrappers.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
