"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-gram sets.

Sets of similar documents share rare n-grams. With each set ordered from rare to common, two sets that
are similar enough must have at least ``m`` n-grams in common within their prefixes of length
``size - overlap needed + m``, for every ``m``. Each document chooses its own ``m``: a longer prefix
meets more documents but lets more of them be dismissed unseen, and the choice takes the lowest
estimated cost. A pair goes on if it shares as many prefix n-grams as the less demanding of the two
asks for. Pairs that go on tie documents into families, and within families all sets are compared.

No step lists all pairs of a group. Equal texts are compared once; n-grams that many documents have in
their prefixes, and large families, are dealt out in blocks, of which any two meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import groups
from shoplens.llm.tables import bit_map, cell_counts, in_map, kept, packed, partitions, planes, unpacked
from shoplens.llm.words import mix, shingles, text_groups, words_of

_CELL_BITS = 22
#: Choices for the number of shared prefix n-grams that a document asks for.
MATCHES = np.array([6, 8, 12, 16, 24, 32])
#: Cost of comparing two documents, in n-gram list entries read.
COMPARE = 50
#: Documents of one n-gram's list, or of one family, that are dealt with together.
BLOCK = 512


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; see ``words.shingles`` for short texts."""
    found, text = shingles(words_of(texts), n, whole_if_shorter=True)
    order = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[order], np.arange(len(texts) + 1))
    found = found[order]
    return [np.unique(found[start:end]) for start, end in zip(bounds, bounds[1:])]


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def prefix(own: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The n-grams under which a document is listed, and how many of them it asks others to share.
    ``common`` estimates, for each of the document's n-grams, how many other documents have it."""
    order = np.lexsort((own, common))
    overlap = -(-percent * len(own) // 100)
    matches = np.minimum(MATCHES, overlap)
    met = np.cumsum(common[order])[len(own) - overlap + matches - 1]
    best = matches[np.argmin(met + COMPARE * met / matches)]
    return own[order[: len(own) - overlap + best]], int(best)


def _blocks(key: np.ndarray, row: np.ndarray, count: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deals rows whose key is shared by ``count`` rows into blocks, and repeats each row for every pair
    of blocks it takes part in: key of the pair, index of the row, and its side (0 or 1; 2: both)."""
    n = np.maximum(1, -(-count // block))
    own = (mix(row) % n.astype(np.uint64)).astype(np.int64)
    at = np.repeat(np.arange(len(key)), n)
    other = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
    mine = own[at]
    pair = np.minimum(mine, other) * n[at] + np.maximum(mine, other)
    side = np.where(mine == other, 2, (mine > other).astype(np.int64))
    return np.where(n[at] > 1, mix(key[at] + mix(pair.astype(np.uint64) + np.uint64(1))), key[at]), at, side.astype(np.uint8)


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    return (mix(key) % np.uint64(parts)).astype(np.int64)


def _pair_part(a: np.ndarray, b: np.ndarray, parts: int) -> np.ndarray:
    """Deals pairs out by the buckets of both documents. A document's pairs then meet in about ``sqrt(2 * parts)``
    of ``parts`` parts, and a family sends no more links than that for each of its members."""
    buckets = max(1, int((2 * parts) ** 0.5))
    one, other = _part(a.view(np.uint64), buckets), _part(b.view(np.uint64), buckets)
    high = np.maximum(one, other)
    return high * (high + 1) // 2 + np.minimum(one, other)


def _lists(docs: DataFrame, common: np.ndarray, n: int, percent: int, parts: int, block: int) -> DataFrame:
    """Prefix n-grams of all documents, packed by the task that will hold their lists."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch["doc"].to_numpy()
            for first, texts in text_groups(batch["text"].tolist()):
                gram, doc, size, asks = [], [], [], []
                for i, own in enumerate(ngram_sets(texts, n), first):
                    if len(own) and keys[i] not in seen:
                        seen.add(keys[i])
                        listed, matches = prefix(own, np.maximum(0, common[_cell(own)]), percent)
                        gram.append(listed)
                        doc.append(np.full(len(listed), keys[i]))
                        size.append(np.full(len(listed), len(own), np.int32))
                        asks.append(np.full(len(listed), matches, np.uint8))
                if not gram:
                    continue
                gram, doc, size, asks = map(np.concatenate, (gram, doc, size, asks))
                key, at, side = _blocks(gram, doc.view(np.uint64), common[_cell(gram)], block)
                yield pd.DataFrame(packed(_part(key, parts), gram=key, doc=doc[at], size=size[at], asks=asks[at], side=side))

    return docs.mapInPandas(emit, "part int, gram binary, doc binary, size binary, asks binary, side binary")


def _meet(parts: int, percent: int):
    """Reads whole lists and writes, packed by pairs of buckets, which documents meet in each."""

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        types = {"gram": np.uint64, "doc": np.int64, "size": np.int32, "asks": np.uint8, "side": np.uint8}
        cols = {name: unpacked(group[name], kind) for name, kind in types.items()}
        order = np.lexsort((cols["doc"], cols["gram"]))
        gram, doc, size, asks, side = (cols[name][order] for name in types)
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1])
        gram, doc, size, asks, side = gram[new], doc[new], size[new], asks[new], side[new]
        starts = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
        ends = np.append(starts[1:], len(gram))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            i, j = np.triu_indices(end - start, 1)
            i, j = i + start, j + start
            fits = (np.minimum(size[i], size[j]) * 100 >= percent * np.maximum(size[i], size[j])) & ((side[i] != side[j]) | (side[i] == 2))
            a.append(i[fits])
            b.append(j[fits])
        a, b = np.concatenate(a), np.concatenate(b)
        rows = packed(_pair_part(doc[a], doc[b], parts), a=doc[a], b=doc[b], asks=np.minimum(asks[a], asks[b]))
        return pd.DataFrame(rows, columns=["part", "a", "b", "asks"])

    return meet


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same documents as ``a`` and ``b`` do, at most one for each document."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            tied = root != np.arange(len(nodes))
            return nodes[root[tied]], nodes[tied]
        root = new


def _select(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs that met often enough, reduced to links that tie the same families."""
    a, b, asks = unpacked(group["a"], np.int64), unpacked(group["b"], np.int64), unpacked(group["asks"], np.uint8)
    pair = mix(mix(a.view(np.uint64)) + b.view(np.uint64))
    _, first, met = np.unique(pair, return_index=True, return_counts=True)
    enough = first[met >= asks[first]]
    a, b = forest(a[enough], b[enough])
    return pd.DataFrame({"a": a, "b": b})


def _compare(percent: int):
    """All links between the sets of one block pair of each family."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in group.groupby("pair"):
            rows = rows.drop_duplicates("doc")
            sets = [np.frombuffer(raw, np.uint64) for raw in rows["grams"]]
            size = np.array([len(s) for s in sets])
            grams, at = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(at, kind="stable")
            owner = np.repeat(np.arange(len(sets)), size)[order]
            at = at[order]
            shared = np.zeros((len(sets), len(sets)))
            step = max(1, (4 << 20) // len(sets))
            for low in range(0, len(grams), step):
                span = slice(*np.searchsorted(at, [low, low + step]))
                has = np.zeros((len(sets), min(step, len(grams) - low)), np.float32)
                has[owner[span], at[span] - low] = 1
                shared += has @ has.T
            side, doc, copies = rows["side"].to_numpy(), rows["doc"].to_numpy(), rows["copies"].to_numpy()
            union = size[:, None] + size[None, :] - shared
            link = (100 * shared >= percent * union) & ((side[:, None] != side[None, :]) | (side[:, None] == 2))
            np.fill_diagonal(link, False)
            a, b = np.nonzero(np.triu(link))
            a, b = forest(doc[a], doc[b])
            out += [pd.DataFrame({"a": a, "b": b, "links": 0}), pd.DataFrame({"a": doc, "b": doc, "links": link @ copies})]
        return pd.concat(out)

    return compare


def _components(docs: DataFrame, copies: DataFrame, n: int, percent: int, block: int) -> tuple[DataFrame, DataFrame]:
    """By text (``node``, a hash) the ``root`` of its component, for texts with links; and by text the number of
    ``links`` to rows with other texts. ``copies`` counts the rows of each text."""
    parts = partitions(docs.sparkSession)
    texts = docs.where(F.length("text") > 0).select(F.xxhash64("text").alias("doc"), "text")
    common = cell_counts(texts.select("text"), lambda group: _cell(shingles(words_of(group), n, True)[0]), 1 << _CELL_BITS)
    common = np.maximum(0, common - 1 - int(common.mean())).astype(np.int32)
    lists = _lists(texts, common, n, percent, parts, block)
    met = lists.groupBy("part").applyInPandas(_meet(parts, percent), "part int, a binary, b binary, asks binary")
    families = kept(groups(met.groupBy("part").applyInPandas(_select, "a long, b long")))

    member = bit_map(families.select(F.col("node").alias("key")))
    sizes = families.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    placed = families.join(sizes, "root").join(copies, families["node"] == copies["doc"]).select("doc", "root", "members", "copies")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch[in_map(member, batch["doc"].to_numpy()) & ~batch["doc"].isin(seen)].drop_duplicates("doc")
            seen.update(batch["doc"])
            for first, group in text_groups(batch["text"].tolist()):
                grams = [own.tobytes() for own in ngram_sets(group, n)]
                yield pd.DataFrame({"doc": batch["doc"].iloc[first : first + len(group)], "grams": grams})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, at, side = _blocks(batch["root"].to_numpy().view(np.uint64), batch["doc"].to_numpy().view(np.uint64), batch["members"].to_numpy(), block)
            many = batch.iloc[at]
            yield pd.DataFrame({
                "part": np.where(many["members"] > block, key.view(np.int64), _part(key, 8 * parts)), "pair": key.view(np.int64),
                "side": side.astype(np.int32), "doc": many["doc"], "copies": many["copies"], "grams": many["grams"],
            })

    dealt = texts.mapInPandas(sets, "doc long, grams binary").join(placed, "doc").mapInPandas(
        deal, "part long, pair long, side int, doc long, copies long, grams binary"
    )
    links = kept(dealt.groupBy("part").applyInPandas(_compare(percent), "a long, b long, links long"))
    tied = groups(links.select("a", "b"))
    return tied, links.where("a = b").groupBy(F.col("a").alias("doc")).agg(F.sum("links").alias("links"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_shingles``, the size of its n-gram set,
    ``component_id``, the smallest doc_id it is tied to by links (itself included), and ``n_links``.

    Two documents link when ``100 * intersection >= percent * union``. Words are split at white space,
    A-Z in lower case. A text of fewer than ``n`` words is one n-gram; one without words, or NULL, has
    none and links with nothing. N-grams are compared by 64-bit hashes.
    """
    rows = kept(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("doc"), _set_size(n)("text").alias("n_shingles")))
    copies = rows.groupBy("doc").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    tied, links = _components(docs, copies, n, percent, block)
    first = tied.join(copies, tied["node"] == copies["doc"]).groupBy("root").agg(F.min("first_id").alias("component"))
    of_text = (
        copies.join(tied, copies["doc"] == tied["node"], "left").join(first, "root", "left")
        .join(links, "doc", "left")
        .select("doc", F.coalesce("component", "first_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    has = F.col("n_shingles") > 0
    return rows.join(of_text, "doc", "left").select(
        "doc_id", "n_shingles", F.when(has, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(has, F.col("links")).otherwise(0).cast("long").alias("n_links"),
    )


def distinct_documents(docs: DataFrame, n: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row of each component of similar documents, that with the smallest doc_id; see
    ``similar_documents``. Texts without words are never duplicates, so all their rows stay."""
    key, has_words = F.xxhash64("text"), F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    copies = docs.where(has_words).groupBy(key.alias("doc")).agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    tied, _ = _components(docs, copies, n, percent, block)
    chosen = copies.join(tied, copies["doc"] == tied["node"], "left").groupBy(F.coalesce("root", "doc")).agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "doc")).alias("best")
    ).select(F.col("best.doc").alias("_doc"), F.col("best.first_id").alias("_first"))
    worded = docs.where(has_words)
    best = worded.join(chosen, (key == chosen["_doc"]) & worded["doc_id"].eqNullSafe(chosen["_first"]), "left_semi")
    return best.dropDuplicates(["doc_id", "text"]).unionByName(docs.where(~has_words))


def _set_size(n: int):
    def size(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([len(own) for _, texts in text_groups(batch.tolist()) for own in ngram_sets(texts, n)], dtype="int64")

    return F.pandas_udf(size, "long")
