"""Main text of web pages, by wrappers learnt from each site's own pages.

A wrapper is a regular expression without alternatives over a site's markup: blocks in order, some
of them optional, some repeated, with text slots between them. It starts as the first page's markup
and is aligned with page after page: blocks that one side lacks become optional, runs of equal
blocks become repeated groups, and texts that differ become slots. Text that is the same on all of a
site's pages belongs to the template, so slots show where a site keeps its content.

Every page of every site takes part. Tasks infer partial wrappers of the pages they read; only these,
one per site and task, are shuffled and aligned with one another, so a site that holds a third of
all pages is no heavier than others.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.htmltree import Block, read_page

#: Blocks that are never part of an article, by tag and by their class, id or role.
OUTSIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus dialog footer form gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion recommended related replies "
    "reply responses search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-notice main-menu main-navigation nav-menu "
    "page-footer related-articles related-posts search-form share-buttons site-footer site-navigation".split()
)
#: Blocks that say themselves that they hold the article.
INSIDE_TAGS = ("article", "main")
INSIDE_NAMES = frozenset("article main content post entry story".split())
#: Blocks that hold the page or its article; their names tell what else there is, as in "has-sidebar".
HOLDERS = frozenset(("page", "html", "body", *INSIDE_TAGS))
#: Longest run of blocks that is looked for as a repeated group.
GROUP = 4
#: Share of a site's pages on which a text must be the same to belong to the template.
TEMPLATE = 0.9


def is_outside(tag: str, names: tuple[str, ...], within: bool = False) -> bool:
    """Whether a block is no part of an article. Only whole names count: "has-sidebar" is no sidebar. An article
    ``within`` another one may be a reader's comment, so its names count too."""
    if tag in HOLDERS and not (within and tag == "article"):
        return False
    if tag == "header":  # may hold the title
        return not {"nav", "menu"}.isdisjoint(names)
    return tag in OUTSIDE_TAGS or not OUTSIDE_NAMES.isdisjoint(names)


def _key(block: Block) -> str:
    """What blocks must share to be aligned: the tag and the first name, digits aside."""
    return " ".join([block.tag, *block.names[:1]]).translate({ord(d): None for d in "0123456789"})


def expression(block: Block, within: bool = False) -> dict:
    """A page's markup as a wrapper: key, kids, and how a block occurs (``many``, ``maybe``). A text
    has its length, the number of pages that have it, and a checksum that becomes None where texts differ."""
    kids: list[dict] = []
    within = within or block.tag == "article"
    for kid in block.kids:
        if isinstance(kid, Block):
            if not is_outside(kid.tag, kid.names, within):
                kids.append(expression(kid, within))
        else:
            kids.append({"key": "#", "chars": len(kid), "pages": 1, "same": zlib.crc32(kid.encode("utf-8", "replace"))})
        _fold(kids)
    return {"key": _key(block), "kids": kids}


def _fold(kids: list[dict]) -> None:
    """Makes one repeated group of the last blocks if they repeat the ones before them."""
    for n in range(1, GROUP + 1):
        last = kids[-n:]
        if len(kids) > n and kids[-n - 1]["key"] == "()" and [k["key"] for k in kids[-n - 1]["kids"]] == [k["key"] for k in last]:
            group = kids[-n - 1]
            group["kids"] = [align(a, b, True) for a, b in zip(group["kids"], last)]
            del kids[-n:]
            return
        if len(kids) >= 2 * n and [k["key"] for k in kids[-2 * n : -n]] == [k["key"] for k in last]:
            merged = [align(a, b, True) for a, b in zip(kids[-2 * n : -n], last)]
            kids[-2 * n :] = [merged[0] | {"many": True}] if n == 1 else [{"key": "()", "kids": merged, "many": True}]
            return


def align(a: dict, b: dict, one_page: bool = False) -> dict:
    """The wrapper that both ``a`` and ``b`` (of the same key) are instances of; ``one_page`` if both are parts of one page."""
    out = {"key": a["key"]} | {flag: True for flag in ("many", "maybe") if a.get(flag) or b.get(flag)}
    if a["key"] == "#":
        same = a["same"] if a["same"] == b["same"] else None
        pages = max(a["pages"], b["pages"]) if one_page else a["pages"] + b["pages"]
        return out | {"chars": a["chars"] + b["chars"], "pages": pages, "same": same}
    kids, at = [], 0
    places: dict[str, list[int]] = {}
    for i, kid in enumerate(a["kids"]):
        places.setdefault(kid["key"], []).append(i)
    for kid in b["kids"]:
        match = next((i for i in places.get(kid["key"], ()) if i >= at), None)
        if match is None:
            kids.append(kid | {"maybe": True})
        else:
            kids += [k | {"maybe": True} for k in a["kids"][at:match]]
            kids.append(align(a["kids"][match], kid, one_page))
            at = match + 1
    return out | {"kids": kids + [k | {"maybe": True} for k in a["kids"][at:]]}


def _mass(wrapper: dict, template: float) -> int:
    """Characters of all texts but those that are the same on ``template`` pages or more."""
    if wrapper["key"] == "#":
        return 0 if wrapper["same"] is not None and wrapper["pages"] >= template else wrapper["chars"]
    return sum(_mass(kid, template) for kid in wrapper["kids"])


def _blocks(wrapper: dict) -> list[dict]:
    return [k for kid in wrapper["kids"] for k in (kid["kids"] if kid["key"] == "()" else [kid]) if k["key"] != "#"]


def _article_path(wrapper: dict) -> list[str]:
    """Keys down to the marked-up article with the most text; none if no block is marked up as one. ``main``
    counts as one, but gives way to an article in it that has half of its text."""
    best, most = [], 0
    open_blocks = [(block, [block["key"]]) for block in _blocks(wrapper)]
    while open_blocks:
        block, path = open_blocks.pop()
        tag = block["key"].split()[0]
        mass = _mass(block, math.inf) * (2 if tag == "article" else 1)
        if tag in INSIDE_TAGS and mass > most:
            best, most = path, mass
        if tag != "article":
            open_blocks += [(kid, [*path, kid["key"]]) for kid in _blocks(block)]
    return best


def content_path(wrapper: dict, pages: int) -> list[str]:
    """Keys from the page down to the block that holds the site's content: its marked-up article or else the lowest
    block that has all text outside the template, or one above it that names itself an article. Where most
    text is the same on all pages, they are copies of one another, and no text is taken for template."""
    if marked := _article_path(wrapper):
        return marked
    template = max(2, TEMPLATE * pages)
    if 2 * _mass(wrapper, template) < _mass(wrapper, math.inf):
        template = math.inf
    path, at, whole = [], wrapper, _mass(wrapper, template)
    while True:
        best = next((k for k in _blocks(at) if _mass(k, template) == whole), None)
        if not whole or best is None:
            return path
        path.append(best["key"])
        tag, *names = best["key"].split()
        if tag not in HOLDERS and not INSIDE_NAMES.isdisjoint("-".join(names).replace("_", "-").split("-")):
            return path
        at = best


def site_of(url: Column) -> Column:
    """Host name of an address, in lower case; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))


def site_wrappers(pages: DataFrame) -> DataFrame:
    """site, wrapper (JSON) and number of pages, from ``pages`` (url, html)."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[dict, int]] = {}
        for batch in batches:
            for site, html in zip(batch["site"], batch["html"]):
                _add(found, site, expression(read_page(html)), 1)
        yield _rows(found)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, tuple[dict, int]] = {}
        for row in group.itertuples():
            _add(found, row.site, json.loads(row.wrapper), row.pages)
        return _rows(found)

    schema = "site string, wrapper string, pages long"
    filled = pages.where(F.length("html") > 0).select(site_of(F.col("url")).alias("site"), "html")
    return filled.mapInPandas(infer, schema).groupBy("site").applyInPandas(join, schema)


def _add(found: dict[str, tuple[dict, int]], site: str, wrapper: dict, pages: int) -> None:
    known, n = found.get(site, (None, 0))
    found[site] = (align(known, wrapper) if known else wrapper, n + pages)


def _rows(found: dict[str, tuple[dict, int]]) -> pd.DataFrame:
    return pd.DataFrame([(s, json.dumps(w), n) for s, (w, n) in found.items()], columns=["site", "wrapper", "pages"])


def _texts(block: Block, out: list[str], within: bool = False) -> list[str]:
    within = within or block.tag == "article"
    for kid in block.kids:
        if not isinstance(kid, Block):
            out.append(kid)
        elif not is_outside(kid.tag, kid.names, within):
            _texts(kid, out, within)
    return out


def main_text(html: str, path: list[str]) -> str:
    """Text of the blocks that ``path`` leads to, without what never belongs to an article. A page that
    lacks a block of the path gives the text below the last one it has."""
    at = [read_page(html)]
    for key in path:
        below = [kid for block in at for kid in block.kids if isinstance(kid, Block) and _key(kid) == key]
        if not below:
            break
        at = below
    return " ".join(text for block in at for text in _texts(block, []))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every page. NULL or empty html gives an empty text; pages
    without a usable url are one site. Blocks are joined in page order by one space."""

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [json.dumps(content_path(json.loads(w), n)) for w, n in zip(batch["wrapper"], batch["pages"])]
            yield pd.DataFrame({"site": batch["site"], "path": found})

    def read(html: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in html:
            yield pd.Series([main_text(h, json.loads(p)) if h else "" for h, p in zip(texts, found)], dtype=object)

    known = site_wrappers(pages).mapInPandas(paths, "site string, path string")
    rows = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site")).join(known, "site", "left")
    text = F.pandas_udf(read, "string")(F.coalesce("html", F.lit("")), F.coalesce("path", F.lit("[]")))
    return rows.select("page_id", "url", text.alias("text"))
