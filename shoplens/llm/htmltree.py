"""A forgiving HTML reader: the page as a tree of blocks and texts.

Inline markup, comments, scripts, styles and controls never reach the tree. Missing end tags are closed
as browsers do for paragraphs, list items and table parts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|math|iframe|object|select|textarea|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content; of these only ``br`` and ``hr`` part the text around them.
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end when a sibling of the listed kinds begins.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
DEPTH = 200


@dataclass
class Block:
    """An element with its names (class, id and role words) and its blocks and texts in order.
    Texts are strings with character references decoded."""

    tag: str
    names: tuple[str, ...] = ()
    kids: list = field(default_factory=list)


def read_page(html: str) -> Block:
    """The tree of ``html``. Beyond ``DEPTH`` levels, elements lose their nesting but no text."""
    root = Block("page")
    path, text, at = [root], [], 0

    def flush() -> None:
        if joined := " ".join(unescape("".join(text)).split()):
            path[-1].kids.append(joined)
        text.clear()

    for found in [*_MARKUP.finditer(html), None]:
        text.append(html[at : found.start()] if found else html[at:])
        if not found:
            break
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        closing = bool(found[2] or found[5])
        if found[1] or tag in ("br", "hr"):
            flush()
        if not tag or tag in INLINE or tag in EMPTY:
            continue
        flush()
        if closing:
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
            continue
        if path[-1].tag == "p" or path[-1].tag in _ENDS.get(tag, ()):
            path.pop()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4] or found[7] or ""))
        block = Block(tag, tuple(names.lower().split()))
        path[-1].kids.append(block)
        if len(path) < DEPTH:
            path.append(block)
    flush()
    return root
