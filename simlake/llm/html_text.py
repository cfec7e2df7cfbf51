"""Main text of web pages by minimum-cut labelling.

A page becomes a row of text blocks.  Evidence for content and for boilerplate (where the
block stands, its links, length and punctuation) gives the capacities from each block to the
two terminals; neighbours in the text and in the document tree are tied by smoothness edges.
The minimum cut separates content from boilerplate at the least total cost.
"""

from __future__ import annotations

import bisect
import html
import re
from collections import deque

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|title|svg|math|iframe|object|button)\b"
    r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*(?:\"[^\"]*|'[^']*|)"
                     r"display\s*:\s*none)", re.I)
_QUOTED = re.compile(r"(?<!style=)(?<!hidden=)(?:\"[^\"]*\"|'[^']*')", re.I)
# What a page's text begins with; a form around it holds the page and not only fields.
_TITLED = re.compile(r"<(?:article|main|h1)\b", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that do not interrupt a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Inline elements that can hold something else than a part of the sentence around them.
INSERTED = frozenset("a ins label small span".split())
CELLS = frozenset(["td", "th"])
# Parts of a table and the open parts of the same table that they end.
ENDS = {"td": CELLS, "th": CELLS, "tr": CELLS | {"tr"}}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and names in class, id or role, that mark their text as boilerplate or as content.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disclaimer disqus footer form gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pagination popup promo promotion "
    "promoted related reply replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar widget widgets".split())
# Words that leave a name's meaning: "site-footer" is a footer, but "has-sidebar" is no sidebar.
PLAIN_WORDS = frozenset("area article block bottom box entry item list main page post section site slot top".split())
# Boilerplate that consists of articles itself.
REPLY_WORDS = frozenset("comment comments disqus related replies reply respond".split())
MAIN = frozenset(["article", "main"])
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())

# Capacities: where a block stands outweighs its form, and its form outweighs one neighbour.
PLACE, FORM, NEAR, SIBLING = 60, 10, 4, 2


class Block:
    """A run of text without a block element inside."""

    __slots__ = ("parts", "linked", "place", "parent", "title")

    def __init__(self, element: str, place: int, parent: int):
        self.parts: list[str] = []
        self.linked, self.place, self.parent, self.title = 0, place, parent, element in ("h1", "h2")


def _place(name: str, rest: str, above: int) -> int:
    """1 in content, 0 unknown, below 0 in boilerplate.

    -1 stands for a wrapper that only its names mark: an article or main element inside is content
    again.  -2 is boilerplate with all that it holds, as is any boilerplate inside content.
    """
    if above < -1 or name in ASIDE or rest and _HIDDEN.search(_QUOTED.sub("", rest)):
        return -2
    if name in ("html", "body"):
        return above
    names = [set(_WORD.findall(x)) for found in _NAMES.findall(rest) for x in "".join(found).lower().split()] if rest else []
    marks = [x for x in names if x & ASIDE_WORDS]
    aside = [x for x in marks if x <= ASIDE_WORDS | PLAIN_WORDS]
    if name in MAIN:
        return -2 if above < 0 and any(x & REPLY_WORDS for x in aside) else 1
    if aside:
        return -2 if above > 0 or any(x & REPLY_WORDS for x in aside) else -1
    return 1 if above == 0 and any(x & MAIN_WORDS for x in names if x not in marks) else above


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order."""
    out: list[Block] = []
    open_now: list[tuple[str, int, int]] = [("", 0, 0)]  # element, place, number
    block, links, number, at = None, 0, 0, 0
    skipped: list[str] = []  # open inline elements from a marked one on: their text is left out
    titles = [x.start() for x in _TITLED.finditer(page)] if "<form" in page.lower() else []

    def add(text: str) -> None:
        nonlocal block
        if skipped:
            return
        if block is None:
            if not text.strip():
                return
            block = Block(*open_now[-1])
            out.append(block)
        block.parts.append(text)
        if links:
            block.linked += len(text)

    def holds_page(start: int) -> bool:
        """Whether a form that opens here has the page's title or article inside."""
        first = bisect.bisect(titles, start)
        return first < len(titles) and page.lower().find("</form", start, titles[first]) < 0

    for match in _TOKEN.finditer(page):
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                add(" ")
            elif name in VOID:
                continue
            elif skipped:
                if not match[2]:
                    skipped.append(name)
                elif name in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(name):]
            elif not match[2] and match[4] and name in INSERTED and _place(name, match[4], 0) < 0:
                skipped.append(name)
            elif name == "a":
                links = 0 if match[2] else 1
            continue
        skipped.clear()  # no inline element reaches beyond a block
        above = open_now[-1][1]
        if name in CELLS:
            add(" ")
        else:
            block = None
        if match[2]:
            for depth in range(len(open_now) - 1, 0, -1):
                if open_now[depth][0] == name:
                    del open_now[depth:]
                    break
        elif name not in VOID:
            if open_now[-1][0] == "p" or name in ("li", "dt", "dd", "option") and open_now[-1][0] == name:
                open_now.pop()  # a new block element ends an open paragraph
            for depth in range(len(open_now) - 1, 0, -1) if name in ENDS else ():
                if open_now[depth][0] == "table":
                    break
                if open_now[depth][0] in ENDS[name]:
                    del open_now[depth:]
            inside = open_now[-1]
            if name == "form" and holds_page(match.end()):
                open_now.append((name, inside[1], inside[2]))
                continue
            place = _place(name, match[4], inside[1])
            if name in CELLS and place == inside[1]:
                open_now.append((name, place, inside[2]))  # the cells of a row are one block
                continue
            number += 1
            open_now.append((name, place, number))
        if open_now[-1][1] != above:
            block = None
    if at < len(page):
        add(page[at:])
    return out


def costs(block: Block, text: str) -> tuple[int, int]:
    """Capacities towards content and towards boilerplate."""
    content = FORM * (120 if block.title else min(len(text), 120)) // 120 + (FORM // 2 if text[-1:] in ".!?…\"»”" else 0)
    other = FORM // 2 + 2 * FORM * min(block.linked, len(text)) // len(text)
    return content + PLACE * (block.place > 0), other + PLACE * (block.place < 0)


def content_side(capacities: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the content terminal in a minimum cut.

    ``capacities`` are those from the content terminal and to the boilerplate terminal,
    ``edges`` are undirected (node, node, capacity).  Every surplus is sent to the nearest nodes
    that lack capacity.  Once none can be reached, all that was searched stays with content and is
    never searched again, so a long page takes time in proportion to its blocks.
    """
    spare = [a - b for a, b in capacities]  # the direct flow through each node is sent already
    near: list[dict[int, int]] = [{} for _ in spare]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    content = [False] * len(spare)
    for source in range(len(spare)):
        while spare[source] > 0 and not content[source]:
            before, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in near[node].items():
                    if capacity > 0 and other not in before and not content[other]:
                        before[other] = node
                        if spare[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in before:
                    content[node] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(before[path[-1]])
            flow = min(-spare[end], spare[source], *(near[b][a] for a, b in zip(path, path[1:])))
            spare[end] += flow
            spare[source] -= flow
            for a, b in zip(path, path[1:]):
                near[b][a] -= flow
                near[a][b] += flow
    return content


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty for a null page or one without content."""
    found = [(b, " ".join(html.unescape("".join(b.parts)).split())) for b in blocks(page or "")]
    found = [x for x in found if x[1]]
    edges, last = [], {}
    for i, (block, _) in enumerate(found):
        if i:
            edges.append((i - 1, i, NEAR))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    side = content_side([costs(*x) for x in found], edges)
    return "\n".join(text for (_, text), inside in zip(found, side) if inside)


def extracted(page: Column) -> Column:
    """The main text of each page."""
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in pages], dtype=object)
    return run(page)
