"""Extract the main text of web pages.

A page is cut into blocks of text. Boosted trees judge each block by its tags, the names
of the elements around it, its links and its words. Their log odds are the capacities to
the two ends of a flow network; blocks that follow each other and blocks in one element
are joined by smoothness edges. The minimum cut separates the article from menus,
headers, footers, sidebars, notices, adverts, forms and reader comments.

The trees learn from pages that ``example_pages`` composes in many layouts.
"""

from __future__ import annotations

import functools
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.boosted_trees import BoostedTrees
from pesoflow.llm.min_cut import min_cut_labels

# Elements whose content is never text of the page.
_RAW = {"script", "style", "template", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
_DROPPED = _RAW | {"head", "select", "datalist", "annotation", "annotation-xml"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Formulas run on in their sentence.
_INLINE |= {"math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "mstyle", "mpadded", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd"}
# An open element on the left ends when one on the right starts.
_ENDS = {"p": {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "aside", "nav", "header", "footer", "main", "form", "blockquote", "pre", "hr", "figure", "address", "fieldset", "details"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}

_MAIN_TAGS = {"article", "main"}
_SIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "fieldset", "address"}
# Words in class, id, role and aria-label.
_MAIN_NAMES = {"article", "content", "post", "entry", "story", "main", "text", "body", "prose", "blog"}
_SIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion", "sidebar", "side", "aside", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "foot", "header", "masthead", "topbar", "toolbar", "comment", "comments", "respond", "reply", "replies", "discussion", "disqus", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "related", "recommended", "recommendations", "more", "trending", "popular", "share", "sharing", "social", "follow", "subscribe", "subscription", "newsletter", "signup", "login", "search", "form", "widget", "widgets", "tags", "pagination", "pager", "copyright", "legal", "disclaimer", "hidden", "skip", "complementary", "contentinfo", "outbrain", "taboola"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = " \t\n\r\f\v"


@dataclass
class Block:
    """A run of text without a block border, and the elements around it."""

    text: str
    linked: int  # characters inside links
    tag: str  # of the block element that it lies in
    parent: int | None  # number of the block element around that one
    nearest: int  # kind of the innermost element with one: 1 names an article, -1 something beside it
    lowest: int  # of all elements around
    highest: int


@dataclass
class _Open:
    """An open element, and what is known of all elements around its content.

    Each keeps this for itself, so that deeply nested pages take no longer.
    """

    tag: str = ""
    number: int | None = None  # of the innermost block element
    at: int = -1  # its place among the open elements
    block_tag: str = ""
    parent: int | None = None
    nearest: int = 0
    lowest: int = 1
    highest: int = -1
    dropped: bool = False
    linked: bool = False
    main: bool = False


@dataclass
class _Page:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    count: int = 0
    tags: Counter = field(default_factory=Counter)  # of the open elements

    def inside(self) -> _Open:
        return self.stack[-1] if self.stack else _Open()

    def close(self, at: int) -> None:
        """End the open elements from a place on."""
        self.tags.subtract(e.tag for e in self.stack[at:])
        del self.stack[at:]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            e = self.inside()
            kinds = (e.lowest, e.highest) if e.at >= 0 else (0, 0)
            self.blocks.append(Block(text, self.linked, e.block_tag, e.parent, e.nearest, *kinds))
        self.parts, self.linked = [], 0

    def text(self, raw: str) -> None:
        if raw and not self.inside().dropped:
            text = unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            if self.inside().linked:
                self.linked += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        while self.stack and tag in _ENDS.get(self.stack[-1].tag, ()):
            self.end_block()
            self.close(len(self.stack) - 1)
        # A paragraph also ends where inline elements in it were left open.
        if tag in _ENDS["p"] and self.inside().block_tag == "p":
            self.close(self.inside().at)
        if tag in _VOID:
            return
        around = self.inside()
        self.count += 1
        dropped = around.dropped or tag in _DROPPED or bool(attributes and _HIDDEN.search(attributes))
        new = replace(around, tag=tag, dropped=dropped, linked=around.linked or tag == "a", main=around.main or tag in _MAIN_TAGS)
        if tag not in _INLINE:
            kind = _kind(tag, attributes, around.main)
            new.number, new.at, new.block_tag, new.parent = self.count, len(self.stack), tag, around.number
            new.nearest, new.lowest, new.highest = kind or around.nearest, min(kind, around.lowest), max(kind, around.highest)
        self.stack.append(new)
        self.tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if self.tags[tag] > 0:
            self.close(next(k for k in range(len(self.stack) - 1, -1, -1) if self.stack[k].tag == tag))


def _kind(tag: str, attributes: str, in_main: bool) -> int:
    if tag in _SIDE_TAGS or tag == "header" and not in_main:
        return -1
    if tag in ("body", "html"):
        return 0
    names = {w for m in _NAMES.finditer(attributes) for w in _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())} if attributes else set()
    if names & _SIDE_NAMES:
        return -1
    return 1 if tag in _MAIN_TAGS or names & _MAIN_NAMES else 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; broken markup is read as browsers do."""
    page, at, size = _Page(), 0, len(html)
    while at < size:
        begin = html.find("<", at)
        if begin < 0:
            break
        found = _TOKEN.match(html, begin)
        if not found:  # a lone "<" is text
            page.text(html[at : begin + 1])
            at = begin + 1
            continue
        page.text(html[at:begin])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag or html[at - 1] != ">":  # a comment, or a tag that the page's end cuts off
            continue
        if found[1] or found[4]:
            page.end(tag)
            continue
        page.start(tag, found[3] or found[6] or "")
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = close.end() if close else size
            page.end(tag)
    page.text(html[at:])
    page.end_block()
    return page.blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Numbers that describe each block of a page."""
    longest = max((len(b.text) for b in blocks), default=1)
    out = []
    for b in blocks:
        words = b.text.count(" ") + 1
        stops = sum(b.text.count(c) for c in ".!?,;:")
        out.append(
            [
                float(b.nearest),
                float(b.lowest),
                float(b.highest),
                min(1.0, b.linked / len(b.text)),
                math.log(len(b.text)),
                len(b.text) / longest,
                stops / words,
                float(b.text[-1] in ".!?:\"'"),
                float(b.tag in ("h1", "h2", "h3", "h4", "h5", "h6")),
                float(b.tag in ("li", "td", "th", "dt", "dd")),
                float(b.tag in ("p", "blockquote", "pre")),
                float("©" in b.text or "copyright" in b.text.lower()),
            ]
        )
    return out


class PageModel:
    """Judges blocks and cuts pages; see the module's description."""

    #: Weights of edges between neighbours in one element, other neighbours, and a block and its element.
    SAME, NEXT, AROUND = 0.6, 0.1, 0.3

    def __init__(self, trees: BoostedTrees):
        self._trees = trees

    @classmethod
    def trained(cls, pages: int = 500) -> PageModel:
        rows, labels = [], []
        for html, kept in example_pages(pages):
            blocks = page_blocks(html)
            rows += block_features(blocks)
            labels += [float(b.text in kept) for b in blocks]
        return cls(BoostedTrees(rounds=30).fit(np.array(rows), np.array(labels)))

    def main_blocks(self, html: str) -> list[str]:
        """Texts of the blocks on the article's side of the minimum cut."""
        blocks = page_blocks(html)
        if not blocks:
            return []
        p = [min(max(self._trees.probability(x), 1e-4), 1 - 1e-4) for x in block_features(blocks)]
        yes, no = [-math.log(x) for x in p], [-math.log(1 - x) for x in p]
        edges = [(i, i + 1, self.SAME if a.parent == b.parent else self.NEXT) for i, (a, b) in enumerate(pairwise(blocks))]
        nodes: dict[int, int] = {}
        for i, b in enumerate(blocks):
            if b.parent is not None:
                node = nodes.setdefault(b.parent, len(blocks) + len(nodes))
                edges.append((i, node, self.AROUND))
        free = [0.0] * len(nodes)
        labels = min_cut_labels(yes + free, no + free, edges)
        return [b.text for b, keep in zip(blocks, labels, strict=False) if keep]

    def text(self, html: str | None) -> str:
        """The article's blocks joined by spaces; empty if there is none."""
        return " ".join(self.main_blocks(html or ""))


def example_pages(n: int, seed: int = 11) -> Iterator[tuple[str, set[str]]]:
    """Pages in mixed layouts and the texts of their article; all made up."""
    rng = random.Random(seed)
    pick, chance = rng.choice, lambda p: rng.random() < p
    parts = ["al", "ber", "cen", "do", "es", "fen", "gor", "hin", "in", "jo", "kal", "le", "mar", "no", "or", "pel", "qui", "ros", "su", "ten", "ur", "ve"]

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def prose(low: int, high: int) -> str:
        return " ".join(f"{words(2, 12)}{pick(['.', '.', '?', ', ' + words(2, 6) + '.'])}".capitalize() for _ in range(rng.randint(low, high)))

    def links(count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{words(1, 1)}">{words(1, 5)}</a></li>' for _ in range(count)) + "</ul>"

    def wrap(tag: str, names: list[str], inner: str, semantic: bool, named: bool) -> str:
        tag = tag if semantic else "div"
        mark = f' {pick(["class", "id"])}="{pick(names)}"' if named else ""
        return f"<{tag}{mark}>{inner}</{tag}>"

    for _ in range(n):
        semantic, named = chance(0.6), chance(0.7)
        kept: set[str] = set()

        def keep(text: str, kept: set[str] = kept) -> str:
            kept.add(text)
            return text

        body = f"<h1>{keep(words(3, 10))}</h1>"
        for _ in range(rng.randint(1, 9)):
            roll = rng.random()
            if roll < 0.12:
                body += f"<h2>{keep(words(1, 6))}</h2>"
            elif roll < 0.2:
                body += "<ul>" + "".join(f"<li>{keep(prose(1, 1))}</li>" for _ in range(rng.randint(2, 4))) + "</ul>"
            else:
                body += f"<p>{keep(prose(1, pick([1, 3, 8])))}</p>"
            if chance(0.07):
                body += wrap("aside", ["ad", "related-posts", "promo-box", "newsletter"], f"<p>{prose(1, 2)}</p>", semantic, True)
        remarks = "".join(f"<div><b>{words(1, 2)}</b><p>{prose(1, 3)}</p></div>" for _ in range(rng.randint(1, 4)))
        remarks = wrap("section", ["comments", "comment-list", "discussion", "replies"], f"<h3>{words(1, 2)}</h3>{remarks}", semantic, True) if chance(0.4) else ""
        inside = chance(0.3)
        main = wrap(pick(["article", "main"]), ["content", "post-body", "entry", "story"], body + remarks * inside, semantic, named) + remarks * (not inside)
        before = [
            wrap("header", ["header", "masthead", "top"], f"<p>{words(1, 3)}</p><p>{words(3, 8)}</p>", semantic, named),
            wrap("nav", ["menu", "nav", "navbar"], links(rng.randint(3, 9)), semantic, named),
            wrap("div", ["notice", "cookie-consent", "alert", "banner"], prose(1, 3), semantic, True),
            wrap("div", ["ad", "ads", "advert", "sponsored"], prose(1, 2), semantic, True),
        ]
        after = [
            wrap("aside", ["sidebar", "widget", "related"], f"<h3>{words(1, 3)}</h3>{links(rng.randint(2, 6))}<p>{prose(1, 2)}</p>", semantic, named or chance(0.7)),
            wrap("form", ["newsletter", "search-form", "signup"], f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>", semantic, named),
            wrap("div", ["ad", "promo"], prose(1, 1), semantic, True),
        ]
        sides = [x for x in before if chance(0.5)], [x for x in after if chance(0.4)]
        foot = wrap("footer", ["footer", "copyright"], f"<p>&copy; {words(1, 3)} &middot; {prose(1, 1)}</p>", semantic, named)
        yield f"<html><body>{''.join(sides[0])}{main}{''.join(sides[1])}{foot}</body></html>", kept


@functools.cache
def default_model() -> PageModel:
    """The model with its standard training; it is fitted once a process."""
    return PageModel.trained()


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text", model: PageModel | None = None) -> DataFrame:
    """Add the main text of each page.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by one space in page order. Missing and empty pages, and pages
    without an article, have an empty text. All rows and other columns stay; a column
    with the new name is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(into, extract(pages[html]))
