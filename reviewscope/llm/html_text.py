"""The main text of web pages.

A streaming parser turns a page into blocks of text (paragraphs, headings, list items),
each with the number of tags in it. The ratio of text to tags, smoothed over neighbouring
blocks with a Gaussian, is high in the article and low in menus and link lists; blocks
above a threshold mark where the content is. The article or main element around most of
them, or else the smallest part of the page that holds them all, is the article, and all its
blocks count, short ones too, apart from menus, adverts, forms and reader comments. These
are known by their elements and names, unless what they hold says otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from .store import read_table

#: Spread of the Gaussian, in blocks.
SMOOTHING = 1.5
#: Share of the marked text by which an article or main element is chosen.
LEAST_SHARE = 0.8

#: Characters for each tag from which on a part reads as prose, whatever it is named.
PROSE = 40

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold an article.
_PARTS = frozenset("html body main article section div td".split())
_BLOCKS = _PARTS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tr th figure figcaption hr address".split())
#: Elements without text for readers.
_SILENT = frozenset("head title script style noscript template svg math iframe object button select textarea".split())
#: Elements beside the article.
_BESIDE = frozenset("nav aside footer dialog menu".split())
_OTHER_ROLE = (r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|newsletter|subscribe|signup|paywall|popup|modal"
               r"|comments?|respond|disqus|sidebar|widget|menu|navbar|nav|navigation|breadcrumbs?|pagination|footer|share|social|related|recommended")
#: Words that often stand beside those in a name, without changing what it says.
_PLAIN = r"site|page|main|top|bottom|left|right|list|links?|items?|posts?|articles?|box|bar|block|area|section|wrap(?:per)?|container|buttons?|form|text|icons?|\d+"
_MAYBE_OTHER = re.compile(rf"(?:^|[^a-z])(?:{_OTHER_ROLE})(?:$|[^a-z])")
_SURELY_OTHER = re.compile(rf"(?:(?:{_PLAIN})[-_]+)*(?:{_OTHER_ROLE})(?:[-_]+(?:{_OTHER_ROLE}|{_PLAIN}))*")
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|respond|disqus)(?:[-_]+(?:thread|list|area|section|wrap(?:per)?|container|body|form|\d+))*(?:$|\s)")


class _Node:
    """An open or closed element: what it is, and what it holds with all that is in it."""

    __slots__ = ("beside", "chars", "core", "hidden", "kind", "parent", "silent", "tag", "tags", "within")

    def __init__(self, tag: str, parent: _Node | None, kind: str = "") -> None:
        self.tag, self.parent, self.kind = tag, parent, kind
        self.silent = tag in _SILENT or parent is not None and parent.silent
        #: Whether an article or main element, or one that stands beside them, is around.
        self.within = tag in ("article", "main") or parent is not None and parent.within
        self.beside = tag in _BESIDE or parent is not None and parent.beside
        self.chars = self.tags = self.core = 0
        self.hidden = False


def _kind(tag: str, attrs: list[tuple[str, str | None]], within: bool) -> str:
    """What the element and its names say that it is: ``comments``, ``other``, or maybe other."""
    if tag in ("html", "body", "main") or re.fullmatch("h[1-6]", tag):
        return ""  # Their names speak of the page or of the text below.
    names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
    if _COMMENTS.search(names):
        return "comments"
    if tag == "article":
        return ""
    if tag in _BESIDE or not within and (tag == "header" or "header" in names.split()) or any(map(_SURELY_OTHER.fullmatch, names.split())):
        return "other"
    return "form" if tag == "form" else "maybe" if _MAYBE_OTHER.search(names) else ""


class _Blocks(HTMLParser):
    """Collects blocks: their pieces of text with the elements that these stand in, the
    number of tags, and the element around the block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, _Node]], int, _Node]] = []
        self.pieces: list[tuple[str, _Node]] = []
        self.tags = 0
        self.nodes = [_Node("", None)]
        self.open = [self.nodes[0]]
        self.number = Counter()

    def finish_block(self) -> None:
        if self.pieces:
            self.blocks.append((self.pieces, self.tags, self.open[-1]))
        self.pieces, self.tags = [], 0

    def _close(self) -> None:
        self.number[self.open.pop().tag] -= 1

    def _count(self) -> None:
        self.tags += 1
        self.open[-1].tags += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._count()
        parts = tag in _BLOCKS or tag in _SILENT or tag in _BESIDE or tag in ("form", "header")
        if parts:
            self.finish_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID:
            return
        if tag in ("body", "main", "article"):
            # It can't be in a menu, so that one has only not been closed.
            while self.open[-1].beside or self.open[-1].silent:
                self._close()
        if tag == "h1":
            self.open[-1].core = 1
        if attrs or parts and tag not in ("p", "li", "tr"):
            self.open.append(_Node(tag, self.open[-1], _kind(tag, attrs, self.open[-1].within)))
            self.nodes.append(self.open[-1])
            self.number[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._count()
        if tag in _BLOCKS:
            self.finish_block()
        if tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        self._count()
        if tag in _BLOCKS or tag in _SILENT or tag in _BESIDE or tag in ("form", "header"):
            self.finish_block()
        if not self.number[tag]:
            return
        if tag not in _PARTS:
            # An inline element's end does not close the part around it.
            place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag or self.open[i].tag in _PARTS), 0)
            if self.open[place].tag != tag:
                return
        while self.open[-1].tag != tag:
            self._close()
        self._close()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.pieces.append((data, self.open[-1]))
            self.open[-1].chars += len(data.strip())

    def hide(self) -> None:
        """Mark the elements that are not part of the article.

        Names only raise a suspicion. What holds half of the page's text, the article or
        the main heading is a wrapper, and what has much text for its tags is prose.
        """
        for node in reversed(self.nodes[1:]):
            node.parent.chars += node.chars
            node.parent.tags += node.tags
            article = node.tag in ("article", "main") and node.kind != "comments"
            node.parent.core = max(node.parent.core, node.core, node.chars if article else 0)
        half = self.nodes[0].chars / 2
        for node in self.nodes[1:]:
            wraps = node.core >= max(half, 1) or node.kind in ("comments", "maybe", "form") and node.core > 0
            large = node.kind in ("maybe", "form") and node.chars >= half
            prose = node.kind == "maybe" and node.chars >= PROSE * node.tags
            node.hidden = node.parent.hidden or node.kind != "" and not (wraps or large or prose)


def _smoothed(values: np.ndarray) -> np.ndarray:
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weights = np.exp(-reach**2 / (2 * SMOOTHING**2))
    padded = np.pad(values, len(reach) // 2, mode="edge")
    return np.convolve(padded, weights / weights.sum(), mode="valid")


def main_text(html: str) -> str:
    """The blocks of the article in ``html``, one a line; an empty string if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    parser.hide()
    found = ((" ".join("".join(data for data, node in pieces if not node.hidden).split()), tags, node) for pieces, tags, node in parser.blocks)
    blocks = [block for block in found if block[0]]
    if not blocks:
        return ""
    sizes = np.array([len(text) for text, _, _ in blocks], dtype=float)
    ratio = _smoothed(sizes / np.array([max(1, tags) for _, tags, _ in blocks]))
    marked = sizes * (ratio >= min(ratio.std(), ratio.max()))
    total = marked.sum()
    held = dict.fromkeys(parser.nodes, 0.0)
    for (_, _, node), size in zip(blocks, marked, strict=True):
        held[node] += size
    for node in reversed(parser.nodes[1:]):
        held[node.parent] += held[node]
    # Elements are in the order in which they open, so the last one that holds enough is the smallest.
    chosen = None
    part = next((node for node in reversed(parser.nodes) if node.tag in _PARTS and held[node] >= LEAST_SHARE * total), None)
    while part is not None:
        if part.tag == "article" or part.tag == "main" and (chosen is None or chosen.tag != "article"):
            chosen = part
        part = part.parent
    if chosen is None:
        chosen = next((node for node in reversed(parser.nodes) if node.tag in _PARTS and held[node] >= total), parser.nodes[0])
    inside = {chosen}
    for node in parser.nodes[1:]:
        if node.parent in inside:
            inside.add(node)
    return "\n".join(text for text, _, node in blocks if node in inside)


def main_text_of(html: Column | str) -> Column:
    """``main_text`` of a column; an empty string for null."""
    return arrow_udf(lambda column: pa.array([main_text(value.as_py() or "") for value in column], pa.string()), StringType())(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text_of("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
