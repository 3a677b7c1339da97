"""The main text of web pages, found by composite text density.

Every element gets its characters per tag, lowered where the characters stand in links. The element
whose children's densities sum highest holds the article. The smallest density on the way from it up to
the body is the threshold that neighbouring parts must reach to belong to the article as well. Elements
that never hold article text (scripts, forms, menus and so on) are left out first, and so are parts inside
the article that carry the name of an advert, a notice, comments or the like. Names that may as well be a
topic, such as "related", only lower an element's density.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE_FORMAT = set("a b big code em font i s small span strong sub sup u".split())
SKIPPED = set(
    "aside audio button canvas dialog embed footer form head iframe input menu nav noscript object script select style "
    "svg template textarea title video".split()
)
#: Whole names in class, id or role that mark parts around an article.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookie-banner cookie-consent cookie-notice cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted recommended related related-articles related-posts reply replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that a section of the article may carry as well.
UNSURE_NAMES = {"related", "search"}
NAMED_WEIGHT = 0.1
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {
    "p": BLOCKS - {"body", "html"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "head": {"body"},
}
#: Which open elements a start tag may end.
ENDED_BY = {tag: {open_tag for open_tag, ends in ENDS.items() if tag in ends} for tag in BLOCKS}
MAX_DEPTH = 512  # as in browsers; deeper elements become neighbours
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


class Element:
    __slots__ = ("tag", "parent", "parts", "named", "unsure", "skipped", "weight", "chars", "tags", "link_chars", "link_tags", "density", "spread")

    def __init__(self, tag: str, parent: Element | None, names: set[str] | frozenset[str] = frozenset(), skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.named, self.unsure = bool(names), names <= UNSURE_NAMES
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.spread = 0.0
        self.weight = 1.0


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing what its author left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.open = Counter(["html"])

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "html" or tag == "body" and self.open["body"]:
            return
        for element in self._open() if any(self.open[t] for t in ENDED_BY.get(tag, ())) else ():
            if tag in ENDS.get(element.tag, ()):
                self._close(element)
            elif tag in SCOPES.get(tag, ()) or element.tag in SCOPES.get(tag, ("body",)) or element.tag in ("div", "article", "section"):
                break
        names, hidden = set(), False
        if attributes and tag != "a":
            values = dict(attributes)
            if tag not in HEADINGS:
                names = SKIPPED_NAMES.intersection(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().split())
            hidden = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style") or "") is not None
        element = Element(tag, self.at, names, hidden or tag in SKIPPED)
        self.at.parts.append(element)
        self.elements.append(element)
        if tag not in VOID and (self.open.total() < MAX_DEPTH or element.named or element.skipped):
            self.at = element
            self.open[tag] += 1

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed, and counting them takes time

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # browsers ignore the slash, but for void elements

    def handle_endtag(self, tag: str) -> None:
        for element in self._open() if self.open[tag] else ():
            if element.tag == tag and element.parent:
                self._close(element)
                return
            if tag in INLINE_FORMAT and element.tag in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _close(self, element: Element) -> None:
        """Close an open element and all that are open inside it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _open(self):
        element = self.at
        while element:
            yield element
            element = element.parent


def _measure(elements: list[Element]) -> None:
    """Characters, tags and their linked shares of every element, then its density and that of its children in sum."""
    keeps = set()
    for e in reversed(elements):
        if e.tag in ("article", "main", "h1") or id(e) in keeps:
            keeps.add(id(e.parent))
            e.named = False  # a name like "with-sidebar" on what surrounds the article says nothing
    for e in elements:
        inside = e.parent is not None and e.parent.tag in ("article", "main", "section")
        e.skipped = e.skipped or (e.tag == "header" and not inside) or (e.parent is not None and e.parent.skipped)
        e.weight = NAMED_WEIGHT if e.named else e.parent.weight if e.parent else 1.0
    for e in reversed(elements):
        if e.skipped:
            continue
        e.chars += sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent and not e.named:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for e in reversed(elements):
        if e.skipped or not e.chars:
            continue
        tags, link_chars, link_tags = max(1, e.tags), max(1, e.link_chars), max(1, e.link_tags)
        base = math.log(e.chars / max(1, e.chars - e.link_chars) * e.link_chars + linked * e.chars + math.e)
        e.density = e.weight * e.chars / tags * max(0.0, math.log(e.chars / link_chars * tags / link_tags + 1) / math.log(base + 1))
        if e.parent and not e.named:
            e.parent.spread += e.density


def _choose(elements: list[Element]) -> Element:
    """The element to read: the one of the highest sum, widened to dense neighbours and to its article."""
    best = max((e for e in elements if not e.skipped), key=lambda e: e.spread, default=elements[0])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for element in path:
        element.named = False  # whatever its name, it holds the article
    for element in reversed(path):
        if element.tag in ("article", "main"):
            return element
    threshold = min(e.density for e in path)
    for below, element in reversed(list(zip(path, path[1:]))):
        if any(isinstance(p, Element) and p is not below and not p.skipped and p.density >= threshold for p in element.parts):
            return element
    return best


def extract_main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; white space inside a block is one space."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _measure(builder.elements)
    blocks, words = [], []

    def finish() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append(text)
        words.clear()

    article = _choose(builder.elements)
    marked = article.tag in ("article", "main")
    todo: list[Element | str | None] = [article]
    while todo:
        part = todo.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            words.append(part)
        elif part.tag == "br":
            words.append(" ")
        elif not part.skipped and (not part.named or part.unsure and (marked or part.density >= article.density)):
            if part.tag in BLOCKS:
                finish()
                todo.append(None)
            todo.extend(reversed(part.parts))
    finish()
    return "\n\n".join(blocks)


@F.pandas_udf(StringType())
def main_text(html: pd.Series) -> pd.Series:
    return html.map(extract_main_text)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with main_text in place of the markup; empty for null, empty or textless pages.

    Pages are read one by one, so repeated rows and keys do not matter. An input column named main_text
    is replaced.
    """
    return pages.withColumn("main_text", main_text(F.coalesce(F.col(f"`{html}`"), F.lit("")))).drop(*[html] * (html != "main_text"))
