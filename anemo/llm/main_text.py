"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of its characters that are links. Running text has long stretches without
tags or links; menus and lists of links do not. The element whose children have
the greatest densities in sum holds the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its name and attributes, or a declaration; each may end with the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S+)))?""")

#: Elements whose content is plain characters up to their end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noembed", "xmp")}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that never hold text of an article, and those that stand around one.
SKIPPED = frozenset("title script style noscript template button select textarea iframe object svg canvas dialog menu".split())
SIDES = frozenset("nav footer aside".split())

#: Elements that keep their text apart from the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: An opening tag ends an open element of these names (a paragraph ends at any block).
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Class and id words of elements around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form".split())

#: How many times more text than all the rest of the page makes an element with such a name or role hold the article.
#: Readers may write more than the author, so comments need more.
NAMED, COMMENTED, NEVER = 1, 10, math.inf

SPACE = re.compile(r"[\x20\x09-\x0D]+")


class Element:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "side")

    def __init__(self, tag: str, parent: Element | None, side: float | None = None) -> None:
        self.tag, self.parent, self.side = tag, parent, side
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class PageParser:
    """Builds the element tree of a page and marks what seems to surround an article."""

    def __init__(self, html: str) -> None:
        self.root = self.at = Element("body", None)
        self.skipped: list[str] = []
        begin = 0
        while found := MARKUP.search(html, begin):
            self.text(html[begin : found.start()])
            begin = found.end()
            tag = (found["tag"] or "").lower()
            if found["end"]:
                self.end(tag)
            elif tag:
                self.start(tag, found["attrs"])
                if tag in RAW:
                    end = RAW[tag].search(html, begin)
                    begin = end.start() if end else len(html)
        self.text(html[begin:])

    def start(self, tag: str, attrs: str) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            ends = ENDS.get(tag, set())
            self.close({"p"} | ends, within=BLOCKS - {"p"} - ends)
        if tag in SKIPPED:
            self.skipped.append(tag)
            self.at.children.append(Element("hr", self.at))
            return
        element = Element(tag, self.at, None if tag in VOID else self.side_of(tag, attrs))
        self.at.children.append(element)
        if tag not in VOID:
            self.at = element

    def end(self, tag: str) -> None:
        if not self.skipped:
            self.close({tag}, within=frozenset() if tag in BLOCKS else BLOCKS)
        elif tag in self.skipped:
            while self.skipped.pop() != tag:
                pass
        elif tag in ("body", "html"):
            self.skipped.clear()

    def text(self, data: str) -> None:
        if data and not self.skipped:
            self.at.children.append(unescape(data))

    def close(self, tags: set[str], within: frozenset[str]) -> None:
        """Leave the innermost open element of ``tags``, unless an element of ``within`` lies between."""
        found = self.at
        while found is not self.root and found.tag not in tags:
            if found.tag in within:
                return
            found = found.parent
        if found is not self.root:
            self.at = found.parent

    def side_of(self, tag: str, attrs: str) -> float | None:
        """How much more text than the rest of the page the element needs to count as the article's; None if it stands around nothing."""
        found = {x[0].lower(): x[1] or x[2] or x[3] for x in ATTRIBUTE.findall(attrs)} if attrs else {}
        if tag in SIDES or "hidden" in found or (tag == "header" and not self.inside_article()):
            return NEVER
        if tag in ("article", "main"):
            return None
        names = f"{found.get('class', '')} {found.get('id', '')}"
        if REPLIES.search(names):
            return COMMENTED
        return NAMED if tag == "form" or found.get("role") in ROLES or AROUND.search(names) else None

    def inside_article(self) -> bool:
        at = self.at
        while at is not None and at.tag not in ("article", "main"):
            at = at.parent
        return at is not None


def elements_of(root: Element) -> list[Element]:
    """All elements of a tree, parents first."""
    order = [root]
    for element in order:
        order.extend(x for x in element.children if isinstance(x, Element))
    return order


def drop_sides(root: Element) -> Element:
    """Take out the marked elements, but not those that hold the article.

    A name says little: "has-sidebar" may stand at the element around the whole page,
    and some pages are one form. So an element stays if it has a main element, or more
    text outside of links than everything that is not marked and the page has no article
    element elsewhere.
    """
    order = elements_of(root)
    for x in order:
        if x.tag == "main":
            _keep(x)
    while marked := [x for x in order if x.side is not None]:
        sizes = {}
        for x in reversed(order):
            parts = (len(c) - c.count(" ") if isinstance(c, str) else 0 if c.side is not None else sizes[c] for c in x.children)
            sizes[x] = 0 if x.tag == "a" else sum(parts)
        largest = max(marked, key=lambda x: sizes[x] / x.side)
        article = any(x.tag in ("article", "main") and sizes[x] and not _inside_marked(x) for x in order)
        if article or sizes[largest] <= largest.side * sizes[root]:
            break
        _keep(largest)
    for x in order:
        x.children = [Element("hr", x) if isinstance(c, Element) and c.side is not None else c for c in x.children]
    return root


def _inside_marked(element: Element | None) -> bool:
    while element is not None and element.side is None:
        element = element.parent
    return element is not None


def _keep(element: Element | None) -> None:
    while element is not None:
        element.side, element = None, element.parent


def measure(root: Element) -> list[Element]:
    """Set the counts and densities of all elements; returns them with parents first."""
    order = elements_of(root)
    for element in reversed(order):
        for child in element.children:
            if isinstance(child, str):
                element.chars += len(child) - child.count(" ")
            else:
                element.chars += child.chars
                element.tags += child.tags + 1
                element.link_chars += child.link_chars
                element.link_tags += child.link_tags + (child.tag == "a")
        if element.tag == "a":
            element.link_chars = element.chars
    share = root.link_chars / max(root.chars, 1)
    for x in order:
        if x.chars:
            plain, links = max(x.chars - x.link_chars, 1), max(x.link_chars, 1)
            base = math.log(x.chars / plain * x.link_chars + share * x.chars + math.e)
            weight = math.log(x.chars / links * max(x.tags, 1) / max(x.link_tags, 1) + 1) / math.log(base + 1)
            x.density = x.chars / max(x.tags, 1) * max(weight, 0.0)
    return order


def densest(root: Element) -> Element:
    """The element that holds the article.

    Starts at the element with the greatest sum of child densities. The lowest
    density on its path to the body is the threshold: while a sibling reaches it,
    the sibling belongs to the text too, and the parent is taken. An article or
    main element around the result is taken whole.
    """
    order = measure(root)
    best = max(order, key=lambda x: sum(c.density for c in x.children if isinstance(c, Element)))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    for above in path[1:]:
        if any(isinstance(c, Element) and c is not best and c.density >= threshold > 0 for c in above.children):
            best = above
    landmarks = [x for x in path if x.tag in ("article", "main")]
    return landmarks[-1] if landmarks and landmarks[-1] in path[path.index(best) :] else best


def blocks_of(root: Element) -> Iterator[str]:
    """The texts of the blocks below an element in page order, with white space collapsed."""
    held: list[str] = []

    def text() -> str:
        joined = SPACE.sub(" ", "".join(held)).strip(" ")
        held.clear()
        return joined

    stack: list[Element | str | None] = [root]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            held.append(x)
        elif x is None or x.tag in BLOCKS:
            if block := text():
                yield block
            if x is not None:
                stack.append(None)
                stack.extend(reversed(x.children))
        elif x.tag == "br":
            held.append(" ")
        else:
            stack.extend(reversed(x.children))
    if block := text():
        yield block


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without text."""
    return "\n".join(blocks_of(densest(drop_sides(PageParser(html or "").root))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, ``text`` (the article) and ``n_chars`` (its code points).

    Every row is kept and taken on its own. A null or blank page has an empty text; a long
    one is read whole. Columns other than page_id, url and html are left out.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    found = pages.select("page_id", "url", texts("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
