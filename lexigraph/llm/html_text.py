"""Main text of web pages by composite text density.

For every element of a page the density is its characters per tag, adjusted for links
(Sun, Song and Liao, 2011). Running text is dense; menus and link lists are not. The
element whose children's densities add up to the most lies in the article. From there the
content is widened to the element that holds the whole article, with its headline, tables
and lists. The smallest density on the path up to the body is the threshold at which
neighbouring parts, such as further sections, still belong to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import read

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never are part of a sentence around them: their text stands in blocks of its own.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: A new element of the first kind ends an open one of the second, up to the nearest of the third.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_P_SCOPE = frozenset({"td", "th", "table", "button", "object", "caption"})

#: Elements that are never part of an article.
_DROPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea input iframe object svg "
    "canvas audio video map menu dialog".split()
)
_DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu".split())
#: Words in a class or id that hint at menus, adverts, notices, comments and the like.
_DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|"
    r"header|masthead|footer|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|comments?|"
    r"respond|disqus|replies|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|widget|"
    r"toolbar|pagination|pager|skip|hidden)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: Plain text up to this length is an advert or a notice rather than an article, if the page has one.
_FEW_CHARS = 200


class _Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "doubtful", "in_article", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.doubtful = False
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.parts: list[_Element | str] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def _is_dropped(tag: str, attributes: dict[str, str | None], parent: _Element) -> bool:
    """Whether an element's role, visibility or place says that it is no part of an article."""
    if (attributes.get("role") or "").lower() in _DROPPED_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or "", re.IGNORECASE):
        return True
    return tag == "header" and not parent.in_article  # an article's own header holds its headline


def _is_doubtful(tag: str, attributes: dict[str, str | None], parent: _Element) -> bool:
    """Whether an element's class or id hints that it is no part of an article."""
    if tag in ("html", "body", "main") or tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    if tag == "article":
        return bool(re.search(r"\b(?:comment|reply)\b", names, re.IGNORECASE))
    if tag == "header" or re.search(r"(?:^|[\s_-])header(?:$|[\s_-])", names, re.IGNORECASE):
        return not parent.in_article
    return bool(_DROPPED_NAMES.search(names))


class _Tree(HTMLParser):
    """Builds the elements of a page, ending those that HTML lets end without a tag."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = _Element("html", None, False)
        self.elements = [self.root]
        self.n_open: Counter[str] = Counter()

    def updatepos(self, i, j):
        return j  # line numbers are of no use here, and counting them takes time

    def _close(self, element: _Element) -> None:
        """End an open element and all that is open in it."""
        while self.open is not element.parent:
            self.n_open[self.open.tag] -= 1
            self.open = self.open.parent

    def _end(self, tags, scope) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return
        element = self.open
        while element.parent is not None and element.tag not in scope:
            if element.tag in tags:
                self._close(element)
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and any(e.tag == tag for e in self.elements[1:3]):
            return
        if tag in _BLOCKS:
            self._end({"p"}, _P_SCOPE)
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        dropped = self.open.dropped or tag in _DROPPED or (
            (tag == "header" or bool(attrs) and tag != "a") and _is_dropped(tag, dict(attrs), self.open)
        )
        element = _Element(tag, self.open, dropped)
        element.doubtful = bool(attrs) and tag != "a" and not dropped and _is_doubtful(tag, dict(attrs), self.open)
        self.open.parts.append(element)
        self.elements.append(element)
        if tag not in _VOID:
            self.open = element
            self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open.tag == tag and tag not in _BLOCKS:
            self._close(self.open)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end({tag}, () if tag in _BLOCKS else _BLOCKS)

    def handle_data(self, data):
        self.open.parts.append(data)


def _drop_doubtful(elements: list[_Element]) -> None:
    """Drop what its names hint at, unless it holds an article, a main element or most of the page's plain text.

    Beside an article, a few words are dropped even if the article is shorter still.
    """
    if not any(e.doubtful for e in elements):
        return
    plain, holds = dict.fromkeys(elements, 0), set()
    for element in reversed(elements):
        if element.dropped or element.tag == "a":
            continue
        plain[element] += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if element.parent is not None:
            plain[element.parent] += plain[element]
            if element in holds or element.tag in ("article", "main") and not element.doubtful:
                holds.add(element.parent)
    page = elements[0]
    least = max(plain[page] / 2, _FEW_CHARS if page in holds else 0)
    for element in elements:
        if element.parent is not None and element.parent.dropped:
            element.dropped = True
        elif element.doubtful and element not in holds and plain[element] <= least:
            element.dropped = True


def _measure(elements: list[_Element]) -> None:
    """Fill in densities and the sums of the children's densities; ``elements`` lists parents first."""
    for element in reversed(elements):
        if element.dropped:
            continue
        element.chars += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        above = element.parent
        if above is not None:
            above.chars += element.chars
            above.tags += element.tags
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    body = elements[0]
    share = body.link_chars / max(body.chars, 1)
    for element in reversed(elements):
        if element.dropped or not element.chars:
            continue
        plain = max(element.chars - element.link_chars, 1)
        base = math.log(element.chars / plain * element.link_chars + share * element.chars + math.e)
        ratio = element.chars / max(element.link_chars, 1) * element.tags / max(element.link_tags, 1)
        element.density = element.chars / element.tags * math.log(max(ratio, 1)) / max(math.log(base), 0.5)
        element.total = max(element.total, element.density if element.tag in _BLOCKS else 0.0)
        if element.parent is not None and element.tag in _BLOCKS:
            element.parent.total += element.density


def _whole_article(path: list[_Element]) -> int:
    """Where on the path up from the densest element the element that holds its whole article lies.

    That is the nearest article, else the main element, else the widest one below the body
    in which the part that holds the densest element has most of the plain text.
    """
    for tag in ("article", "main"):
        for at, element in enumerate(path):
            if element.tag == tag:
                return at
    at = 0
    while at + 2 < len(path) and path[at + 1].tag != "body":
        inner, outer = path[at], path[at + 1]
        if 2 * (inner.chars - inner.link_chars) <= outer.chars - outer.link_chars:
            break
        at += 1
    return at


def _content(elements: list[_Element]) -> list[_Element]:
    """The parts of the page that form its article, in page order."""
    best = max((e for e in elements if not e.dropped), key=lambda e: (e.total, e.tag in ("article", "main")))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    path = path[_whole_article(path) :]
    parts = [path[0]]
    for inner, outer in zip(path, path[1:], strict=False):
        at = next(i for i, p in enumerate(outer.parts) if p is inner)
        near = [
            (i, p) for i, p in enumerate(outer.parts)
            if isinstance(p, _Element) and p is not inner and not p.dropped and p.density >= threshold and p.chars
        ]
        parts = [p for i, p in near if i < at] + parts + [p for i, p in near if i > at]
    return parts


def _blocks(part: _Element) -> Iterator[str]:
    """Texts of the blocks under ``part``, with single blanks."""
    line: list[str] = []
    waiting: list[_Element | str | None] = [part]  # None ends a block
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None:
            text = " ".join("".join(line).split())
            line = []
            if text:
                yield text
        elif item.dropped:
            line.append(" ") if item.tag not in _BLOCKS else waiting.append(None)
        elif item.tag == "br":
            line.append("\n")
        else:
            around = [None] if item.tag in _BLOCKS else []
            waiting += [*around, *reversed(item.parts), *around]
    if text := " ".join("".join(line).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines.

    White space within a block becomes one blank. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments are left out. A null or
    empty page, or one without text, gives an empty string. Markup that
    breaks off early loses nothing that stands before its end.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_doubtful(tree.elements)
    _measure(tree.elements)
    return "\n\n".join(block for part in _content(tree.elements) for block in _blocks(part))


def extracted(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the markup of each page by its main ``text`` and the number of its characters, ``n_chars``."""
    passed = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    kept = [F.col(f"`{c}`") for c in passed]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(h.as_py()) for h in part.column(len(passed))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*passed, "text", "n_chars"],
                )

    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, F.col(f"`{html_col}`").cast("string")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extracted(read(spark, folder, "pages").select("page_id", "url", "html"))
