"""Extract the main text of web pages by text density.

Each element of a page gets a density: its characters outside links for each
tag in it. An article's paragraphs are dense, menus and lists of links are
not. The densest element marks the text; the least density on the way from
there up to the body is the threshold that an element must reach. Of those,
the one whose children's densities add up to the most holds the article, all
of whose text is taken, short paragraphs included. Elements that are never
part of an article (menus, forms, adverts and the like) are left out before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z0-9]+")

#: Their content is no markup; it ends at their end tag.
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody "
    "tfoot thead tr ul".split())
_OUTSIDE = frozenset("head nav header footer aside form menu dialog button select svg math object audio video canvas "
                     "search fieldset".split())
#: Words of a class, id or role that mark what surrounds an article.
_OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: A name with one of these tells what an element has around or in it, such as ``has-sidebar`` or ``comments-open``.
_STATES = frozenset("has with without no is open closed enabled disabled".split())
_NEVER_OUTSIDE = frozenset("html body main".split())
#: Elements with a density of their own. All others belong to the element around them: inline markup to its block,
#: list items to their list, cells to their table and a section to the article.
_DENSE = frozenset("html body article main div p pre h1 h2 h3 h4 h5 h6 ul ol dl table blockquote figure center address "
                   "details".split())
#: They count as tags of the element around them.
_COUNTED = frozenset("a li dt dd tr".split())
#: A start tag ends an open element of these kinds, unless one of the borders lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_P_BORDERS = {"table", "td", "th", "button", "object"}


class _Element(NamedTuple):
    name: str
    number: int
    outside: bool
    in_link: bool


def _is_outside(name: str, attributes: str) -> bool:
    if name in _OUTSIDE:
        return True
    if not attributes or name in _NEVER_OUTSIDE:
        return False
    names = (_NAME_PARTS.findall(name) for v in _NAMES.findall(attributes) for name in v.lower().split())
    return any(not _OUTSIDE_NAMES.isdisjoint(parts) and _STATES.isdisjoint(parts) for parts in names)


def _close(stack: list[_Element], names: set[str], borders: set[str]) -> None:
    """End the nearest open element of ``names`` and all in it."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            del stack[i:]
            return
        if stack[i].name in borders:
            return


class _Page:
    """Elements in page order (parents first) and their runs of text."""

    def __init__(self, html: str):
        self.parent, self.tags = [-1], [1]
        #: (element, text, in a link); no text stands for the border of a block.
        self.runs: list[tuple[int, str | None, bool]] = []
        stack, at = [_Element("", 0, False, False)], 0
        while at < len(html):
            tag = _MARKUP.search(html, at)
            while tag and tag[0] == "<":
                tag = _MARKUP.search(html, tag.end())
            self._text(stack[-1], html[at : tag.start() if tag else len(html)])
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if not name:
                if tag[0].startswith("<![CDATA["):
                    self._text(stack[-1], tag[0][9:].removesuffix("]]>"))
            elif tag[1] or tag[4]:
                if name in _BLOCKS:
                    self._border(stack[-1])
                _close(stack, {name}, set())
            else:
                at = self._start(stack, name, tag[3] or tag[6] or "", html, at)

    def _text(self, element: _Element, text: str) -> None:
        if text and not element.outside:
            self.runs.append((element.number, unescape(text), element.in_link))

    def _border(self, element: _Element) -> None:
        self.runs.append((element.number, None, False))

    def _start(self, stack: list[_Element], name: str, attributes: str, html: str, at: int) -> int:
        if name in _RAW:
            end = re.compile(rf"</{name}[^>]*>", re.IGNORECASE).search(html, at)
            return end.end() if end else len(html)
        if name in _BLOCKS:
            _close(stack, {"p"}, _P_BORDERS)
            self._border(stack[-1])
        if name in _ENDS:
            _close(stack, *_ENDS[name])
        if name in _VOID or name in ("td", "th"):
            self._text(stack[-1], " ")
        if name not in _VOID:
            up = stack[-1]
            outside = up.outside or _is_outside(name, attributes)
            number = up.number
            if not outside and name in _DENSE:
                number = len(self.parent)
                self.parent.append(up.number)
                self.tags.append(1)
            elif not outside and name in _COUNTED:
                self.tags[number] += 1
            stack.append(_Element(name, number, outside, up.in_link or name == "a"))
        return at

    def main_element(self) -> int:
        """The element that holds the article."""
        n = len(self.parent)
        plain, tags, sums = [0] * n, [*self.tags], [0.0] * n
        for element, text, in_link in self.runs:
            if text and not in_link:
                plain[element] += len("".join(text.split()))
        density = [0.0] * n
        for i in range(n - 1, -1, -1):
            density[i] = plain[i] / tags[i]
            if (up := self.parent[i]) >= 0:
                plain[up] += plain[i]
                tags[up] += tags[i]
                sums[up] += density[i]
        densest = threshold_at = max(range(n), key=density.__getitem__)
        threshold = density[densest]
        while threshold_at >= 0:
            threshold = min(threshold, density[threshold_at])
            threshold_at = self.parent[threshold_at]
        return max((i for i in range(n) if density[i] >= threshold), key=sums.__getitem__)

    def text_of(self, element: int) -> str:
        """The blocks of an element, parted by empty lines."""
        inside = [False] * len(self.parent)
        inside[element] = True
        for i in range(element + 1, len(inside)):
            inside[i] = inside[self.parent[i]]
        blocks: list[list[str]] = [[]]
        for own, text, _ in self.runs:
            if text is None:
                blocks.append([])
            elif inside[own]:
                blocks[-1].append(text)
        return "\n\n".join(b for b in (" ".join("".join(parts).split()) for parts in blocks) if b)


def main_text(html: str | None) -> str:
    """The main text of one page; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    return page.text_of(page.main_element())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``; others are ignored).

    A null or empty page, and one without text, gives an empty text.
    Repeated rows are extracted once each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
