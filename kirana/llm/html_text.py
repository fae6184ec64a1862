"""The main text of web pages, found by how much text stands between the tags.

A parser reads a page as a stream of events and writes one line for each block of the page: its text, how many of its
letters lie outside links, and how many tags it took. Articles have many letters for each tag, menus and link lists few.
The ratios are smoothed along the page, so a short paragraph borrows from its neighbours, and split into two clusters.
A region, the lines of one container, is content if its letters mostly lie in the upper cluster. Within an article that the
page marks as such, only link lists can fall short.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that start a line of their own.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose lines are judged together.
CONTAINERS = frozenset("article blockquote body div dl html main menu ol section table ul".split())
#: Elements closed by a following one of their kind.
SIBLINGS = frozenset("dd dt li option p td th tr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold the text of an article.
NEVER = frozenset("aside audio button canvas datalist dialog footer form head iframe nav noscript object script search select style svg "
                  "template textarea title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Words in a class or id that tell what a part of a page is for.
NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
                  "nav navbar navigation newsletter notice pagination popup promo recommended related replies share sharing sidebar signup "
                  "social sponsor sponsored subscribe".split())
#: Letters for each tag from which a line is content on any page.
PLENTY = 20
#: Width of the smoothing, in lines.
SPREAD = 1.0
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SPREAD) ** 2)


class _Lines(HTMLParser):
    """The blocks of a page. ``by_name``: leave out parts whose class or id calls them advert, comments and the like."""

    def __init__(self, by_name: bool):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.open: list[tuple[str, int, int, int]] = []  # element, what to go back to: region, left out, in article
        self.counts: Counter[str] = Counter()
        self.regions = self.region = self.left_out = self.article = self.links = 0
        self.lines: list[tuple[str, int, int, int, bool]] = []  # text, letters outside links, tags, region, in article
        self.pieces: list[str] = []
        self.letters = self.tags = 0

    def _break(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.letters, self.tags, self.region, self.article > 0))
            self.tags = 0
        self.pieces, self.letters = [], 0

    def _is_left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER or (tag == "header" and not self.article):
            return True
        if tag in ("html", "body", "main"):
            return False
        given = dict(attributes)
        if "hidden" in given or (given.get("role") or "").lower() in ROLES:
            return True
        named = {w.lower() for k in ("class", "id") if given.get(k) for w in _WORDS.findall(given[k])}
        return self.by_name and not named.isdisjoint(NAMES)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if self.open and self.open[-1][0] == "p":
                self._close()
            self._break()
        elif tag == "br":
            self.pieces.append(" ")
        if self.open and self.open[-1][0] == tag and tag in SIBLINGS:
            self._close()
        self.tags += not self.left_out
        self.links += tag == "a"
        out = self._is_left_out(tag, attributes)
        if tag not in EMPTY and (out or tag in BLOCKS):
            self.open.append((tag, self.region, self.left_out, self.article))
            self.counts[tag] += 1
            self.left_out += out
            self.article += tag in ("article", "main") and not self.left_out
            if tag in CONTAINERS:
                self.regions += 1
                self.region = self.regions

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.left_out
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self._break()
        if self.counts[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        self._break()
        tag, self.region, self.left_out, self.article = self.open.pop()
        self.counts[tag] -= 1
        self.links = 0 if tag in BLOCKS else self.links  # a link left open ends with its block
        return tag

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.pieces.append(data)
            if not self.links:
                self.letters += len(data)


def _threshold(values: np.ndarray) -> float:
    """The value that splits a list into two clusters with the least variance within them."""
    ordered = np.sort(values)
    sums, n = np.cumsum(ordered), np.arange(1, len(ordered) + 1)
    below, above = sums / n, (sums[-1] - sums) / np.maximum(len(ordered) - n, 1)
    between = n * (len(ordered) - n) * (above - below) ** 2
    return float(ordered[min(int(between.argmax()) + 1, len(ordered) - 1)])


def extract_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, one on each line; empty if there is none.

    White space within a block becomes one space. If names of classes leave nothing, they are ignored.
    """
    lines: list[tuple[str, int, int, int, bool]] = []
    for by_name in (True, False):
        parser = _Lines(by_name)
        parser.feed(html or "")
        parser.close()
        while parser.open:
            parser._close()
        parser._break()
        lines = parser.lines
        if lines:
            break
    if not lines:
        return ""
    marked = any(line[4] for line in lines)
    if marked:
        lines = [line for line in lines if line[4]]
    letters, tags, region = np.array([line[1:4] for line in lines]).T
    ratio = letters / np.maximum(tags, 1)
    smooth = np.convolve(ratio, _KERNEL)[3:-3] / np.convolve(np.ones(len(ratio)), _KERNEL)[3:-3]
    high = smooth >= min(_threshold(smooth), PLENTY)
    if marked:
        high |= 2 * letters >= np.array([len(line[0]) for line in lines])
    _, region = np.unique(region, return_inverse=True)
    weight = letters + 1
    upper = np.bincount(region, weight * high)
    content = 2 * upper >= np.bincount(region, weight)
    content[upper.argmax()] = True
    return "\n".join(line[0] for line, keep in zip(lines, content[region]) if keep)


def main_text(html: Column) -> Column:
    """The main text of each page of a column, see ``extract_text``; never null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(page.as_py()) for page in pages], pa.string())

    return extract(html.cast("string"))
