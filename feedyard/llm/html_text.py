"""The main text of a web page, found by scoring its element tree.

Every block of text earns points for its length and commas, less the share of it that is links.
The points pass to the elements around it, fewer with each step.  The element with the best score
lies in the article.  That is the <article> or <main> around it, with neighbours that score well or
read like prose; on a page without these, all around it but lists of links.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without readable text.
_SILENT = frozenset("head title script style noscript template button select textarea iframe object svg canvas".split())
#: Elements that never hold article text, and those that do so only if they hold most of the page.
_FURNITURE = frozenset("nav footer aside menu dialog".split())
_WRAPPERS = frozenset("header form".split())
#: Names in an element's class, id or role that say the same, also in compounds with ``_NAME_PARTS``.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
    "complementary menu nav navbar navigation breadcrumb breadcrumbs header masthead footer contentinfo "
    "comment comments disqus reply replies respond cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe subscription signup share sharing social related recommended widget "
    "toolbar pagination pager search login hidden".split())
_NAME_PARTS = frozenset(
    "site page main global top bottom left right upper lower primary secondary first last list lists box container "
    "wrapper wrap area section bar block slot unit space placeholder form field input link links button buttons btn "
    "icon icons media network networks post posts article articles entry story stories news item items group row "
    "column col inner outer text title heading message info policy law panel tools thread children author meta "
    "google dfp leaderboard skyscraper for to and by the us up in".split())
#: Names of furniture that can be longer than the article.
_LONG_NAMES = frozenset("comment comments disqus reply replies respond cookie cookies consent gdpr".split())
_ARTICLE = frozenset("html body main article".split())
#: An opening tag ends an open element of these kinds, as authors leave out their end tags.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table div section article main body blockquote".split())


@lru_cache(10_000)
def _furniture_words(name: str) -> frozenset[str]:
    """The words of a class, id or role that name furniture; none for names such as ``no-sidebar``."""
    words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
    return frozenset(words & _FURNITURE_NAMES if words <= _FURNITURE_NAMES | _NAME_PARTS else ())


class _Page(HTMLParser):
    """Elements numbered in page order, and the blocks of text in them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.silent = ["html"], [-1], [False]
        self.most = [0.0]  # of the prose; an element with a larger part of it is no furniture
        self.open = [0]
        self.links = 0  # open <a> elements
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = next(i for i in reversed(self.open) if self.tag[i] not in _INLINE)
            self.blocks.append((at, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def _close(self, position: int) -> None:
        closed = [self.tag[i] for i in self.open[position:]]
        if any(t not in _INLINE for t in closed):
            self.end_block()
        self.links -= closed.count("a")
        del self.open[position:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID or tag == "html":
            return
        if tag not in _INLINE:
            ends = _ENDS.get(tag, {"p"})
            for position in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[position]]
                if name in ends or name == "p":
                    self._close(position)
                    break
                if name in _SCOPES:
                    break
            self.end_block()
        names = {w for k, v in attrs if v and k in ("class", "id", "role") for n in v.lower().split()
                 for w in _furniture_words(n)} if tag not in _ARTICLE else set()
        above = self.open[-1]
        in_article = any(self.tag[i] == "article" for i in self.open)
        if in_article:
            names.discard("header")  # it holds the headline
        if tag in _FURNITURE:
            most = 2.0
        elif names & _LONG_NAMES:
            most = 0.9
        elif names or tag in _WRAPPERS and not (in_article and tag == "header") or any(
                k == "hidden" for k, _ in attrs) and tag not in _ARTICLE:
            most = 0.5
        else:
            most = 0.0
        self.open.append(len(self.tag))
        self.tag.append(tag)
        self.parent.append(above)
        self.silent.append(self.silent[above] or tag in _SILENT)
        self.most.append(most)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for position in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[position]] == tag:
                self._close(position)
                return
            if tag in _INLINE and self.tag[self.open[position]] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.silent[self.open[-1]]:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def _summed(page: _Page, values: list[int]) -> list[int]:
    """Each element's value with those of all elements in it."""
    for element in range(len(values) - 1, 0, -1):  # children come after their parents
        values[page.parent[element]] += values[element]
    return values


def _around(page: _Page, element: int) -> list[int]:
    """The element and all that it lies in, from the inside."""
    found = []
    while element >= 0:
        found.append(element)
        element = page.parent[element]
    return found


def _furniture(page: _Page) -> list[bool]:
    """Whether each element is furniture or in some.

    What holds the page's article, or most of the prose there, is none, whatever its name.
    """
    n = len(page.tag)
    prose = [0] * n
    for element, text, in_links in page.blocks:
        prose[element] += len(text) - in_links
    _summed(page, prose)
    outer: dict[str, list[int]] = {"main": [], "article": []}
    for element in range(n):
        if page.tag[element] in outer and prose[element]:
            around = _around(page, element)
            if not any(page.most[i] > 0.5 or i != element and page.tag[i] == page.tag[element] for i in around):
                outer[page.tag[element]].append(element)
    scope, holders = 0, set()
    for found in outer.values():
        largest = max(found, key=prose.__getitem__, default=0)
        if 2 * prose[largest] > sum(prose[i] for i in found) > 0:  # else they are teasers
            scope = largest
            holders.update(_around(page, largest))
    furniture = [False] * n
    for element in range(1, n):
        most = page.most[element]
        unwanted = most and element not in holders and (
            prose[element] <= most * prose[scope] or scope not in _around(page, element))
        furniture[element] = furniture[page.parent[element]] or bool(unwanted)
    return furniture


def main_text(html: str | None) -> str:
    """The blocks of the article in page order, joined by a space; "" for a page without one."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    furniture = _furniture(page)
    blocks = [block for block in page.blocks if not furniture[block[0]]]
    if not blocks:
        return ""
    n = len(page.tag)
    score, chars, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, in_links in blocks:
        chars[element] += len(text)
        linked[element] += in_links
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        holder = element if page.tag[element] in _SCOPES or not element else page.parent[element]
        for step in range(1, 6):
            if holder < 0:
                break
            score[holder] += points / step
            holder = page.parent[holder]
    prose = [1 - a / max(1, c) for a, c in zip(_summed(page, linked), _summed(page, chars))]
    best = max(range(n), key=lambda i: score[i] * prose[i])
    if not score[best] * prose[best]:
        return ""
    around = _around(page, best)
    named = [i for tag in ("article", "main") for i in around if page.tag[i] == tag]
    if named:
        whole = next(i for i in reversed(around) if page.tag[i] == page.tag[named[0]])
    else:
        whole = best
        while page.parent[whole] >= 0 and prose[page.parent[whole]] > 0.5:
            whole = page.parent[whole]
    beside = page.parent[whole]
    kept = [False] * n
    for element in range(n):
        above = page.parent[element]
        belongs = above == beside and prose[element] > 0.5 and (
            score[element] >= 0.2 * score[best] or page.tag[element] in _HEADINGS
            or page.tag[element] not in _SCOPES and chars[element] > 80)
        links = (not named and page.tag[element] in _SCOPES and prose[element] <= 0.5
                 and element not in around and best not in _around(page, element))
        kept[element] = element == whole or above >= 0 and (kept[above] and not links or belongs)
    return " ".join(text for element, text, _ in blocks if kept[element])


def extracted_text(html: Column) -> Column:
    """The main text of a page's whole html; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
