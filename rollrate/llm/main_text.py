"""The main text of web pages, by gradient-boosted trees over DOM nodes.

Every block element is judged by its tag and the words in its class and id, how
much text and link text its subtree holds, its depth and its siblings. A page's
choice is then made as a whole: a dropped element takes its subtree with it, so
an element is only kept together with its ancestors, and of all such choices
the one with the greatest total evidence is taken.

The trees are trained on made-up page layouts. Scripts, styles and the like are
never text. Character references are decoded, white space inside a block
becomes one space, and blocks are joined in page order by one space. Null and
empty pages give an empty text, repeated rows the same one each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollrate.llm.boosting import Trees, boosted
from rollrate.llm.columns import packed, quoted, unpacked
from rollrate.llm.page_layouts import layout

LAYOUTS = 700

HIDDEN = frozenset("script style template noscript noframes iframe svg object title select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# Hidden elements that may hold others of their kind.
NESTING = frozenset("template object svg".split())
# An opening tag that ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Open elements that such an end does not reach past.
BOUNDS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "body", "blockquote"}
ENDS_PARAGRAPH = BOUNDS - {"body"} | {"h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr", "figure", "fieldset", "address", "details"}

_NAME = re.compile("[a-z]+")


class Page(HTMLParser):
    """Block elements in page order, each with its parent, and the text pieces
    with the element that holds them. In ``marked`` pages every element says in
    ``data-main`` whether it belongs to the article."""

    def __init__(self, html: str, marked: bool = False):
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.depths, self.main = ["#page"], [set()], [-1], [0], [1]
        self.own, self.linked, self.pieces = [0], [0], []
        self._open: list[tuple[str, int]] = [("#page", 0)]
        self._hidden, self._inside, self._links, self._marked = "", 0, 0, marked
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A head may lack its end tag. All that can stand in one is hidden or
        # void, so the head itself need not be an element.
        if self._hidden or tag == "head":
            self._inside += tag == self._hidden and tag in NESTING
            return
        if tag in HIDDEN:
            self._hidden, self._inside = tag, 1
            return
        if tag == "body":
            self._unwind({"p"}, set())
        if tag in CLOSES:
            self._unwind(CLOSES[tag], BOUNDS)
        elif tag in ENDS_PARAGRAPH:
            self._unwind({"p"}, BOUNDS)
        at = self._open[-1][1]
        if tag not in INLINE:
            self.pieces.append((at, " "))
        if tag in VOID:
            return
        if tag not in INLINE:
            found = dict(attrs)
            self.tags.append(tag)
            self.names.append(set(_NAME.findall(f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())))
            self.parents.append(at)
            self.depths.append(self.depths[at] + 1)
            self.main.append(int(found.get("data-main") or self.main[at]) if self._marked else 0)
            self.own.append(0)
            self.linked.append(0)
            at = len(self.tags) - 1
        self._links += tag == "a"
        self._open.append((tag, at))

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            self._inside -= tag == self._hidden
            if not self._inside:
                self._hidden = ""
            return
        if any(tag == name for name, _ in self._open[1:]):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            at = self._open[-1][1]
            self.pieces.append((at, data))
            size = len(data.strip())
            self.own[at] += size
            self.linked[at] += size * bool(self._links)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML."""
        return self.rawdata.find(">", i) + 1 or -1

    def _close(self) -> str:
        name, at = self._open.pop()
        self._links -= name == "a"
        if name not in INLINE:
            self.pieces.append((at, " "))
        return name

    def _unwind(self, ended: set[str], bounds: set[str]) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] in ended:
                while len(self._open) > k:
                    self._close()
                return
            if self._open[k][0] in bounds:
                return


def node_features(page: Page, names: dict[str, int]) -> np.ndarray:
    """One row per element: subtree and sibling statistics, then which of the
    known words its tag, class and id hold."""
    n = len(page.tags)
    text, links, inner = page.own[:], page.linked[:], [1] * n
    for k in range(n - 1, 0, -1):
        up = page.parents[k]
        text[up] += text[k]
        links[up] += links[k]
        inner[up] += inner[k]
    siblings = Counter(page.parents)
    alike = Counter(zip(page.parents, page.tags, strict=True))
    met: Counter[int] = Counter()
    data = np.zeros((n, 9 + len(names)), np.float32)
    for k in range(n):
        up = page.parents[k]
        data[k, :9] = (
            np.log1p(text[k]), np.log1p(page.own[k]), links[k] / (text[k] + 1), text[k] / inner[k], page.depths[k],
            siblings[up], met[up] / siblings[up], alike[up, page.tags[k]] / siblings[up], text[k] / (text[max(up, 0)] + 1),
        )
        met[up] += 1
        for name in (f"<{page.tags[k]}>", *page.names[k]):
            if name in names:
                data[k, 9 + names[name]] = 1
    return data


def main_text(page: Page, evidence: np.ndarray) -> str:
    """The text of the elements in the best consistent choice."""
    best = evidence.astype(float).tolist()
    for k in range(len(best) - 1, 0, -1):
        if best[k] > 0:
            best[page.parents[k]] += best[k]
    kept = [True] * len(best)
    for k in range(1, len(best)):
        kept[k] = kept[page.parents[k]] and best[k] > 0
    return " ".join("".join(piece if kept[at] else " " for at, piece in page.pieces).split())


@cache
def trained(layouts: int = LAYOUTS, seed: int = 17) -> tuple[dict[str, int], Trees]:
    """The known words with their columns, and the trees."""
    random = np.random.default_rng(seed)
    pages = [Page(layout(random), marked=True) for _ in range(layouts)]
    seen = Counter(name for page in pages for tag, found in zip(page.tags, page.names, strict=True) for name in (f"<{tag}>", *found))
    names = {name: k for k, name in enumerate(sorted(name for name, n in seen.items() if n >= 5))}
    return names, boosted(np.concatenate([node_features(page, names) for page in pages]), np.concatenate([page.main for page in pages]))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length in
    characters."""
    rows = packed(pages, html=F.coalesce(F.col(quoted(html)).cast("string"), F.lit("")))
    found = rows.select("row", _extractor(*trained())("html").alias("text"))
    return unpacked(found.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars")


def _extractor(names: dict[str, int], trees: Trees):
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for k in range(0, len(batch), 256):
                pages = [Page(html) for html in batch.iloc[k : k + 256]]
                evidence = trees.log_odds(np.concatenate([node_features(page, names) for page in pages]))
                cuts = np.cumsum([len(page.tags) for page in pages])[:-1]
                texts += [main_text(page, found) for page, found in zip(pages, np.split(evidence, cuts), strict=True)]
            yield pd.Series(texts, dtype=object)

    return extract
