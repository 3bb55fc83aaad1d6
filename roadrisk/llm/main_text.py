"""Main text of web pages by a probabilistic model of the element tree.

Every block element is main text or not, which depends on whether its parent
is.  What it looks like (tag, class names, amount of text, links) depends on
which of both it is.  Messages passed up the tree gather the evidence from
below and messages passed down combine it with the evidence from elsewhere;
the result is the probability that an element is main text.  All tables of
the model are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.labelled_pages import labelled_pages

INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed frame hr img input link meta param source track".split())
UNSEEN = set("script style noscript template title svg math select textarea button iframe object canvas audio video".split())
#: Start tags that end an open element of the same group; any block ends an open paragraph.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"thead", "tbody", "tfoot"}]
HOLDERS = set("ul ol dl table tr".split())
ITEMS = set("li dt dd".split())
UNSEEN_ENDS = re.compile(f"</({'|'.join(sorted(UNSEEN))})", re.IGNORECASE)
#: What begins a tag or comment.
MARKUP = re.compile(r"<[a-zA-Z/!?]")
#: Names count by their first letters, so that "comments" and "commentlist" are one.
NAME_LETTERS = 7


@dataclass
class Element:
    """A block element: its parent's number, features, and whether a labelled page marks it as main text."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    main: bool = False
    chars: int = 0
    linked: int = 0

    def features(self) -> list[str]:
        size = "none" if not self.chars else "short" if self.chars < 60 else "long"
        links = "linked" if 2 * self.linked > self.chars else "plain"
        names = sorted({f"name {x[:NAME_LETTERS]}" for x in self.names})
        return names if self.tag in ITEMS else [f"text {size} {links}", *names]


class PageTree(HTMLParser):
    """Block elements of a page in order, and its runs of text with the element each belongs to.

    An unseen element that is never closed ends with the next block.  A tag
    that the page leaves unfinished at its end is dropped.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", -1)]
        self.open, self.links, self.unseen, self.unclosed = [0], 0, [], False
        #: Depths in ``open`` at which each tag stands.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.ends = Counter(tag.lower() for tag in UNSEEN_ENDS.findall(html))
        self.texts: list[tuple[int, list[str]]] = []
        whole = html.rfind(">") + 1
        self.feed(html[:whole])
        if not self.cdata_elem:
            self.feed(MARKUP.split(html[whole:], maxsplit=1)[0])
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unclosed and tag not in INLINE:
            self.unseen, self.unclosed = [], False
        if tag in UNSEEN:
            self.unclosed = not self.unseen and not self.ends[tag]
            self.unseen.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag in EMPTY:
            self.handle_data(" ")
        elif tag not in INLINE and not self.unseen:
            self._end_implied(tag)
            given = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(given.get(x) or "" for x in ("class", "id", "role")).lower())
            if "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", ""):
                names.append("hidden")
            main = "main" in given or self.elements[self.open[-1]].main and "off" not in given
            self.elements.append(Element(tag, self.open[-1], names, main))
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.elements) - 1)
            self.links = 0
            self.texts.append((self.open[-1], []))

    def _end_implied(self, tag: str) -> None:
        if self.elements[self.open[-1]].tag == "p":
            self._leave(len(self.open) - 1)
        deepest = lambda tags: max((self.depths[x][-1] for x in tags if self.depths[x]), default=0)
        if group := next((x for x in SIBLINGS if tag in x), None):
            depth = deepest(group)
            if depth and depth >= deepest(HOLDERS - {tag}):
                self._leave(depth)

    def _leave(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for number in self.open[depth:]:
            self.depths[self.elements[number].tag].pop()
        del self.open[depth:]
        self.links = 0
        self.texts.append((self.open[-1], []))

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= 1
        if self.unclosed and tag not in INLINE:
            self.unseen, self.unclosed = [], False
        if tag in self.unseen:
            del self.unseen[self.unseen.index(tag) :]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in EMPTY and not self.unseen and self.depths[tag]:
            self._leave(self.depths[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            if not self.texts:
                self.texts.append((0, []))
            self.texts[-1][1].append(data)
            element, length = self.elements[self.texts[-1][0]], len(data.strip())
            if element.tag in ITEMS:  # what a list looks like counts once, not for each of its items
                element = self.elements[element.parent]
            element.chars += length
            element.linked += length * bool(self.links)


def log_sum(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given as logarithms."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class MainTextModel:
    """Logarithms of how likely an element's label and tag are given its parent's label, and its features given its own."""

    def __init__(self, pages: list[str]):
        kinds, steps, seen = np.ones(2), defaultdict(lambda: np.full((2, 2), 0.1)), Counter()
        for page in pages:
            elements = PageTree(page).elements
            for x in elements[1:]:
                kinds[int(x.main)] += 1
                for tag in (x.tag, "any"):
                    steps[tag][int(elements[x.parent].main), int(x.main)] += 1
                seen.update((feature, x.main) for feature in x.features())
        share = lambda feature, kind: (seen[feature, kind] + 0.1) / (kinds[int(kind)] + 0.2)
        totals = steps["any"].sum(axis=1, keepdims=True)
        self.first = np.log(kinds / kinds.sum()).tolist()
        # How many items a list has tells nothing about it, so their tag does not count as evidence.
        over = lambda tag, counts: counts.sum(axis=1, keepdims=True) if tag in ITEMS else totals
        self.steps = {tag: np.log(counts / over(tag, counts)).ravel().tolist() for tag, counts in steps.items()}
        self.looks = {feature: (math.log(share(feature, False)), math.log(share(feature, True))) for feature, _ in seen}

    def probabilities(self, elements: list[Element]) -> list[float]:
        """For each element, the probability of being main text given the whole page."""
        steps = [self.steps.get(x.tag, self.steps["any"]) for x in elements]
        below = [[0.0, 0.0] for _ in elements]
        for x, total in zip(elements, below):
            for feature in x.features():
                off, main = self.looks.get(feature, (0.0, 0.0))
                total[0] += off
                total[1] += main
        up = [(0.0, 0.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            (off, main), (s00, s01, s10, s11) = below[i], steps[i]
            up[i] = log_sum(s00 + off, s01 + main), log_sum(s10 + off, s11 + main)
            parent = below[elements[i].parent]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        down = [tuple(self.first)] * len(elements)
        for i in range(1, len(elements)):
            p, (s00, s01, s10, s11) = elements[i].parent, steps[i]
            off, main = down[p][0] + below[p][0] - up[i][0], down[p][1] + below[p][1] - up[i][1]
            a, b = log_sum(off + s00, main + s10), log_sum(off + s01, main + s11)
            down[i] = a - max(a, b), b - max(a, b)
        return [1 / (1 + math.exp(max(-500, min(500, d[0] + b[0] - d[1] - b[1])))) for d, b in zip(down, below)]

    def main_text(self, html: str | None) -> str:
        """Blocks of main text in page order, joined by a blank; empty if there are none."""
        page = PageTree(html or "")
        likely = self.probabilities(page.elements)
        blocks = (" ".join("".join(parts).split()) for number, parts in page.texts if likely[number] > 0.5)
        return " ".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text; null and empty pages have an empty one."""
    model = MainTextModel(labelled_pages())

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.main_text, na_action=None)

    return pages.withColumn(text_col, main_text(html_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
