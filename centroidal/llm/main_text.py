"""The main text of web pages, separated from boilerplate by a minimum cut.

A page's blocks are nodes between a content and a boilerplate terminal.  A linear classifier over tags, class
names, length and links gives the terminal capacities; neighbouring blocks and siblings are tied
by smoothness edges.  The cheapest cut labels all blocks of the page at once.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.partitioning import spread
from centroidal.sources.tables import table

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
NEVER = set("head title script style noscript template svg math iframe object canvas select textarea button option audio video".split())
#: Any other start tag ends an open head.
IN_HEAD = set("html head title base basefont bgsound link meta style script noscript template".split())
AROUND = set("nav footer aside form menu dialog".split())
#: Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
KEEPS_OPEN = set("article section div main body table ul ol dl nav aside footer header form blockquote figure td th li dd html".split())
NOTICES = set("ad ads adv advert advertisement advertisements sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
              "alert menu nav navbar navigation breadcrumb breadcrumbs sidebar sidenav aside footer masthead topbar comment comments "
              "commentlist disqus reply replies form login signup subscribe subscription newsletter share sharing social related "
              "recommended popup modal overlay widget toolbar pagination pager skip hidden".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
#: Class names such as has-sidebar tell how a page is laid out, not what the element is.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S+", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: The class names of these tell about the page and its state, not that they are boilerplate.
WHOLE_PAGE = {"html", "body", "main", "article"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What a mark as boilerplate costs, and how strongly neighbours and siblings hold together.
MARKED, NEIGHBOURS, SIBLINGS = 8.0, 0.3, 1.0
#: Marked elements within each other that are told apart; deeper ones go with those around them.
MOST_MARKS = 20


class Place(NamedTuple):
    """An open element and what it takes over from those around it."""

    tag: str
    number: int
    block: str = ""  # the innermost block element, its number and its parent's
    block_number: int = 0
    parent: int = 0
    marks: tuple[int, ...] = ()  # numbers of the elements around whose tag or class name means boilerplate
    vetoed: bool = False  # by a role or style that holds for all that an element has in it
    inside: bool = False  # of an article or main element
    in_header: bool = False
    never: bool = False
    linked: bool = False


class Block(NamedTuple):
    """A run of text between block tags, how much of it is linked, and where it stands."""

    text: str
    linked: int
    place: Place


class Blocks(HTMLParser):
    """Collects a page's text blocks; tolerates missing end tags and cut-off pages."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Place] = []
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.linked, self.open[-1] if self.open else Place("", 0)))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        self.open = self.open[:next((i for i, e in enumerate(self.open) if e.tag == "head"), len(self.open))]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1].tag == "head":
            self.end_head()
        if tag in EMPTY:
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            ends = CLOSES.get(tag, set()) | {"p"}
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag in ends:
                    del self.open[at:]
                    break
                if self.open[at].tag in KEEPS_OPEN:
                    break
        self.count += 1
        named = dict(attrs)
        names = LAYOUT_NAME.sub("", " ".join(named.get(k) or "" for k in ("class", "id")))
        words = {w.lower() for w in NAME_PARTS.findall(names)} | set(re.split(r"[\W_]+", names.lower()))
        vetoed = ((named.get("role") or "").lower() in ROLES or "hidden" in named
                  or named.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", named.get("style") or ""))
        marked = tag in AROUND or tag not in WHOLE_PAGE and not words.isdisjoint(NOTICES)
        up, is_block = self.open[-1] if self.open else Place("", 0), tag not in INLINE
        self.open.append(Place(
            tag, self.count, tag if is_block else up.block, self.count if is_block else up.block_number,
            up.block_number if is_block else up.parent, (*up.marks, self.count) if marked and len(up.marks) < MOST_MARKS else up.marks,
            up.vetoed or bool(vetoed), up.inside or tag in ("article", "main"), up.in_header or tag == "header",
            up.never or tag in NEVER, up.linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in EMPTY:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self.end_head()
        up = self.open[-1] if self.open else Place("", 0)
        if not up.never:
            self.parts.append(data)
            self.linked += len(data) if up.linked else 0


def content_cost(block: Block, has_main: bool, lifted: set[int]) -> float:
    """Positive for likely content, negative for likely boilerplate; ``lifted`` marks do not count."""
    place = block.place
    score = 4.0 if place.inside else -4.0 if has_main else 0.0
    if place.vetoed or not lifted.issuperset(place.marks):
        score -= MARKED
    if place.in_header:
        score -= 2.0 if place.inside and place.block == "h1" else MARKED
    score += {"p": 1.0, "h1": 1.5, "h2": 0.5, "h3": 0.5, "pre": 1.0, "blockquote": 1.0, "li": -0.5}.get(place.block, -0.5)
    score += min(len(block.text) / 100, 2.0) - 0.5
    return score - 4.0 * block.linked / len(block.text)


def content_side(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the content terminal after a maximum flow (Dinic's algorithm)."""
    n = len(costs)
    source, sink = n, n + 1
    to, room, edges = [], [], [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, c in ((a, b, there), (b, a, back)):
            edges[x].append(len(to))
            to.append(y)
            room.append(c)

    for i, c in enumerate(costs):
        join(source, i, c, 0.0) if c > 0 else join(i, sink, -c, 0.0)
    for a, b, c in ties:
        join(a, b, c, c)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            x = queue.popleft()
            for e in edges[x]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [v >= 0 for v in level[:n]]
        at, path, x = [0] * (n + 2), [], source
        while True:
            if x == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                x = to[path[cut] ^ 1]
                del path[cut:]
            while at[x] < len(edges[x]):
                e = edges[x][at[x]]
                if room[e] > 1e-9 and level[to[e]] == level[x] + 1:
                    break
                at[x] += 1
            if at[x] < len(edges[x]):
                path.append(edges[x][at[x]])
                x = to[path[-1]]
            elif path:
                x = to[path.pop() ^ 1]
                at[x] += 1
            else:
                break


def content_costs(blocks: list[Block]) -> list[float]:
    """Each block's cost.

    Marks that leave a page without a single paragraph belong to wrappers, such as a form around the whole page: the
    outermost ones around its text are lifted, one level after the other, until there is one.
    """
    has_main, lifted = any(b.place.inside for b in blocks), set()
    while True:
        costs = [content_cost(b, has_main, lifted) for b in blocks]
        if any(c > 0 and b.place.block not in HEADINGS for b, c in zip(blocks, costs, strict=True)):
            return costs
        sizes: Counter[int] = Counter()
        for b in blocks:
            outer = next((m for m in b.place.marks if m not in lifted), None)
            if outer and content_cost(b, has_main, lifted.union(b.place.marks)) > 0:
                sizes[outer] += len(b.text) - b.linked
        if not sizes:
            return costs
        lifted.add(max(sizes, key=sizes.get))


def main_text(html: str | None) -> str:
    """The page's content blocks in order, joined by line feeds; empty for a null or empty page."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.found
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEIGHBOURS))
        if block.place.parent in last:
            ties.append((last[block.place.parent], i, SIBLINGS))
        last[block.place.parent] = i
    kept = content_side(content_costs(blocks), ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, one row per input row; nulls, repeated rows and other columns stay."""
    @F.pandas_udf("string")
    def run(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in html:
            yield part.map(main_text)

    return spread(pages).withColumn("text", run.asNondeterministic()(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
