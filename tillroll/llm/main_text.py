"""Extract the main text of web pages by minimum-cut labelling.

A page is a row of text blocks. A classifier gives each block log odds of being content,
from its elements, their class names and its text. The odds become capacities to two
terminals, and neighbours, near in the page and in its element tree, are tied by smoothness
edges. A form or a telling class name speaks against the text inside, unless the element
wraps what the page is about. The minimum cut splits content from the rest: a doubtful block goes with its
neighbours, a clear one by itself.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.tables import read_table

#: Log odds that the text of an element is content, by element name.
ELEMENT_ODDS = {
    "nav": -9, "footer": -9, "aside": -9, "form": -9, "menu": -9, "button": -9, "select": -9, "dialog": -9, "header": -6,
    "article": 4, "main": 3, "h1": 1, "h2": 1, "h3": 1, "p": 1, "blockquote": 1, "pre": 1, "table": 0.5, "figure": 0.5,
}

#: The same by words in class, id and role.
NAME_ODDS = -9
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "reply", "responses", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

#: Words that say how something is laid out, not what it is about. In an article, a name tells only
#: if it has no other words: "comment-list" does, "search-algorithms" does not.
LAYOUT = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "container", "content", "entry", "field", "form",
    "group", "header", "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts", "right", "section",
    "site", "slot", "stories", "thread", "title", "top", "unit", "user", "wrap", "wrapper",
}

#: Names of advertising within a line. Other names may mark up the text itself, as in program code.
INLINE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "sponsor", "sponsored"}

#: Odds from which a block counts as content by itself when wrappers are judged.
CLEAR_ODDS = 1

#: What neighbouring blocks pay to be split: for following each other, and for one parent element.
NEXT_TIE, PARENT_TIE = 0.5, 0.5

#: Elements whose text is never shown as text.
SILENT = {"script", "style", "noscript", "template", "textarea", "title", "svg", "math", "iframe", "object", "canvas", "head", "option"}
_RAW = {"script", "style", "textarea", "title", "iframe"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a following one of the same kind ends.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""(?:^|[\s"'])(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _telling(names: str, known: set[str], strict: bool) -> bool:
    """Whether one of the names, split at capitals and signs, has a known word; if strict, beside words of layout only."""
    for name in names.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        if not known.isdisjoint(words) and not (strict and words - NAMES - LAYOUT):
            return True
    return False


@dataclass
class Block:
    text: str
    odds: float
    parent: int
    aside: int = 0
    core: int = 0


@dataclass
class _Open:
    name: str
    odds: float
    silent: bool
    number: int
    aside: int = 0
    core: int = 0


@dataclass
class _Aside:
    """An element whose kind or name speaks against its text; outer is the next one around it."""

    outer: int
    odds: float
    depth: int


@dataclass
class _Core:
    """An article or main element; outer is the next one around it."""

    name: str
    outer: int
    aside: int


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    asides: list[_Aside] = field(default_factory=lambda: [_Aside(0, 0.0, 0)])
    cores: list[_Core] = field(default_factory=lambda: [_Core("", 0, 0)])

    def end_block(self, at: _Open) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            share = min(1.0, self.linked / len(text))
            odds = at.odds - 3 * share + min(len(text), 200) / 200 + (0.5 if text[-1] in ".!?…\"'”»" else 0) - 0.5
            self.blocks.append(Block(text, odds, at.number, at.aside, at.core))
        self.parts, self.linked = [], 0

    def open(self, name: str, attributes: str, outer: _Open, number: int) -> _Open:
        odds, silent = ELEMENT_ODDS.get(name, 0.0), outer.silent or name in SILENT
        against = 0.0
        if name == "form":
            odds, against = 0.0, odds
        if name == "header" and outer.odds > 2:
            odds = 0.0  # the heading of an article
        if attributes:
            for key, value in _NAMED.findall(attributes):
                key, value = key.lower(), value.strip("\"'")
                if key == "style":
                    silent |= "display:none" in value.replace(" ", "").lower()
                elif key in ("hidden", "aria-hidden"):
                    silent |= key == "hidden" or value.lower() == "true"
                elif name in _INLINE:
                    silent |= _telling(value, INLINE_NAMES, strict=True)
                elif name not in ("body", "html", "article", "main") and _telling(value, NAMES, strict=outer.core > 0):
                    against += NAME_ODDS
        opened = _Open(name, outer.odds + odds, silent, number, outer.aside, outer.core)
        if against:
            self.asides.append(_Aside(outer.aside, against, self.asides[outer.aside].depth + 1))
            opened.aside = len(self.asides) - 1
        if name in ("article", "main"):
            self.cores.append(_Core(name, outer.core, outer.aside))
            opened.core = len(self.cores) - 1
        return opened

    def judge_short(self) -> None:
        """Where no block is clear, the page is about its short ones."""
        if all(b.odds < CLEAR_ODDS for b in self.blocks):
            for b in self.blocks:
                b.odds += CLEAR_ODDS

    def judge_asides(self) -> None:
        """Let asides count against their blocks, except those that wrap what the page is about: its
        main element, its article, or nearly all of its text."""
        if len(self.asides) == 1:
            return
        held, clear, sizes = [0] * len(self.asides), [0] * len(self.asides), [0] * len(self.cores)
        for b in self.blocks:
            held[b.aside] += len(b.text)
            clear[b.aside] += len(b.text) * (b.odds >= CLEAR_ODDS)
            sizes[b.core] += len(b.text)
        for k in range(len(held) - 1, 0, -1):
            held[self.asides[k].outer] += held[k]
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.cores[k].outer] += sizes[k]

        def best(cores: list[int]) -> int:
            # Comments and teasers can be articles too; they lie in more asides or are shorter.
            return min(cores, key=lambda k: (self.asides[self.cores[k].aside].depth, -sizes[k]), default=0)

        def around(core: int) -> set[int]:
            found, at = set(), self.cores[core].aside
            while at:
                found.add(at)
                at = self.asides[at].outer
            return found

        shown = [k for k in range(1, len(sizes)) if sizes[k]]
        main = best([k for k in shown if self.cores[k].name == "main"])
        within = {main}
        for k in shown:
            if self.cores[k].outer in within or not main:
                within.add(k)
        article = best([k for k in shown if k in within and self.cores[k].name == "article"])
        around_main, around_article, core = around(main), around(article), self.cores[main or article].aside

        against, wraps, outside = [0.0] * len(held), [True] + [False] * (len(held) - 1), clear[0]
        for k, aside in enumerate(self.asides[1:], 1):
            most = 2 * held[k] > held[0] and held[k] > 10 * outside and not ((main or article) and wraps[core])
            wraps[k] = wraps[aside.outer] and (k in around_main or k in around_article and sizes[article] >= outside or most)
            against[k] = against[aside.outer] + (0.0 if wraps[k] else aside.odds)
            outside += clear[k] * wraps[k]
        for b in self.blocks:
            b.odds += against[b.aside]


def text_blocks(html: str) -> list[Block]:
    """The visible text of each block element, white space collapsed and references decoded."""
    reader, stack = _Reader(), [_Open("", 0.0, False, 0)]
    at, number, size = 0, 0, len(html)
    while at < size:
        tag = _TAG.search(html, at)
        until = tag.start() if tag else size
        if until > at and not stack[-1].silent:
            reader.parts.append(html[at:until])
            reader.linked += (until - at) * (reader.links > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            reader.parts.append(" ")
        if name == "a":
            reader.links = 0 if tag[1] else 1
        if name in _INLINE:
            # Elements within a line only matter if they have attributes, or lie in such a one of the same name.
            around = len(stack) - 1
            while stack[around].name in _INLINE and stack[around].name != name:
                around -= 1
            if stack[around].name == name:
                if tag[1]:
                    del stack[around:]
                    continue
            elif tag[1] or not tag[3].strip(" /"):
                continue
        else:
            reader.end_block(stack[-1])
        if tag[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
            continue
        if name == "body":
            del stack[1:]
        if name in _SIBLINGS:
            while stack[-1].name in _SIBLINGS[name]:
                stack.pop()
        if name in _VOID or tag[3].endswith("/") and name in ("svg", "path"):
            continue
        number += 1
        stack.append(reader.open(name, tag[3], stack[-1], number))
        if name in _RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else size
    reader.end_block(stack[-1])
    reader.judge_short()
    reader.judge_asides()
    return reader.blocks


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when each pays its odds for the wrong side and each tie its
    weight for being cut. Flow goes along shortest paths until none is left."""
    n = len(odds)
    supply = [max(o, 0.0) for o in odds]
    demand = [max(-o, 0.0) for o in odds]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in ties:
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    least = 1e-9
    for start in range(n):
        while supply[start] > least:
            before, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > least and b not in before:
                        before[b] = a
                        if demand[b] > least:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                break
            path = [end]
            while path[-1] != start:
                path.append(before[path[-1]])
            flow = min(supply[start], demand[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
            supply[start] -= flow
            demand[end] -= flow
            for b, a in zip(path, path[1:], strict=False):
                room[a][b] -= flow
                room[b][a] += flow
    kept = [s > least for s in supply]
    queue = deque(i for i in range(n) if kept[i])
    while queue:
        for b, w in room[queue.popleft()].items():
            if w > least and not kept[b]:
                kept[b] = True
                queue.append(b)
    return kept


def main_text(html: str | None) -> str:
    """The text of a page's content blocks, one per line; empty if there is none."""
    blocks = text_blocks(html or "")
    ties = [(i, i + 1, NEXT_TIE + PARENT_TIE * (a.parent == b.parent)) for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):
        if last.get(b.parent, i - 1) < i - 1:
            ties.append((last[b.parent], i, PARENT_TIE))
        last[b.parent] = i
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut([b.odds for b in blocks], ties), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each of ``pages`` (page_id, url, html).

    text has the content blocks in page order; n_chars counts its code points. Null, empty and
    textless pages give an empty text. Broken markup is read as far as it can be.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
