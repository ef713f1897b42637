"""Main text of web pages by two passes of block rules.

The first pass decides blocks by their place in the page, link density, length and
density of stop words.  The second lets undecided short blocks inherit the label of
their nearest decided neighbour.  Both judge every page: an ``<article>`` or ``<main>``
speaks for its undecided blocks, but neither saves lists of links in it nor excludes
prose beside it.  Names such as "sidebar" exclude an element unless it holds most of the
page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from licita.llm.quality_rules import VOCABULARY

VOCABULARY_SET = frozenset(VOCABULARY)

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary table
tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text, and words of class, id or role that name such parts.
NEVER = frozenset("""aside audio button canvas dialog footer form head iframe menu nav noscript object script search select
style svg template textarea title video""".split())
MARKS = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu menubar modal
nav navbar navigation newsletter notice notification pager pagination popup promo promotion related replies reply respond
search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split())
# Names of what readers wrote, and words that tell what an element has or allows, as in "has-comments".
READERS = frozenset("comment comments disqus replies reply respond".split())
STATES = frozenset("has have with without no enabled disabled open closed".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

LINK_DENSITY = 0.4
SHORT = 70
LONG = 350
# Marked elements within each other that are looked into.
DEEPEST = 8
STOP_WORDS = 0.15
TAG_START = re.compile(r"<[a-zA-Z/!?]")
COMMENT_END = re.compile(r"--!?>")
# How a page's footer begins when no element says that it is one.
COPYRIGHT = re.compile(r"(?:copyright|©|\(c\))[\s©(c)]*\d{4}\b", re.IGNORECASE)


@dataclass(eq=False)
class Main:
    """An ``<article>`` or ``<main>`` and the blocks in it, from ``start`` up to ``end``."""

    tag: str
    start: int
    end: int


@dataclass(eq=False)
class Mark:
    """An element whose class, id or role names a part without article text."""

    readers: bool
    holds_main: bool = False


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    never: bool  # in a part that holds no article text
    main: Main | None  # the innermost one around it
    heading: bool
    marks: list[Mark]  # those around it, the outermost first

    @property
    def links(self) -> bool:
        return self.linked > LINK_DENSITY * len(self.text)


@dataclass(frozen=True)
class Open:
    """An open element and what holds for text in it, so that no text looks through all elements around it."""

    tag: str = ""
    never: bool = False  # in a part that holds no article text
    unread: bool = False  # in such a part within a line of text
    link: bool = False
    heading: bool = False
    main: Main | None = None
    marks: tuple[Mark, ...] = ()


class BlockReader(HTMLParser):
    """Collects a page's blocks in time proportional to its length, however deep its elements lie."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Open()]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1]
            self.blocks.append(Block(text, self.linked, at.never, at.main, at.heading, list(at.marks)))
        self.parts, self.linked = [], 0

    def end_elements(self, k: int) -> None:
        """Close the open elements from place ``k`` on."""
        for element, around in zip(self.open[k:], self.open[k - 1:]):
            self.count[element.tag] -= 1
            if element.main and element.main is not around.main:
                element.main.end = len(self.blocks)
        del self.open[k:]

    def pop(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag``, looking no further than an element of ``within``."""
        if self.count[tag]:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == tag:
                    return self.end_elements(k)
                if self.open[k].tag in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_block()
            self.pop("p", BLOCKS - {"p"})
            if tag == "li":
                self.pop("li", frozenset(("ul", "ol", "menu")))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        names = [set(re.split(r"[^a-z]+", name)) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        marks = {w for words in names if not words & STATES for w in words}
        marked = marks & READERS if tag in MAIN else marks & MARKS or "header" in marks and not around.main
        mark = Mark(bool(marks & READERS)) if marked and tag in BLOCKS and tag not in ("html", "body") else None
        never = tag in NEVER or tag == "header" and not around.main or bool(marked) and tag not in BLOCKS and tag != "html"
        main = around.main
        if not never and (tag in MAIN or "main" in marks and tag == "div"):
            main = Main(tag, len(self.blocks), len(self.blocks))
            for outer in around.marks:
                outer.holds_main = True
        self.open.append(Open(tag, around.never or never, tag not in BLOCKS and (around.unread or never), around.link or tag == "a" and not never,
                              around.heading or tag in HEADINGS, main, (*around.marks, mark)[:DEEPEST] if mark else around.marks))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.close_block()
        self.pop(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1].unread:
            return
        self.parts.append(data)
        if self.open[-1].link:
            self.linked += len(data.strip())

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that never ends takes the rest of the page."""
        end = COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self.close_block()
        self.end_elements(1)
        return self.blocks


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for article text, False for none, None for blocks to be judged by their neighbours."""
    labels: list[bool | None] = []
    for block, after in zip(blocks, [*blocks[1:], None]):
        words = block.text.lower().split()
        if block.never or not block.main and len(block.text) < LONG and COPYRIGHT.match(block.text):
            labels.append(False)
        elif block.links:  # an article's title may link to the article itself
            titled = block.heading and block.main and after and after.main and not after.never and not after.links
            labels.append(None if titled else False)
        elif len(block.text) >= SHORT and sum(w in VOCABULARY_SET for w in words) >= STOP_WORDS * len(words):
            labels.append(True)
        else:
            labels.append(None)
    return labels


def neighbours(labels: list[bool | None]) -> list[tuple[int | None, int | None]]:
    """The nearest decided blocks before and after each block."""
    before, after, k = [], [], None
    for i, label in enumerate(labels):
        before.append(k)
        k = i if label is not None else k
    k = None
    for i in range(len(labels) - 1, -1, -1):
        after.append(k)
        k = i if labels[i] is not None else k
    return list(zip(before, reversed(after)))


def side_stories(blocks: list[Block], labels: list[bool | None], first: int) -> set[Main]:
    """The articles without prose that are shorter than the prose outside all articles."""
    prose = sum(len(b.text) for b, label in zip(blocks, labels) if label and not (b.main and b.main.tag == "article"))
    decided, size = [0], [0]
    for b, label in zip(blocks, labels):
        decided.append(decided[-1] + (label is True))
        size.append(size[-1] + (len(b.text) if label is None else 0))
    ends = {m: (max(m.start - first, 0), min(m.end - first, len(blocks))) for m in {b.main for b in blocks if b.main}}
    return {m for m, (start, end) in ends.items() if decided[end] == decided[start] and size[end] - size[start] < prose}


def second_pass(blocks: list[Block], labels: list[bool | None], first: int) -> list[bool]:
    """Each open block gets the label of its nearest decided neighbour; between two equally
    near ones, or without any, it counts as article text.

    An open block of an article counts as its text unless it lies between links or the
    article is a side story.  For blocks outside, an article is an end of the text.
    ``first`` is the place of the first block in the page.
    """
    aside = side_stories(blocks, labels, first)
    within = neighbours([None if b.never else label for b, label in zip(blocks, labels)])
    outside = neighbours([False if b.main else label for b, label in zip(blocks, labels)])
    out = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is not None:
            out.append(label)
        elif main := block.main:
            near = [labels[k] for k in within[i] if k is not None and main.start <= k + first < main.end]
            out.append(main not in aside and near != [False, False])
        else:
            near = [k for k in outside[i] if k is not None]
            least = min((abs(k - i) for k in near), default=0)
            out.append({labels[k] is True and not blocks[k].main for k in near if abs(k - i) == least} != {False})
    return out


def article_blocks(blocks: list[Block], first: int = 0, depth: int = 0) -> list[bool]:
    """Whether each block is article text.

    Marked elements are first left out, then judged on their own: one that holds an article
    or long prose, and more text than there is without it, is the page's text whatever its
    name.  What readers wrote counts only where there is nothing else.
    """
    def mark(block: Block) -> Mark | None:
        return block.marks[depth] if depth < min(len(block.marks), DEEPEST) else None

    seen = [replace(b, never=True) if mark(b) else b for b in blocks]
    keep = second_pass(seen, first_pass(seen), first)
    parts, at = [], 0
    for around, group in groupby(blocks, mark):
        part = list(group)
        if around:
            parts.append((around, at, part))
        at += len(part)
    for readers, holds_main in ((False, True), (False, False), (True, True), (True, False)):
        own = [(at, part) for around, at, part in parts if (around.readers, around.holds_main) == (readers, holds_main)]
        size = sum(len(b.text) for b, kept in zip(blocks, keep) if kept)
        if readers and size:
            break
        for at, part in own:
            inner = article_blocks(part, first + at, depth + 1)
            texts = [len(b.text) for b, kept in zip(part, inner) if kept]
            if sum(texts) > size and (holds_main or max(texts) >= SHORT and (not size or sum(texts) >= LONG)):
                keep[at:at + len(part)] = inner
    return keep


def without_unfinished_tag(html: str) -> str:
    """The page without a tag that its end cuts off."""
    cut = TAG_START.search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def main_text(html: str | None) -> str:
    """The page's article text: blocks in page order, joined by an empty line."""
    blocks = BlockReader().read(without_unfinished_tag(html or ""))
    return "\n\n".join(b.text for b, kept in zip(blocks, article_blocks(blocks)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each row of ``pages``; null or empty
    pages, and pages without an article, have an empty text.  Other columns are ignored."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
