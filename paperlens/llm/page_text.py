"""Main text of web pages by tag-path ratios.

The text blocks of a page are grouped by their path, the tags from the root down to the block. Menus and
notices share paths with little text and few sentences; the paragraphs of an article share one with much
of both. For each path the length and the punctuation of its blocks are averaged, smoothed with the
neighbours in the page, and fused into one score. The box that holds all paths above a threshold holds the
content: all its blocks stay but for lists of links, so that headings and short items are not lost.
Elements that by name are never content (navigation, forms, adverts, comments ...) are left out first.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paperlens.llm.workspace import all_columns

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    # A quote opens a value only after an equals sign; anywhere else it is a character like any other.
    r"(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)",
                    re.IGNORECASE)

# Elements without an end tag, whose content is not text, that stand inside a line of text, and that never
# hold content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style template noscript iframe textarea title svg object select annotation annotation-xml".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr br img math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt
    mroot msub msup msubsup munder mover munderover""".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
NEVER = set("nav footer aside form button dialog menu head".split())
# Names in class, id and role that mark an element as not being content.
NOT_CONTENT = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie
    cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination
    popup promo promoted related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget complementary contentinfo search""".split())
# Words that may stand with them in a name; with any other word the name says something else: has-sidebar.
PLAIN_WORDS = set("area bar block box button buttons container inner item items links list section site slot wrapper".split())
# What readers write and what else there is to read is often made of article elements, too.
OTHER_ARTICLES = set("comment comments disqus related replies reply".split())
LANDMARKS = set("article main".split())
BY_NAME, FOR_GOOD = 1, 2
# Elements that lay out a page; all others are parts of the text that stands in them.
BOXES = set("html body div td th center".split())
PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
SPACE = re.compile(r"\s+")

NEIGHBOURS = 2
THRESHOLD = 0.25
#: The score of a paragraph of 100 characters with one mark: from here on a path counts whatever the richest has.
PROSE = 200.0


class Block(NamedTuple):
    """A block of text: its path, the characters of it in links, the elements around it and the innermost box."""

    path: int
    text: str
    links: int
    around: frozenset[str]
    box: int


class _Element(NamedTuple):
    tag: str
    path: int
    skipped: int
    box: int


class _Page:
    """The open elements while a page is read, and the boxes found so far.

    Boxes are numbered as they begin; those inside box ``b`` are ``b + 1`` to ``ends[b] - 1``. Everything that is asked
    of the open elements is kept up to date as they open and close, so deep nesting costs no more than flat text.
    """

    def __init__(self) -> None:
        self.open = [_Element("", 0, 0, 0)]
        self.count: Counter[str] = Counter()
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks_at = [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.parents, self.ends = [0], [0]

    def push(self, tag: str, attributes: str) -> None:
        top = self.open[-1]
        name, skipped = self._judge(tag, attributes)
        path, box = top.path, top.box
        if tag not in INLINE:
            path = self.paths.setdefault((path, name), len(self.paths) + 1)
            self.blocks_at.append(len(self.open))
        if tag in BOXES:
            self.parents.append(box)
            self.ends.append(0)
            box = len(self.parents) - 1
        self.places[tag].append(len(self.open))
        self.count[tag] += 1
        self.open.append(_Element(tag, path, skipped, box))

    def cut(self, depth: int) -> None:
        """Close the element at ``depth`` and all in it."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.count[element.tag] -= 1
            self.places[element.tag].pop()
            if self.blocks_at[-1] == len(self.open):
                self.blocks_at.pop()
            if element.tag in BOXES:
                self.ends[element.box] = len(self.parents)

    def close(self, tag: str) -> None:
        if self.count[tag]:
            self.cut(self.places[tag][-1])

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, a new item or cell the one before it."""
        ends = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
        last = self.open[self.blocks_at[-1]].tag
        if tag not in INLINE and (last == "p" or tag in ends and last in (tag, ends[tag])):
            self.cut(self.blocks_at[-1])

    def _judge(self, tag: str, attributes: str) -> tuple[str, int]:
        """The element's step in a path and whether text in it is left out.

        What is left out BY_NAME comes back in an article or main element below, unless that is part of
        another article.
        """
        names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower()
        marks = _marks(names) if tag not in ("html", "body") else set()
        skipped = self.open[-1].skipped
        if tag in NEVER and tag != "form" or attributes and HIDDEN.search(attributes) or marks & OTHER_ARTICLES:
            skipped = FOR_GOOD
        elif tag in LANDMARKS and not self.count["article"]:
            skipped = FOR_GOOD if skipped == FOR_GOOD else 0
        elif marks or tag == "form" or tag == "header" and not any(self.count[name] for name in LANDMARKS):
            skipped = max(skipped, BY_NAME)
        return f"{tag}.{names}" if names else tag, skipped


def text_blocks(html: str) -> tuple[list[Block], _Page]:
    """The blocks of text that are not left out, in page order, and the boxes that they stand in."""
    page = _Page()
    blocks: list[Block] = []
    parts: list[str] = []
    links = at = 0

    def close_block() -> None:
        nonlocal links
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            around = frozenset(tag for tag in LANDMARKS | HEADINGS if page.count[tag])
            blocks.append(Block(page.open[-1].path, text, min(links, len(text)), around, page.open[-1].box))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not page.open[-1].skipped:
            parts.append(text)
            if page.count["a"]:
                links += len(text)

    while at < len(html):
        found = MARKUP.search(html, at)
        if not found:
            break
        add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in RAW:
            close_block()
        elif tag == "br":
            add("\n")
        if found["end"]:
            page.close(tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            page.close_implied(tag)
            page.push(tag, found["attributes"])
    add(html[at:])
    close_block()
    page.cut(1)
    page.ends[0] = len(page.parents)
    return blocks, page


def _marks(names: str) -> set[str]:
    """The words of NOT_CONTENT in those names that have no other meaning."""
    found: set[str] = set()
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if words <= NOT_CONTENT | PLAIN_WORDS:
            found |= words & NOT_CONTENT
    return found


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty for null and for a page without content."""
    blocks, page = text_blocks(html or "")
    plain = [len(block.text) - block.links for block in blocks]
    stops = [len(PUNCTUATION.findall(block.text)) for block in blocks]
    paths: dict[int, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        paths[block.path].append(i)

    def nearby(values: list[int], i: int) -> float:
        window = values[max(0, i - NEIGHBOURS) : i + NEIGHBOURS + 1]
        return (values[i] + sum(window) / len(window)) / 2

    score = {}
    for path, members in paths.items():
        length = sum(nearby(plain, i) for i in members) / len(members)
        marks = sum(nearby(stops, i) for i in members) / len(members)
        # A path whose text is mostly links is a list of links wherever it stands.
        linked = 2 * sum(plain[i] for i in members) < sum(len(blocks[i].text) for i in members)
        score[path] = 0.0 if linked else length * (1 + marks)
    if not any(score.values()):
        return ""
    # Everything in an article is content, linked headings and references too. Beside an article,
    # and in the box of the richest path where there is none, lists of links are not.
    article = "article" if any("article" in block.around and score[block.path] for block in blocks) else "main"
    content = [block for block in blocks
               if article in block.around or block.around & LANDMARKS and score[block.path]]
    if not any(score[block.path] for block in content):
        content = _in_main_box([b for b in blocks if score[b.path] or b.around & HEADINGS], score, page)
    return "\n".join(block.text for block in content)


def _in_main_box(blocks: list[Block], score: dict[int, float], page: _Page) -> list[Block]:
    """The blocks in the smallest box that holds all paths with a high score.

    A box around it takes its place when text stands directly in that one too, as the main text may begin
    there and go on in smaller boxes.
    """
    least = min(THRESHOLD * max(score.values()), PROSE)
    rich = [block.box for block in blocks if score[block.path] >= least]
    direct = {block.box for block in blocks if score[block.path]}
    # What holds the first and the last box holds all between them.
    main, last = min(rich), max(rich)
    while not main <= last < page.ends[main]:
        main = page.parents[main]
    outer = main
    while outer:
        outer = page.parents[outer]
        if outer in direct:
            main = outer
    return [block for block in blocks if main <= block.box < page.ends[main]]


def extract_page_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points, in place of the html.

    White space inside a block becomes one space, blocks are joined by a line feed. Null, empty and
    unreadable html gives an empty text. Columns named ``text`` or ``n_chars``, in any case, are replaced.
    """

    @F.pandas_udf(StringType())
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    replaced = (html_col.lower(), "text", "n_chars")
    kept = [column for name, column in zip(pages.columns, all_columns(pages)) if name.lower() not in replaced]
    return (pages.select(*kept, extract(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
