"""Main text of web pages by tag-path ratios.

Paragraphs of an article share their path of tags from the root, and so do the
entries of a menu. For each path the mean text length and punctuation of its
blocks is taken, smoothed over neighbouring blocks and multiplied. Blocks above
the page's mean are content. The element around them is the article, and all
its blocks are returned, short ones too, but for parts that HTML or their class
names mark as something else. Where no <article> or <main> shows how far it
reaches, headings and prose beside that element belong to it too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?:script|style|noscript|template|textarea|iframe|svg|title|annotation|annotation-xml)(?=[\s/>]).*?(?:</(?:script|style|noscript|template|textarea|iframe|svg|title|annotation|annotation-xml)(?=[\s/>])[^>]*>|\Z)
    |<[!?][^>]*>
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>?
    |(?P<text>[^<]+|<)""",
    re.I | re.S | re.X,
)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# HTML elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# HTML elements that stand within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover".split()
)
# Elements that hold no part of an article.
APART = set("head nav footer aside button select dialog menu object audio video canvas map".split())
# Class names, ids and roles that mark such parts, as whole names: "sidebar" and
# "comments-area" do, "has-sidebar" and "no-comments" don't.
APART_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|post|entry|top|bottom|left|right|primary|secondary)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|nav|navbar|navigation|menu|breadcrumbs?"
    r"|footer|masthead|comments?|disqus|replies|notice|cookies?|consent|newsletter|subscribe|share|sharing|social"
    r"|related|popup|modal|complementary|contentinfo|search|login|signup)"
    r"(?:[_-](?:area|list|section|container|wrapper|wrap|box|bar|block|widget|inner|posts?|articles|links|icons|buttons?"
    r"|slot|unit|banner|notice|consent|form|thread|menu|nav|top|bottom|left|right|primary|secondary|\d+))*(?!\S)",
    re.I,
)
# Words that mark such parts wherever they stand in a name, as in "wp-cookie-banner",
# unless the name says what the element has or lacks.
APART_WORDS = re.compile(
    r"(?<!\S)(?!\S*(?<![^\s_-])(?:has|with|no|without|is|hide)(?![^\s_-]))\S*?(?<![^\s_-])"
    r"(?:advert\w*|sponsored|side-?bar|comments?|responses|disqus|cookies?|consent|newsletter|sharing|share|related|breadcrumbs?)(?![^\s_-])",
    re.I,
)
# Elements nested deeper than this stand beside each other, as in browsers.
DEEPEST = 512
# Lists of links to other pages: so many blocks in a row that are links for the most part.
LINKS, LINKED = 3, 0.8
# The share of a page's text from which an element holds the page, whatever its name.
MOST = 0.8
# Elements whose start ends an open element of the second set, as HTML defines.
ENDED_BY = {
    **dict.fromkeys(["li"], {"li"}),
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["tr"], {"tr", "td", "th"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["option"], {"option"}),
    **dict.fromkeys(["body"], {"head"}),
}
# Elements that an end implied from within does not reach across.
SCOPES = set("html body table ul ol dl article section main div td th blockquote".split())
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "blockquote", "pre", "figcaption"}
SENTENCE_END = re.compile(r"[.!?…。！？؟]")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    depth: int
    in_article: bool
    path: int
    apart: bool
    # Whether its name, or being a form, marks it; see _unmarked.
    named_apart: bool


@dataclass
class Block:
    element: Element
    text: str
    # The share of the text within links.
    linked: float = 0.0


def _open(tag: str, attributes: str, parent: Element, paths: dict[tuple[int, str], int]) -> Element:
    apart = parent.apart or tag in APART
    names = ""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        apart |= name.lower() == "hidden"
        names += " " + "".join(values)
    named_apart = False
    if tag not in ARTICLES | {"html", "body"}:
        apart |= tag == "header" and not parent.in_article
        named_apart = tag == "form" or bool(names and (APART_NAMES.search(names) or APART_WORDS.search(names)))
    path = paths.setdefault((parent.path, f"{tag}.{names}"), len(paths) + 1)
    return Element(tag, parent, parent.depth + 1, parent.in_article or tag in ARTICLES, path, apart, named_apart)


def page_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, white space turned into one blank
    and references decoded, without scripts, styles and comments."""
    blocks: list[Block] = []
    paths: dict[tuple[int, str], int] = {}
    at = Element("", None, 0, False, 0, False, False)
    pieces: list[str] = []
    in_link, linked = False, 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append(Block(at, text, linked / len(text)))
            pieces.clear()
            linked = 0

    for token in TOKEN.finditer(html):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            pieces.append(unescape(token["text"]))
            linked += len(pieces[-1].strip()) if in_link else 0
        elif not tag:
            continue
        elif tag in INLINE:
            pieces.append(" " if tag == "br" else "")
            if tag == "a":
                in_link = not token["end"] and "href" in token["attributes"].lower()
        elif token["end"]:
            finish()
            found: Element | None = at
            while found and found.tag != tag:
                found = found.parent
            if found and found.parent:
                at = found.parent
        else:
            finish()
            ended = ENDED_BY.get(tag, set()) | {"p"}
            open_one: Element | None = at
            while open_one and open_one.tag and (open_one.tag in ended or open_one.tag not in SCOPES):
                if open_one.tag in ended and open_one.parent:
                    at = open_one.parent
                open_one = open_one.parent
            if tag not in VOID:
                around = at.parent if at.depth >= DEEPEST and at.parent else at
                at = _open(tag, token["attributes"], around, paths)
    finish()
    return blocks


def path_scores(blocks: list[Block]) -> np.ndarray:
    """For each block its path's mean text length times mean punctuation, both
    smoothed over the blocks around it."""
    sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for b in blocks:
        sums[b.element.path] += (len(b.text), len(PUNCTUATION.findall(b.text)), 1)
    ratios = np.array([sums[b.element.path][:2] / sums[b.element.path][2] for b in blocks])
    around = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = around[:-2] / 4 + around[1:-1] / 2 + around[2:] / 4
    return smooth[:, 0] * (1 + smooth[:, 1])


def _without_link_lists(blocks: list[Block]) -> list[Block]:
    """The blocks without lists of links, such as "More stories", and their headings."""
    kept: list[Block] = []
    for are_links, group in groupby(blocks, key=lambda b: b.linked >= LINKED and b.element.tag not in HEADINGS):
        run = list(group)
        if not are_links or len(run) < LINKS:
            kept += run
        elif kept and kept[-1].element.tag in HEADINGS and len(kept) > 1:
            kept.pop()
    return kept


def _line(element: Element) -> list[Element]:
    """The elements from the root to this one."""
    line = [element]
    while line[-1].parent:
        line.append(line[-1].parent)
    return line[::-1]


def _unmarked(blocks: list[Block]) -> list[Block]:
    """The blocks outside of parts marked as something else. A name or a form
    marks no element that holds most of the page's text, or all its articles."""
    blocks = [b for b in blocks if not b.element.apart]
    inside: dict[Element, int] = defaultdict(int)
    articles: dict[Element, int] = defaultdict(int)
    total = in_articles = 0
    lines = [_line(b.element) for b in blocks]
    for b, line in zip(blocks, lines, strict=True):
        size = len(b.text)
        innermost = max((i for i, e in enumerate(line) if e.tag in ARTICLES), default=-1)
        total += size
        in_articles += size * (innermost >= 0)
        for i, e in enumerate(line):
            if e.named_apart:
                inside[e] += size
                articles[e] += size * (i < innermost)
    marked = {e for e, size in inside.items() if size < MOST * total and not 0 < articles[e] == in_articles}
    return [b for b, line in zip(blocks, lines, strict=True) if marked.isdisjoint(line)]


def _with_surroundings(article: Element, blocks: list[Block], lines: list[list[Element]]) -> list[Block]:
    """The element's blocks, and those of the parts beside it and beside the
    elements around it that are mostly headings, paragraphs or sentences."""
    trunk = _line(article)
    parts = []
    for b, line in zip(blocks, lines, strict=True):
        depth = sum(x is y for x, y in zip(line, trunk, strict=False))
        parts.append(id(article) if depth == len(trunk) else id(line[depth]) if depth < len(line) else id(b))
    prose: dict[int, int] = defaultdict(int)
    for b, part in zip(blocks, parts, strict=True):
        is_prose = b.element.tag in PROSE or SENTENCE_END.search(b.text)
        prose[part] += len(b.text) if is_prose else -len(b.text)
    return [b for b, part in zip(blocks, parts, strict=True) if part == id(article) or prose[part] > 0]


def main_text(html: str | None) -> str:
    """The page's article, one line a block."""
    blocks = _without_link_lists(_unmarked(page_blocks(html or "")))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    lines = [_line(b.element) for b in blocks]
    content = [line for line, score in zip(lines, scores, strict=True) if score >= scores.mean()]
    depth = 0
    while all(len(line) > depth and line[depth] is content[0][depth] for line in content):
        depth += 1
    around = content[0][:depth]
    article = next((e for e in around if e.tag in ARTICLES), None)
    if article:
        found = [b for b, line in zip(blocks, lines, strict=True) if article in line]
    else:
        article = next(e for e in reversed(around) if not e.tag or e.tag in SCOPES)
        found = _with_surroundings(article, blocks, lines)
    return "\n".join(b.text for b in found)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html column and with ``text``, each page's main
    text, and ``n_chars``, its length in code points.

    Whole pages are read. A null or empty page, or one without text outside
    menus and the like, gives an empty text. Columns already named ``text`` or
    ``n_chars`` are replaced. Repeated rows are extracted like any other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html) for html in batch[html_col]]
            yield batch[kept].assign(text=text, n_chars=[len(t) for t in text])

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept, html_col).mapInPandas(run, schema)
