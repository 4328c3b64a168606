"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the more of its text is links. The element with the most points
holds the article. Its text blocks are kept, and those of siblings that have
enough points of their own, except for parts whose tag or class marks them as
menus, adverts, comments and the like. Such a mark doesn't count on an element
that holds the article itself. On a page without an article or main element all
blocks beside the best element are kept too, unless they are mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never read as markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that never hold article text.
TEXTLESS = {"button", "select", "template", "svg", "object", "canvas", "audio", "video", "map"}
#: Elements around an article rather than in it.
NOISE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
#: Classes, ids and roles that mark an element as no part of the article.
NOISE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
               "discussion", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "promoted", "related",
               "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
               "sponsored", "subscribe", "toolbar", "widget"}
#: The same with a word for their place or kind: "site-footer" and "comment-list", but not "has-sidebar".
NOISE_NAME = re.compile(rf"""(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|cookie|social|banner|article|post|
                             user|reader|google|email)-)?
                             (?:{"|".join(sorted(NOISE_WORDS))})
                             (?:-(?:area|bar|banner|block|box|buttons|container|form|inner|left|links|list|media|menu|notice|
                             articles|posts|right|section|signup|slot|this|thread|top|bottom|unit|us|widget|wrap|wrapper|\d+))?""", re.X)
HEADER_NAME = re.compile(r"(?:(?:site|page|main|global|top)-)?header")
#: Discussions are often longer than the article they are about.
DISCUSSION = re.compile(r"comment|discuss|disqus|repl|respond", re.I)
COMMENTS = re.compile(r"comment|disqus|repl|respond", re.I)
ARTICLE = ("article", "main")
#: Elements that start a new text block.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | NOISE_TAGS | TEXTLESS
VOID = {"hr", "br", "img", "input", "link", "meta", "area", "base", "col", "embed", "source", "track", "wbr"}
#: An element that a new one of these ends, if it is still open, and where the search for it stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)> | <[!?/][^>]*(?:>|\Z)
                        | <[a-zA-Z][^>]*(?:>|\Z)""", re.S | re.X)
MARKS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ANCHOR = re.compile(r"<(/?)a(?=[\s>])", re.I)
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements nested deeper count as siblings, as in browsers.
MAX_DEPTH = 500
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    attributes: str = ""
    marked: bool = False
    textless: bool = False
    depth: int = 0

    def path(self) -> Iterator[Element]:
        """The element and all around it."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


@dataclass
class Block:
    element: Element
    text: str
    linked: float  # share of the text that is links

    @property
    def noise(self) -> bool:
        return any(e.marked for e in self.element.path())


def _is_marked(tag: str, attributes: str, parent: Element) -> bool:
    """Whether the tag or a whole class, id or role names something other than article text.

    An id is often made from the heading of a passage, such as "search" or
    "discussion". It therefore counts only on plain containers, and on a section only
    if it names comments.
    """
    if tag in NOISE_TAGS:
        return True
    if tag == "header" and not any(e.tag in ARTICLE for e in parent.path()):
        return True  # a page's header; an article's own one has its title
    if not attributes or tag in ("html", "body", *ARTICLE):
        return False
    names = {re.sub(r"[-_]+", "-", re.sub(r"([a-z])([A-Z])", r"\1-\2", name)).lower()
             for kind, value in MARKS.findall(attributes) for name in value.strip("\"'").split()
             if kind.lower() != "id" or tag in BLOCKS - HEADINGS - {"section"} or tag == "section" and COMMENTS.match(name)}
    return (any(NOISE_NAME.fullmatch(n) for n in names) or bool(HIDDEN.search(attributes))
            or any(HEADER_NAME.fullmatch(n) for n in names) and not any(e.tag in ARTICLE for e in parent.path()))


def _element_ends(html: str) -> dict[int, int]:
    """Where the elements end whose tags end at the keys; those that hold an article or never end are left out."""
    ends: dict[int, int] = {}
    open_: dict[str, list[int]] = {}
    for found in MARKUP.finditer(html):
        tag = (found[2] or "").lower()
        if tag in ARTICLE:
            open_.clear()
        elif tag and not found[1]:
            open_.setdefault(tag, []).append(found.end())
        elif tag and open_.get(tag):
            ends[open_[tag].pop()] = found.end()
    return ends


def main_text(html: str | None) -> str:
    """The article of a page, one line per text block; empty if there is none."""
    html = html or ""
    here = Element("", None)
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, open_link, in_code = 0, False, False, False
    ends: dict[int, int] | None = None

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            blocks.append(Block(here, text, min(linked / len(text), 1)))
        parts.clear()
        linked = 0

    def close(tags: set[str], stop: set[str]) -> None:
        nonlocal here
        at = here
        while at.parent and at.tag not in tags:
            if at.tag in stop:
                return
            at = at.parent
        if at.parent:
            here = at.parent

    at = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not here.textless:
            parts.append(text := unescape(text))
            linked += len(text) if in_link else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in RAW and not found[1]:
            end = re.compile(rf"</{tag}[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif (tag and not found[1] and tag not in VOID | BLOCKS and found[3] and not in_code and here.tag != "pre"
              and _is_marked(tag, found[3], here)):
            ends = _element_ends(html) if ends is None else ends
            at = ends.get(at, at)  # behind an inline notice or advert
        elif tag == "a":
            in_link = not found[1] and bool(LINK.search(found[3] or ""))
            if in_link:  # one that isn't closed before the next link ends with its block
                after = ANCHOR.search(html, at)
                open_link = not after or not after[1]
        elif tag == "code":
            in_code = not found[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            in_code = False
            in_link = in_link and not open_link
            if found[1]:
                close({tag}, set())
            else:
                close({"p"}, BLOCKS - {"p"})
                if tag in ENDS:
                    close(*ENDS[tag])
                if tag not in VOID:
                    attributes = found[3] or ""
                    parent = here if here.depth < MAX_DEPTH or not here.parent else here.parent
                    here = Element(tag, parent, attributes, _is_marked(tag, attributes, parent), here.textless or tag in TEXTLESS, parent.depth + 1)
    end_block()
    return "\n".join(b.text for b in _article(blocks))


def _points(blocks: list[Block]) -> dict[Element, float]:
    """Points of all elements around the blocks."""
    points: dict[Element, float] = {}
    for block in blocks:
        # points for the element itself, half of them for each one further out
        share = (1 + block.text.count(",") + min(len(block.text) / 100, 3)) * (1 - block.linked)
        at = block.element
        for element in (at.parent if at.tag in ("p", "pre", "blockquote", "li", "td") and at.parent else at).path():
            points[element] = points.get(element, 0) + share
            share /= 2
    return points


def _unmark(blocks: list[Block], clean: dict[Element, float]) -> bool:
    """Take the marks off the elements around the article, if it is in marked ones; ``clean`` has the points outside these."""
    points = _points(blocks)
    best = max(clean.values(), default=0)
    top = max(points, key=points.__getitem__)
    own = [e for e in points if e.tag in ARTICLE and points[e] > 0]
    if own and not any(e.tag in ARTICLE for e in clean):
        top = max(own, key=points.__getitem__)
        found = top.tag == "main" or points[top] >= best
    else:
        found = points[top] > 5 * max(best, 1) and not any(e.marked and e.tag in NOISE_TAGS - {"form"} for e in top.path())
    if not found or best and any(e.marked and DISCUSSION.search(e.attributes) for e in top.path()):
        return False
    for element in top.path():
        element.marked = False
    return True


def _article(blocks: list[Block]) -> list[Block]:
    """The blocks that belong to the article, in page order."""
    kept = [b for b in blocks if not b.noise]
    points = _points(kept)
    if len(kept) < len(blocks) and _unmark(blocks, points):
        kept = [b for b in blocks if not b.noise]
        points = _points(kept)
    if not kept:
        return []
    best = max(points, key=points.__getitem__)
    article = next((e for e in best.path() if e.tag in ARTICLE), None)
    if article is None:  # its parts can lie anywhere beside the best one
        return [b for b in kept if b.linked <= 0.5 or best in b.element.path()]

    def beside(e: Element) -> bool:
        return (e.parent is article.parent and e.parent is not None and e.parent.tag not in ("", "html")
                and (e.tag in ("p", "pre", "h1", "h2") or points.get(e, 0) >= points[article] / 5))

    return [b for b in kept if any(e is article or beside(e) for e in b.element.path())]


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars (code points of the text).

    White space inside a block becomes one space, blocks are joined by a line
    break. Pages without html or without an article have an empty text. Rows
    are read one by one, repeated ones too; other columns are ignored. Very long
    pages are read whole, in time that grows with their length.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
