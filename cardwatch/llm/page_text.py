"""Main text of web pages by tag-path ratios.

Text that belongs together stands at the end of the same kind of tag path
(``body/article/p``).  Per path the page's text length, link text and
punctuation are summed and divided by the number of its blocks; prose has long,
punctuated blocks, menus and notices have short ones.  The ratios are smoothed
over neighbouring paths, fused into one score and cut at a threshold.  The
elements around the winning paths are the article, and every block in them
counts, short ones too.

Menus, footers and the like are left out by their elements and roles.  Classes
and ids are no proof: a wrapper of the whole page may be named after its
sidebar, and a form may hold the whole page.  So such elements are left out
unless the page's own article is in them, or all of its prose.  How much text
they hold does not matter: comments may be longer than what they comment on.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose content is never read as markup or text.
_RAW = "script|style|noscript|template|iframe|svg|canvas|object|textarea|title|noframes|audio|video|math"

#: One comment, declaration, raw element or tag. Quotes may hold a ">".
_MARKUP = re.compile(
    rf"""<!--(?:>|->|.*?(?:-->|--!>|\Z))
    |<(?P<raw>{_RAW})(?=[\s/>])(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)

_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What a start tag closes, and the elements beyond which it doesn't look.
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

#: Elements and names that mark what surrounds an article.
_ASIDE = frozenset("nav footer aside menu button select label dialog search fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|adslot|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|nav\w*|menus?|sidebar\w*|side|footer|"
    r"foot|header|masthead|topbar|breadcrumbs?|pagination|pager|comments?|disqus\w*|respond|replies|reply|related|recommend\w*|share|sharing|social|"
    r"newsletter|subscribe|subscription|signup|login|popup|modal|overlay|search\w*|widgets?|toolbar|copyright|skip)(?=$|[\s_-])",
    re.I,
)
_PUNCTUATION = re.compile(r"[.,;:!?。，！？；：、।؟]")

#: Share of the best fused score that a path needs.
THRESHOLD = 0.25

_ARTICLE = re.compile(r"(?:article|main)\b")


@dataclass
class Block:
    """One block of text with the path and the element instances it stands in."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        return self.link_chars < len(self.text) and self.path[-1:] not in [(h,) for h in _HEADINGS] and bool(_PUNCTUATION.search(self.text))


@dataclass
class _Open:
    name: str
    label: str
    number: int
    outside: bool


@dataclass
class _Reader:
    """Walks through the markup and gathers blocks outside menus, footers and the like."""

    stack: list[_Open] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    link_parts: list[str] = field(default_factory=list)
    in_link: bool = False
    opened: int = 0
    named_aside: set[int] = field(default_factory=set)

    def text(self, raw: str) -> None:
        self.parts.append(raw)
        if self.in_link:
            self.link_parts.append(raw)

    def close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text and not (self.stack and self.stack[-1].outside):
            links = " ".join(html.unescape("".join(self.link_parts)).split())
            self.blocks.append(Block(tuple(e.label for e in self.stack), tuple(e.number for e in self.stack), text, len(links)))
        self.parts, self.link_parts = [], []

    def pop_to(self, names, scope=frozenset()) -> None:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at].name in names:
                del self.stack[at:]
                return
            if self.stack[at].name in scope:
                return

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = True
        elif name == "br":
            self.text(" ")
        hidden = _HIDDEN.search(attributes) if attributes else None
        if name not in _BLOCKS and not (name in _ASIDE or hidden) or name in _VOID and name != "hr":
            return
        self.close_block()
        self.in_link = self.in_link and name not in _BLOCKS
        if name == "hr":
            return
        if name in _BLOCKS:
            self.pop_to({"p"}, {"td", "th", "table", "button"})
            if name in _HEADINGS and self.stack and self.stack[-1].name in _HEADINGS:
                self.stack.pop()
        if name in _CLOSES:
            self.pop_to(_CLOSES[name], _SCOPES[name])
        named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        labels = f"{named.get('class', '')} {named.get('id', '')}"
        in_article = any(e.name in ("article", "main") for e in self.stack)
        outside = bool(
            self.stack and self.stack[-1].outside or hidden or name in _ASIDE or name == "header" and not in_article
            or named.get("role", "").lower() in _ASIDE_ROLES
        )
        self.opened += 1
        if name == "form" or name not in ("html", "body", "main", *_HEADINGS) and not (in_article and name == "header") and _ASIDE_NAMES.search(labels):
            self.named_aside.add(self.opened)
        self.stack.append(_Open(name, f"{name}.{named['class']}" if named.get("class") else name, self.opened, outside))

    def end(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        if any(e.name == name for e in self.stack):
            self.close_block()
            self.pop_to({name})


def _without_asides(blocks: list[Block], named_aside: set[int]) -> list[Block]:
    """Leave out the blocks in forms and elements named like asides, but for those around the page's own text."""
    for b in blocks:
        own = next((at for at, label in enumerate(b.path) if _ARTICLE.match(label) and b.elements[at] not in named_aside), None)
        if own is not None and b.is_prose:
            # The first article is the page's own; later ones may be comments or teasers.
            named_aside = named_aside - set(b.elements[:own])
            break
    prose = [b for b in blocks if b.is_prose]
    while prose and not any(named_aside.isdisjoint(b.elements) for b in prose):
        # All prose stands in such elements, so the outermost are wrappers.
        named_aside = named_aside - {next(n for n in b.elements if n in named_aside) for b in prose}
    return [b for b in blocks if named_aside.isdisjoint(b.elements)]


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, without those of menus, footers and forms."""
    reader, at = _Reader(), 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            reader.text(page[at : found.start()])
        at = found.end()
        if name := found["name"]:
            if found[0][-1] != ">":
                break  # the page ends within a tag
            reader.end(name.lower()) if found["end"] else reader.start(name.lower(), found["attributes"])
    reader.text(page[at:])
    reader.close_block()
    return _without_asides(reader.blocks, reader.named_aside) if reader.named_aside else reader.blocks


def path_scores(blocks: list[Block]) -> dict[tuple[str, ...], float]:
    """Fused and smoothed text and punctuation ratio of each tag path."""
    sums: dict[tuple[str, ...], list[int]] = {}
    for b in blocks:
        own = sums.setdefault(b.path, [0, 0, 0])
        own[0] += len(b.text) - b.link_chars
        own[1] += len(_PUNCTUATION.findall(b.text)) if b.link_chars < len(b.text) else 0
        own[2] += 1
    around: dict[tuple[str, ...], list[int]] = {}
    for path, own in sums.items():
        near = around.setdefault(path[:-1], [0, 0, 0])
        for i in range(3):
            near[i] += own[i]
    scores = {}
    for path, (chars, marks, n) in sums.items():
        near = around[path[:-1]]
        smooth_chars = (chars / n + near[0] / near[2]) / 2
        smooth_marks = (marks / n + near[1] / near[2]) / 2
        prior = 4.0 if any(map(_ARTICLE.match, path)) else 1.0
        # The whole text of a path counts too, or one long notice would outweigh an article of many paragraphs.
        scores[path] = prior * smooth_chars * (1 + smooth_marks) * (near[0] + 1)
    return scores


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; empty when there is none."""
    blocks = blocks_of(page or "")
    scores = path_scores(blocks)
    if not scores:
        return ""
    least = THRESHOLD * max(scores.values())
    winners = {path for path, score in scores.items() if score >= least}
    won = [b for b in blocks if b.path in winners]
    roots = {b.elements[max(0, len(b.path) - 2)] if b.elements else 0 for b in won}
    # An article or main element around a winner is the article as a whole.
    for b in won:
        roots.update(n for n, label in zip(b.elements, b.path) if _ARTICLE.match(label))
    # A paragraph may be one link; other blocks of links are menus.
    menu = lambda b: b.link_chars > 0.8 * len(b.text) and not any(map(_ARTICLE.match, b.path)) and b.path[-1:] != ("p",)
    return "\n".join(b.text for b in blocks if (b.path in winners or not roots.isdisjoint(b.elements)) and not menu(b))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html, any other columns).

    Returns page_id, url, text and n_chars (code points).  A null page gives an
    empty text; repeated rows stay repeated; an empty table gives no rows.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")
