"""The main text of web pages, without templates or models.

A page is cut into blocks of text.  A first pass judges each block by itself,
from the elements it lies in, its links, its length and how many of its words
are stop words, and leaves short or unclear blocks open.  A second pass gives an
open block the label of the nearest decided one.

Names such as "sidebar" may describe a part of the page or the layout of all of
it, and article elements may hold the article or teasers.  Both are judged by
where the page's prose stands.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.tables import handing_back, record_batch
from recurra.sources.tables import load_table

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this to was
    we were which will with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist mit
    nach nicht noch oder sein sich sie sind so über um und von war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et être il ils je la le les leur mais ne nous on ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al como con de del el ella en es esta este fue ha la las lo los más me no o para pero por que se si sin su sus un una y ya
""".split())
#: Elements whose content is never shown as text.
HIDDEN = ["script", "style", "template", "noscript", "textarea", "title", "svg", "annotation", "iframe", "object", "select", "canvas"]
#: Elements that hold something other than the article.
ASIDE = frozenset(["nav", "footer", "aside", "form", "menu", "dialog", "button"])
ARTICLE = frozenset(["article", "main"])
#: Elements that start and end a block of text.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul
""".split())
#: Blocks that may hold further blocks, and so must be closed in order.
CONTAINERS = BLOCKS - frozenset("p li dd dt td th tr h1 h2 h3 h4 h5 h6 hr option html body head".split())
#: Words in an element's class, id or role that mark it as not being part of the article.
ASIDE_NAMES = re.compile(r"""(?x) (?<![a-z]) (?<!\bno-) (?<!\bhas-) (?<!\bwith-) (?<!\bwithout-) (?: ad | ads | advert\w* | adsense | sponsor\w* | promo\w* | banner | cookies? | consent | gdpr
    | notice | alert | popup | modal | overlay | newsletter | subscri\w+ | signup | login | share | sharing | social | related
    | recommend\w* | comments? | commentlist | disqus | replies | respond | sidebar | side | widget\w* | menu | nav | navbar | navigation
    | breadcrumbs? | pagination | pager | footer | masthead | topbar | toolbar | search | complementary | contentinfo ) (?![a-z])""")

#: Words that mark readers' comments, which are left out however long they are.
COMMENT_NAMES = re.compile(r"(?<![a-z])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)(?:comments?|commentlist|disqus|replies|respond)(?![a-z])")

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]*+"|'[^']*+')*+|[^>]*)>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_END = {name: re.compile(rf"</{name}\s*[^>]*>", re.I) for name in HIDDEN}
_WORD = re.compile(r"[^\W\d_]+")
_STOP = re.compile(r"[.!?\u3002\uff01\uff1f\u061f\u0964]")
#: A name describes the layout if less than this share of the prose stands outside the elements that bear such names.
LEAST_SHARE = 0.1
#: Article elements are teasers if the prose outside them is so many times as long as the longest one's text.
TEASER_RATIO = 2

GOOD, BAD, OPEN = 1, 0, -1


class Block(NamedTuple):
    """A block's text, its letters within links, and where it lies; ``named`` counts the elements around it with telling names."""

    text: str
    linked: int
    aside: bool
    article: int
    named: int
    comment: bool


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order; ``article`` numbers the article element a block lies in, 0 for none."""
    out: list[Block] = []
    text: list[str] = []
    linked, in_link, at, articles = 0, False, 0, 0
    stack: list[tuple[str, bool, int, int, bool]] = [("", False, 0, 0, False)]

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            if in_link:
                linked += len(piece.strip())

    def end() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            out.append(Block(joined, linked, *stack[-1][1:]))
        text.clear()
        linked = 0

    while tag := _TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _END:
            if not tag[1] and not tag[3].endswith("/"):
                close = _END[name].search(page, at)
                at = close.end() if close else len(page)
        elif name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not tag[1]
        elif name in BLOCKS:
            end()
            in_link = False
            if name not in CONTAINERS:
                continue
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            else:
                _, aside, article, named, comment = stack[-1]
                if name in ARTICLE and not article:
                    articles += 1
                    article, named = articles, 0
                aside = aside or name in ASIDE or name == "header" and not article
                names = [m[1].lower() for m in _NAMES.finditer(tag[3])] if tag[3] else []
                comment = comment or any(map(COMMENT_NAMES.search, names))
                if not aside and name not in ARTICLE:
                    named += any(map(ASIDE_NAMES.search, names))
                stack.append((name, aside, article, named, comment))
    add(page[at:])
    end()
    return out


def _mostly_linked(block: Block) -> bool:
    return block.linked > 0.5 * len(block.text)


def first_label(block: Block) -> int:
    """What a block is by itself: part of the main text, something else, or open."""
    if block.aside:
        return BAD
    length = len(block.text)
    if _mostly_linked(block):
        return BAD
    if length < 70:
        return OPEN
    words = _WORD.findall(block.text.lower())
    density = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    # Other scripts have no stop words here: sentences show by their punctuation.
    if density >= 0.2 or sum(c > "\u024f" for c in block.text) > 0.5 * length and _STOP.search(block.text):
        return GOOD
    # An article element vouches for texts that are no prose, such as tables and lists.
    return OPEN if block.article or density >= 0.1 else BAD


def _without_named(found: list[Block], labels: list[int]) -> list[Block]:
    """The blocks, with those marked as aside whose elements' names set them apart from the rest of their article or page."""
    prose: dict[int, Counter[int]] = {}
    for wanted in (GOOD, OPEN):
        sizes: dict[int, Counter[int]] = {}
        for block, label in zip(found, labels, strict=True):
            if label == wanted:
                sizes.setdefault(block.article, Counter())[block.named] += len(block.text)
        prose = sizes | prose
    layout = {}
    for article, size in prose.items():
        depths = sorted(size)
        layout[article] = next(d for d in depths if sum(size[k] for k in depths if k <= d) >= LEAST_SHARE * size.total())
    return [b._replace(aside=True) if b.named > layout.get(b.article, 0) else b for b in found]


def main_text(page: str | None) -> str:
    """The main text of an HTML page, its blocks joined by single spaces; empty if there is none."""
    found = blocks(page or "")
    labels = [first_label(b) for b in found]
    # Where all prose lies within such names, they describe the page.
    if any(b.comment for b in found) and any(label == GOOD and not b.comment for b, label in zip(found, labels, strict=True)):
        found = [b._replace(aside=b.aside or b.comment) for b in found]
        labels = [first_label(b) for b in found]
    # A paragraph that is one link belongs to the article; links in a row are a list of links.
    lone = [i for i, b in enumerate(found) if b.article and _mostly_linked(b) and first_label(b._replace(linked=0)) == GOOD
            and not any(_mostly_linked(near) for near in found[max(0, i - 1):i] + found[i + 1:i + 2])]
    for i in lone:
        found[i], labels[i] = found[i]._replace(linked=0), GOOD
    if any(b.named for b in found):
        found = _without_named(found, labels)
        labels = [BAD if b.aside else label for b, label in zip(found, labels, strict=True)]
    if any(b.article and not b.aside for b in found):
        prose: Counter[int] = Counter()
        for block, label in zip(found, labels, strict=True):
            prose[block.article] += len(block.text) * (label == GOOD or label == OPEN and block.article > 0)
        if prose[0] > TEASER_RATIO * max(size for article, size in prose.items() if article):
            found = [b._replace(article=0) for b in found]
            labels = [first_label(b) for b in found]
        else:
            labels = [label if b.article else BAD for b, label in zip(found, labels, strict=True)]
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label == OPEN:
            # Blocks outside the block's own article say nothing about it.
            near = [(abs(j - i), -labels[j]) for j in _decided(labels, i)
                    if found[j].article == block.article and not (block.article and found[j].aside)]
            label = -min(near)[1] if near else (GOOD if block.article else BAD)
        if label == GOOD:
            kept.append(block.text)
    return " ".join(kept)


def _decided(labels: list[int], i: int) -> Iterator[int]:
    """The nearest decided blocks before and after block ``i``."""
    for step in (range(i - 1, -1, -1), range(i + 1, len(labels))):
        found = next((j for j in step if labels[j] != OPEN), None)
        if found is not None:
            yield found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for each page; a null page has an empty text."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield record_batch(page_id=batch.column("page_id"), url=batch.column("url"), text=pa.array(texts, pa.string()),
                               n_chars=pa.array([len(t) for t in texts], pa.int64()))

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(handing_back(extract), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(load_table(spark, source, "pages"))
