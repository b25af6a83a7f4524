"""The main text of web pages by the distribution of text over their blocks.

A page is read into blocks of text in page order. Elements that are never part of an article
(menus, adverts, forms, scripts, ...) leave blank lines in their place. The text lengths are
summed over a window that slides over the lines: where the sum leaves zero is a surge point,
where it falls back to zero a dive point. The text between the two is kept if the sum rises
high enough on the way, or if the page itself marks the stretch as its article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 86             # a window sum that only running text reaches

# Quotes open a value only after an equals sign; a value that is never closed ends with its tag.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|template|noscript|iframe|textarea|svg|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})(?:>|\Z)"
    r"|<[/!?][^>]*(?:>|\Z)"
    r"|([^<]+|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDING = re.compile(r"display\s*:\s*none", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd
    label mark q s samp small span strike strong sub sup time tt u var wbr br""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track wbr""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = frozenset("p blockquote pre li ul ol dl dt dd".split()) | HEADINGS | INLINE
MARKED = frozenset("article main".split())
LEFT_OUT = frozenset("""head nav footer aside form menu dialog button select audio video canvas
    object header""".split())
# Elements whose class, id and role say nothing about their place: they are parts of a text, or the page.
UNNAMED = frozenset("html body p".split()) | HEADINGS | INLINE
# Open elements that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
            "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Words of class, id and role attributes that name what stands around an article.
AROUND = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies footer gdpr login menu menubar modal nav navbar
    navigation newsletter notice outbrain pager pagination popup promo promotion recommended related
    search share sharing sidebar signup social sponsor sponsored subscribe subscription taboola
    toolbar widget""".split())
# Those of reader comments, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus replies responses".split())
# A name with one of these says what an element has or allows, not what it is (has-sidebar).
STATES = frozenset("has with without no open closed enabled disabled".split())


@dataclass(slots=True, eq=False)
class Element:
    """An open element of a page."""

    tag: str
    start: int                              # where its tag starts; -1: the page itself
    out: bool = False                       # not part of the article
    marked: bool = False                    # in an article that the page marks
    container: Element | None = None        # the nearest element, or this, that is no text block
    chars: int = 0                          # text of the blocks that it is the container of
    before: tuple[int, int] | None = None   # marked and running text before it, if it may hold the article


@dataclass(slots=True)
class Survey:
    """Where the elements start that hold most of a page's article, whatever their names say
    (``holders``), and those that are the containers of running text (``running``).

    The article is the text that the page marks as such or, without marks, its running text.
    """

    holders: set[int] = field(default_factory=set)
    running: set[int] = field(default_factory=set)


def names_of(attributes: str) -> tuple[bool, set[str]]:
    """Whether an element is hidden, and the words of its class, id and role."""
    hidden, words = False, set()
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "style" and HIDING.search(value)):
            hidden = True
        elif name in ("class", "id", "role"):
            for part in value.split():
                found = {word.lower() for word in NAME_PART.findall(part)}
                if STATES.isdisjoint(found):
                    words |= found
    return hidden, words


def place_of(tag: str, attributes: str, in_article: bool, by_name: bool) -> tuple[bool, bool]:
    """Whether an element seems to stand around the article, and if so whether it can still be
    wrapped around it: a form, or one that only its class, id or role names so.

    Hidden elements and reader comments never hold the article.
    """
    hidden, words = names_of(attributes) if attributes else (False, set())
    if tag in UNNAMED:
        words = set()
    if hidden or not COMMENTS.isdisjoint(words):
        return True, False
    if tag in LEFT_OUT:
        return not (tag == "header" and in_article), tag == "form"
    return by_name and not AROUND.isdisjoint(words), tag not in TEXT_BLOCKS


def page_lines(page: str, by_name: bool = True, known: Survey | None = None
               ) -> tuple[list[tuple[str, str, bool]], Survey]:
    """The blocks of a page as (text, tag, inside a marked article), left-out elements as blanks,
    and what they say about the page.

    ``by_name`` also leaves out elements whose class, id or role says that they stand around
    the article, but not the ``known`` holders of it; the containers of running text get no
    blanks. Without ``known``, no element that may hold the article is left out. Character
    references are decoded and white space becomes one space.
    """
    lines: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    whole = Element("", -1)
    whole.container = whole
    stack, is_open = [whole], Counter()
    seen, held = [0, 0], {}                 # marked and running text so far; that in each holder
    found_out = Survey()

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            top = stack[-1]
            lines.append((text, top.tag, top.marked))
            top.container.chars += len(text)
            seen[0] += len(text) * top.marked
            seen[1] += len(text) * (len(text) * WINDOW_LINES >= SURGE_CHARS)

    def close() -> None:
        element = stack.pop()
        is_open[element.tag] -= 1
        if element.before:
            held[element.start] = [now - then for now, then in zip(seen, element.before, strict=True)]
        if element.chars >= SURGE_CHARS:
            found_out.running.add(element.start)

    def gap(left_out: bool) -> None:
        """Blank lines end a stretch of text, but not inside an article, nor inside an
        element that itself holds running text: the text may go on after an advert.
        Only text before an article counts at its borders."""
        top = stack[-1]
        if not top.marked and top.chars < SURGE_CHARS and not (
                left_out and known and top.start in known.running):
            lines.extend([("", "", False)] * WINDOW_LINES)

    for token in TOKEN.finditer(page):
        _, slash, tag, attributes, text = token.groups()
        if text is not None:
            if not stack[-1].out:
                parts.append(html.unescape(text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br" and not stack[-1].out:
            parts.append(" ")
        if tag in INLINE and (slash or tag in VOID or not attributes) and not (
                slash and stack[-1].tag == tag):
            continue
        if tag not in INLINE:
            end_block()
            # A paragraph ends where the next block begins or its parent ends.
            while stack[-1].tag in ("p", *INLINE):
                close()
        if slash:
            if is_open[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
                if tag in MARKED:
                    gap(False)
            continue
        if tag in VOID:
            continue
        while stack[-1].tag in ENDED_BY.get(tag, ()) or (tag == "body" and len(stack) > 1):
            close()
        top = stack[-1]
        leaves, may_hold = (False, False) if top.out else place_of(tag, attributes, top.marked, by_name)
        holds = leaves and may_hold and (known is None or token.start() in known.holders)
        leaves = leaves and not holds
        if tag in INLINE and not leaves:
            continue
        starts = tag in MARKED and not top.out
        if leaves or starts:
            gap(leaves)
        element = Element(tag, token.start(), top.out or leaves, (top.marked or starts) and not leaves)
        element.container = top.container if tag in TEXT_BLOCKS else element
        element.before = tuple(seen) if holds else None
        stack.append(element)
        is_open[tag] += 1
    end_block()
    while stack:
        close()
    kind = 0 if seen[0] else 1
    found_out.holders.update(start for start, sizes in held.items() if 2 * sizes[kind] > seen[kind])
    return lines, found_out


def between_surge_and_dive(lines: list[tuple[str, str, bool]]) -> list[str]:
    """The blocks of every stretch of text that rises to running text.

    Where the page marks articles, those stretches are kept whatever their length and the
    others are not. If no stretch rises far enough, those with the highest sum are kept. A
    main heading that stands apart before text without a heading is its title.
    """
    sizes = [len(text) for text, *_ in lines]
    sums = [sum(sizes[i:i + WINDOW_LINES]) for i in range(len(sizes))]
    stretches: list[tuple[int, int]] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i                                # surge
        elif not total and start is not None:
            stretches.append((start, i))             # dive
            start = None
    marked = [s for s in stretches if any(lines[i][2] for i in range(*s))]
    highest = max((max(sums[a:b]) for a, b in stretches), default=0)
    kept = marked or [(a, b) for a, b in stretches
                      if max(sums[a:b]) >= min(SURGE_CHARS, highest)]
    blocks = [lines[i] for a, b in kept for i in range(a, b) if sizes[i]]
    if blocks and not marked and blocks[0][1] not in HEADINGS:
        blocks = [line for line in lines[:kept[0][0]] if line[1] == "h1"][-1:] + blocks
    return [text for text, *_ in blocks]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by an empty line (empty if there is none)."""
    page = page or ""
    _, known = page_lines(page)
    return "\n\n".join(between_surge_and_dive(page_lines(page, known=known)[0])
                       or between_surge_and_dive(page_lines(page, False, known)[0]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column html (null: empty).

    Broken and cut-off markup is read as far as it goes. Every row, repeated ones too, and all
    columns are kept (an earlier text column is replaced); an empty table gives an empty one.
    """
    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return htmls.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))
