"""Main text of web pages by tag-path ratios.

Text nodes that share a root-to-leaf tag path tend to play the same part on a
page. For every path the text length outside links and the punctuation per node are added
up, smoothed over neighbouring paths of the same part of the page, and fused into one score. Paths
that score well against the page's best one show where the content is; all of that
part of the page is kept, short lists, headings and tables included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources import read_table

#: Elements whose content is never text of the page. Without an end tag, the first kind swallows the rest of the page.
SWALLOWING = frozenset("script style textarea title".split())
OPAQUE = SWALLOWING | frozenset("noscript template select iframe svg math object video audio canvas".split())
TAG = re.compile(r"<(/?)([a-z][^\s/>]*+)", re.IGNORECASE)
QUOTE = re.compile(r"""=\s*+(["'])""")
#: Elements that neither start a block nor take part in a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr br img input link meta base area col embed param source track label".split()
)
VOID = frozenset(["hr"])
#: An opening tag of the first kind ends an open element of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BESIDE_TEXT = frozenset("head nav header footer aside form menu dialog button fieldset".split())
ROLE = (
    r"(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|nav[a-z]*|menu[a-z]*|breadcrumbs?|foot[a-z]*|head|header|masthead|"
    r"side-?bar[a-z]*|aside|widgets?|cookies?|consent|notices?|alert|popup|modal|comments?|replies|disqus|share|sharing|"
    r"social[a-z]*|related|recommended|newsletter|subscribe|login|signup|search|copyright|legal|skip)"
)
PLACE = r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|area|list|box|bar|section|\d+)"
#: A whole class, id or role made of role words and places; "has-sidebar" or "comments-open" tell of something else.
BESIDE_ROLE = re.compile(rf"(?:{PLACE}[-_]+)*{ROLE}\d*(?:[-_]+(?:{ROLE}|{PLACE})\d*)*", re.IGNORECASE)
#: Elements that hold the text whatever they are called.
CONTENT = frozenset(["article", "main"])
PAGE = frozenset(["html", "body"])
#: Elements that belong to the text around them; all others group what they hold.
TEXTUAL = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption colgroup thead tbody tfoot tr td th blockquote pre figure "
    "figcaption details summary address center".split()
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]++))?""")
#: Inside the text an id names what a section is about, unless readers speak there.
READERS = re.compile(r"(?:comments?|replies|respond|disqus)(?:[-_][a-z]+)*", re.IGNORECASE)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?、。，]")

#: Weight of paths inside an article element, and the share of the best path's score that a path needs.
ARTICLE_WEIGHT = 20.0
LEAST_SHARE = 0.05


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed block element. Elements of one ``path`` have the same names from the page down.

    ``group`` is the path of the part of the page that an element belongs to: the outermost article or main element
    around it, or else the nearest element that groups others. ``wraps`` marks elements around the page's leading articles.
    """

    name: str
    path: int
    parent: Element | None = None
    beside: bool = False
    hidden: bool = False
    article: Element | None = None
    group: int = 0
    content: bool = False
    length: int = 0
    wraps: bool = False
    weight: float = 1.0


def tags(html: str) -> Iterator[tuple[str, str, str, str]]:
    """The page as text before each tag, ``/`` for an end tag, its lower-case name, and its attributes.

    The last text has no name. Comments and opaque elements are left out. Every search goes on where the last one
    ended or is not repeated, so time grows with the length of the page, whatever is left unclosed.
    """
    at, begin, missing = 0, 0, set()

    def find(what: str, start: int) -> int:
        """Where ``what`` occurs next, or -1; looked for in vain only once."""
        found = -1 if what in missing else html.find(what, start)
        if found < 0:
            missing.add(what)
        return found

    while (at := find("<", at)) >= 0:
        tag = TAG.match(html, at)
        if not tag and html[at + 1 : at + 2] not in ("!", "?", "/"):
            at += 1  # a plain character
            continue
        text = html[begin:at]
        if not tag:
            comment = html.startswith("<!--", at)
            end = find("-->" if comment else ">", at + 2)
            at = begin = len(html) if end < 0 else end + (3 if comment else 1)
            yield text, "", "!", ""
            continue
        # The tag ends at the first > outside quoted values.
        name, inside = tag[2].lower(), tag.end()
        end = find(">", inside)
        while end >= 0 and (quote := QUOTE.search(html, inside, end)):
            closing = find(quote[1], quote.end())
            if closing < 0:
                break
            inside = closing + 1
            if closing > end:
                end = find(">", inside)
        attributes = html[tag.end() : end] if end >= 0 else ""
        at = begin = len(html) if end < 0 else end + 1
        if name in OPAQUE:
            if not tag[1] and not attributes.endswith("/"):
                closed = None if name in missing else re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
                if closed:
                    at = begin = closed.start()
                else:
                    missing.add(name)
                    at = begin = len(html) if name in SWALLOWING else at
            name = "!"
        yield text, tag[1], name, attributes
    yield html[begin:], "", "", ""


def weigh(elements: list[Element]) -> None:
    """Sets the weight of each element (parents first): 0 beside the text, more inside articles.

    An element around the main part or the longest article, or around one that shares that article's path, is no part
    beside the text, whatever its name.
    """
    articles = [e for e in elements if e.name == "article"]
    leading = max(articles, key=lambda e: e.length).path if articles else None
    for element in elements:
        if element.name == "main" or element.name == "article" and element.path == leading:
            around = element.parent
            while around and not around.wraps:
                around.wraps = True
                around = around.parent
    for element in elements[1:]:
        outer = element.parent.weight
        beside = element.beside and not element.wraps and not (element.name == "header" and outer > 1)
        if element.hidden or beside or not outer:
            element.weight = 0.0
        else:
            element.weight = ARTICLE_WEIGHT if element.name in CONTENT else outer


def named(element: Element, attributes: str) -> str:
    """Marks an element as hidden or beside the text by its attributes, and returns its names for the path."""
    names = []
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            names.append(value)
            if element.name not in CONTENT | PAGE:
                pattern = READERS if name == "id" and element.content else BESIDE_ROLE
                element.beside = element.beside or any(map(pattern.fullmatch, value.split()))
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and NOT_SHOWN.search(value):
            element.hidden = True
    return re.sub(r"(?:[^a-z0-9]|\d{2,})+", ".", " ".join(names).lower())  # numbers of posts and the like make no path of their own


def text_blocks(html: str) -> list[tuple[Element, str, int]]:
    """The page's text blocks in order: the weighed element around each, its clean text, and how much of that is no link."""
    blocks: list[tuple[Element, str, int]] = []
    stack = [Element("", 0)]
    elements = stack.copy()
    paths: dict[tuple[int, str, str], int] = {}
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((stack[-1], text, max(0, len(text) - linked)))
            if stack[-1].article:
                stack[-1].article.length += len(text)
        pieces.clear()
        linked = 0

    def close() -> None:
        open_names[stack.pop().name] -= 1

    for text, end_tag, name, attributes in tags(html):
        pieces.append(text)
        linked += len(text) * in_link
        if name in INLINE or name == "!":
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = not end_tag
            continue
        flush()
        if not name or name in VOID:
            continue
        if end_tag:
            if open_names[name]:
                while stack[-1].name != name:
                    close()
                close()
            continue
        if stack[-1].name == "p" or stack[-1].name in CLOSED_BY.get(name, ()):
            close()
        around = stack[-1]
        element = Element(name, 0, around, name in BESIDE_TEXT, article=around.article, content=around.content)
        names = named(element, attributes) if attributes else ""
        element.path = paths.setdefault((around.path, name, names), len(paths) + 1)
        element.content = around.content or name in CONTENT
        element.group = around.group if around.content or name in TEXTUAL else element.path
        element.article = element if name == "article" else around.article
        elements.append(element)
        if not attributes.endswith("/"):
            stack.append(element)
            open_names[name] += 1
    weigh(elements)
    return blocks


def main_text(html: str | None) -> str:
    """The blocks of the page's content parts, joined by blank lines; empty if there is none."""
    blocks = text_blocks(html or "")
    paths: dict[int, list[float]] = {}
    for element, text, plain in blocks:
        total = paths.setdefault(element.path, [element.weight, element.group, 0, 0, 0])
        total[0] = max(total[0], element.weight)
        total[2] += 1
        total[3] += plain
        total[4] += len(PUNCTUATION.findall(text)) if plain else 0
    ratios = [(weight, group, length / n, marks / n) for weight, group, n, length, marks in paths.values()]
    scores = []
    for k, (weight, group, _, _) in enumerate(ratios):
        # Neighbouring paths of the same part of the page speak for each other.
        near = [r for r in ratios[max(0, k - 1) : k + 2] if r[0] and r[1] == group]
        length, marks = (sum(r[i] for r in near) / max(1, len(near)) for i in (2, 3))
        scores.append(weight * length * (1 + marks))
    least = LEAST_SHARE * max(scores, default=0)
    telling = {path for path, score in zip(paths, scores) if score > 0 and score >= least}
    groups = {element.group: element for element, _, _ in blocks}
    content = {element.group for element, _, _ in blocks if element.weight and element.path in telling}
    # Groups inside a content group belong to it, unless that is the whole page.
    inside: dict[int, bool] = {0: False}
    for group, element in groups.items():
        around = []
        while element.path not in inside:
            around.append(element)
            element = element.parent
        found = inside[element.path]
        for element in reversed(around):
            found = found or element.path in content and element.name not in PAGE
            inside[element.path] = found
        if inside.get(group):
            content.add(group)
    return "\n\n".join(text for element, text, _ in blocks if element.weight and element.group in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` in code points for every page.

    A null or empty page, or one with markup only, gives an empty text. Repeated rows give repeated results; other
    columns are ignored.
    """

    @F.pandas_udf("string")
    def texts(pages_html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in pages_html:
            yield html.map(main_text)

    found = pages.select("page_id", "url", texts("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
