"""Main text of web pages by tag-path ratios.

The blocks of an article share a path of tags and hold long, punctuated text; menus, notices
and the like hold short pieces on paths of their own. For each path of a page, text length and
punctuation per block are added up and fused into one score. Scores are smoothed in page order
and blocks above a threshold mark the content. The element that holds them gives the text, so
its headlines and short paragraphs stay. Elements that say what they are (navigation, adverts,
forms, reader comments) never count. A name that only mentions such a thing ("with-sidebar")
lowers an element's score, and the element goes only if none of its text is content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.text import table
from kindred.session import ship_package

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead title tr ul""".split())
# Elements without text of the page's own.
SILENT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object search select svg template".split())
# Elements whose text is not markup, up to their end tag.
RAW = frozenset("script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that say an element is not the article.
NOISE = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies reply share sharing sidebar
social sponsor sponsored subscribe toolbar widget widgets""".split())
# Elements that hold the article whatever their names mention.
HOLDERS = frozenset("article body html main".split())
# What the score of a path is multiplied by if a name on it mentions noise.
DOUBT = 0.25
# The page's own header is noise, an article's is not.
HEADER = frozenset(["header"])
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
GROUPS = frozenset("article body div html main section table tbody td tr".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass
class Element:
    tag: str
    parent: Element | None
    noise: bool
    doubtful: str = ""  # the noise words that its names mention among others
    path: str = field(init=False)
    article: bool = field(init=False)

    def __post_init__(self) -> None:
        name = f"{self.tag}?{self.doubtful}" if self.doubtful else self.tag
        self.path = f"{self.parent.path}/{name}" if self.parent else name
        self.article = self.tag in ARTICLE or bool(self.parent and self.parent.article)


def _noise(tag: str, attributes: str, parent: Element) -> tuple[bool, str]:
    """Whether an element is noise, and the noise words that its names mention among others."""
    if parent.noise or tag in SILENT or attributes and _HIDDEN.search(attributes):
        return True, ""
    if tag in HOLDERS:
        return False, ""
    words = NOISE if parent.article else NOISE | HEADER
    names = [set(re.findall("[a-z]+", name)) for m in _NAMES.findall(attributes) for name in m.lower().split()] if attributes else []
    return tag in HEADER and not parent.article or any(name and name <= words for name in names), " ".join(sorted(words.intersection(set().union(*names))))


def page_blocks(html: str) -> list[tuple[Element, str, int]]:
    """Blocks of text in page order: element, text with references decoded and single spaces, and characters in links."""
    top = here = Element("page", None, False)
    out, parts, linked, in_link, at = [], [], 0, False, 0

    def end_block() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            out.append((here, text, linked))
        parts, linked = [], 0

    for tag in _TAG.finditer(html):
        if tag.start() < at:
            continue
        if text := html[at : tag.start()]:
            parts.append(text)
            linked += len(text) * in_link
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing:
            found = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = found.end() if found else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS or name in SILENT:
            end_block()
            if closing:
                match = here
                while match is not top and match.tag != name:
                    match = match.parent
                if match is not top:
                    here = match.parent
            elif name not in VOID:
                if here.tag == "p" or here.tag == name and name in ("li", "tr", "td", "th", "dt", "dd", "option"):
                    here = here.parent  # its end tag may be left out
                here = Element(name, here, *_noise(name, tag[3], here))
                in_link = False
    parts.append(html[at:])
    end_block()
    return [x for x in out if not x[0].noise]


def content_scores(found: list[tuple[Element, str, int]]) -> np.ndarray:
    """Each block's score: its path's text and punctuation per block, fused, less its links, smoothed over neighbours."""
    paths = defaultdict(lambda: np.zeros(4))
    for element, text, linked in found:
        paths[element.path] += (1, len(text), len(_PUNCTUATION.findall(text)), min(linked, len(text)))
    fused = {p: np.log1p(chars / n) * np.log1p(1 + marks / n) * (1 - links / chars) * (DOUBT if "?" in p else 1) for p, (n, chars, marks, links) in paths.items()}
    scores = np.array([fused[element.path] for element, _, _ in found])
    padded = np.concatenate([scores[:1], scores, scores[-1:]])
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has none."""
    found = page_blocks(html or "")
    if not found:
        return ""
    scores = content_scores(found)
    content = scores >= min(scores.mean(), scores.max() / 2)
    held: dict[int, int] = defaultdict(int)
    elements = {}
    for (element, text, _), chosen in zip(found, content):
        while chosen and element:
            held[id(element)] += len(text)
            elements[id(element)] = element
            element = element.parent
    total = max(held.values())
    # The innermost group of elements with nearly all content; an article or main element is never cut further.
    groups = [e for k, e in elements.items() if held[k] >= 0.95 * total and e.tag in GROUPS and not (e.parent and e.parent.article)]
    home = max(groups, key=lambda e: e.path.count("/"), default=None)

    def inside(element: Element | None) -> bool:
        while element and element is not home:
            if element.doubtful and not held[id(element)]:
                return False
            element = element.parent
        return element is home

    first, last = 0, len(found)
    if home is None or home.tag in ("body", "html"):
        # Nothing but the page holds the article: it reaches from the first content, with the headings before it, to the last.
        home, chosen = None, np.flatnonzero(content)
        first, last = chosen[0], chosen[-1] + 1
        while first and found[first - 1][0].tag in HEADINGS:
            first -= 1
    return "\n".join(text for element, text, _ in found[first:last] if inside(element))


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text, and ``n_chars``, its length in code points.

    A null or empty page has an empty text. Columns named text or n_chars are replaced.
    """
    ship_package(pages.sparkSession)
    others = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("_html")]
            rows = batch.select([f.name for f in others])
            yield rows.append_column("text", pa.array(texts, pa.string())).append_column("n_chars", pa.array(map(len, texts), pa.int64()))

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "text string, n_chars long"])
    return pages.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{html}`").alias("_html")).mapInArrow(extract, fields)


def page_text_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(table(spark, root, "pages").select("page_id", "url", "html"))
