"""Main text of web pages from the distribution of text over their lines.

Markup is stripped first, with everything inside elements that never hold the
article. What is left is a list of lines, one per block element. Where the page
marks an article that holds most of the text, its lines are the text. Elsewhere
the lengths of lines, summed over a sliding window, surge where the article
begins and dive where it ends; the lines between these points are the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_table

WINDOW_LINES = 3
SURGE_CHARACTERS = 80

# Comments, declarations and elements whose content is not text.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements inside a line; every other tag ends it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text, and names that mark others as such.
BOILERPLATE = frozenset("head nav footer aside form button select menu dialog".split())
BOILERPLATE_NAME = re.compile(
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo|sharing|sidebar|social|sponsored|subscribe"
    r"|toolbar|widget|contentinfo|complementary|search)(?:[-_].*)?"
    # These two also begin names of ordinary sections, such as related-work and share-price.
    r"|(?:related|share)(?:[-_](?:articles?|bar|block|box|buttons?|content|icons?|items?|links?|list|news|posts?|reading|stories|this|tools?|widget))?",
    re.IGNORECASE,
)
ARTICLE = frozenset(("article", "main"))
NEVER_DROPPED = ARTICLE | {"html", "body"}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class _Tag:
    __slots__ = ("closes", "name", "rest", "begin", "end")

    def __init__(self, found: re.Match):
        one = found[2] is not None
        self.closes, self.name = bool(found[1 if one else 4]), found[2 if one else 5].lower()
        self.rest, self.begin, self.end = found[3 if one else 6], found.start(), found.end()

    def is_boilerplate(self, in_article: bool) -> bool:
        if self.name in NEVER_DROPPED or self.name in VOID:
            return False
        if self.name in BOILERPLATE or self.name == "header" and not in_article:
            return True
        return any(BOILERPLATE_NAME.fullmatch(name) for values in NAMES.findall(self.rest)
                   for name in "".join(values).split())


def _closing(tags: list[_Tag], at: int, unclosed: set[str]) -> int | None:
    """Place of the tag that closes the one at ``at``; ``unclosed`` remembers names without any further one."""
    name, depth = tags[at].name, 0
    if name in unclosed:
        return None
    for i in range(at, len(tags)):
        if tags[i].name == name:
            depth += -1 if tags[i].closes else 1
            if not depth:
                return i
    unclosed.add(name)
    return None


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines outside boilerplate: text, characters inside links, and whether an article holds it."""
    page = HIDDEN.sub(" ", page)
    tags = [_Tag(m) for m in TAG.finditer(page)]
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = articles = in_link = at = position = 0
    unclosed: set[str] = set()

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        lines.append((text, linked, articles > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) * bool(in_link)

    while at < len(tags):
        tag = tags[at]
        add(page[position:tag.begin])
        position = tag.end
        if tag.name not in INLINE:
            end_line()
        close = _closing(tags, at, unclosed) if not tag.closes and tag.is_boilerplate(articles > 0) else None
        # Some pages lie in one form as a whole.
        if close and not (tag.name == "form" and 2 * (tags[close].begin - tag.end) > len(page)):
            at, position = close, tags[close].end
            end_line()
        elif tag.name == "a":
            in_link = not tag.closes
        elif tag.name == "br":
            parts.append(" ")
        elif tag.name in ARTICLE:
            articles = max(0, articles + (-1 if tag.closes else 1))
        at += 1
    add(page[position:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The page's article, blocks joined by an empty line; empty text if there is none.

    If elements marked as article hold most of the page's text outside links,
    all text lines inside them belong to it. Else these are all lines from the
    first window of lines with enough text outside links to the last one; where
    no window has enough, every line is kept.
    """
    lines = [line for line in page_lines(page or "") if line[0]]
    # Lines that are mostly links don't show where the article is, but may be part of it.
    lengths = [0 if 2 * linked >= len(text) else len(text) for text, linked, _ in lines]
    marked = [in_article for _, _, in_article in lines]
    if any(marked) and 2 * sum(n for n, inside in zip(lengths, marked) if inside) >= sum(lengths):
        return "\n\n".join(text for text, _, in_article in lines if in_article)
    surges = [i for i in range(len(lengths)) if sum(lengths[i:i + WINDOW_LINES]) >= SURGE_CHARACTERS]
    if surges:
        lines = lines[surges[0]:surges[-1] + WINDOW_LINES]
    return "\n\n".join(text for text, _, _ in lines)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text_col``; null pages count as empty."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit(""))))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
