"""Extraction of a page's main text by a maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score positive and tags
negative; one linear scan finds the contiguous region with the largest sum,
which is dense in words and poor in tags. The tags' weights are learned from
labelled pages: those that mark their article themselves. Parts that name
themselves as menus, adverts, forms, comments and the like score nothing and
are left out, inside the region too. A name counts for nothing on a part that
holds the page's own article, such as a wrapper called after the page's layout.
A region that lies in an article takes in the whole of it, as tags that no
labelled page had, such as those of tables, may part it.

Defined results: a missing or empty page, and one without words, has an empty
text; every row gives one row, repeated ones too; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import map_batches, schema_of, table, whole_text

LABELLED_PAGES = 400
LABELLED_PAGE_BYTES = 100_000
ROUNDS = 5
FIRST_WEIGHT = -1.0
STEP = 0.25
SMALLEST_PENALTY = -0.001
# Words count for less while weights are learned, so that the region also
# holds where the page has fewer of them.
WORD_IN_TRAINING = 0.1

# Elements whose content is never text of the page. An annotation repeats a formula in another notation.
RAW = ("script|style|noscript|template|title|textarea|select|iframe|object|svg|canvas|audio|video|button"
       "|annotation-xml|annotation")
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>"']+|"[^"]*"|'[^']*')*)>"""
    r"""|</?[a-z][^>]*>|<[!?][^>]*>|(?P<text>[^<]+|<)""", re.S | re.I)

FORMULA = frozenset("math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover none".split())
# Tags that say nothing about where the main text is.
NEUTRAL = FORMULA | frozenset("mtable mtr mtd figure figcaption".split())
INLINE = FORMULA | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                             "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no main text by their nature, and by their names.
ASIDE = frozenset("nav aside footer dialog menu head".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert"
    r"|popup|modal|overlay|comments?|replies|disqus|respond|sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|footer"
    r"|header|masthead|topbar|share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login"
    r"|search|widget|pager|pagination|toolbar|copyright|legal|skip)(?=$|[\s_-])", re.I)
# Names of a page's layout, and of the part that holds an entry's headline.
NO_ASIDE_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|(?:entry|post|article|story)[_-]+header(?!\S))", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose end tags may be left out: what a start tag ends, and the
# parents beyond which it ends nothing. Every block also ends a paragraph.
LISTS, TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
ENDED = {"li": (frozenset(("li",)), LISTS), "tr": (frozenset(("tr",)), TABLE),
         **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
         **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), TABLE | {"tr"})),
         **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset(("thead", "tbody", "tfoot")), TABLE))}


def named_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names say that it is no main text."""
    # A heading's id is often made of its own words.
    names = " ".join(a or b or c for name, a, b, c in NAMES.findall(attributes)
                     if tag not in HEADINGS or name.lower() != "id")
    found = {name.lower() for name in ASIDE_NAMES.findall(NO_ASIDE_NAMES.sub("", names))}
    return bool(found - {"header"} if in_article else found)


def article_holders(page: list[tuple[str, str, bool, tuple, tuple | None]]) -> set[int]:
    """The parts named as asides that hold the page's own article: its
    ``main`` element, or else the articles with the fewest such parts around
    them, if they have more words than all that stands outside."""
    holders = {part for tag, _, aside, named, _ in page if tag == "main" and not aside for part in named}
    outside, inside = 0, defaultdict(int)
    for _, text, aside, named, article in page:
        if text and not aside and (count := len(text.split())):
            around = tuple(part for part in named if part not in holders)
            if not around:
                if article is not None:
                    return holders
                outside += count
            elif named == article:
                inside[around] += count
    own = min(inside, key=lambda around: (len(around), -inside[around]), default=())
    return holders.union(own) if own and inside[own] > outside else holders


def ended_by(tag: str, open_tags: list[str]) -> int:
    """How many of the innermost open elements the start of a block ends."""
    siblings, parents = ENDED.get(tag, ((), ()))
    for i in range(len(open_tags) - 1, -1, -1) if siblings else ():
        if open_tags[i] in siblings:
            return len(open_tags) - i
        if open_tags[i] in parents:
            break
    return int(open_tags[-1:] == ["p"])


def tokens(html: str) -> list[tuple[str, str, bool, bool]]:
    """(tag, text, aside, in an article) for each tag and each stretch of text."""
    page: list[tuple[str, str, bool, tuple, tuple | None]] = []
    open_tags: list[str] = []
    around: list[tuple[bool, tuple, tuple | None]] = []  # what held before each of them
    # In an aside by nature; the asides by name around; those around the article.
    aside, named, article = False, (), None
    held = False
    for match in TOKEN.finditer(html):
        text, tag = match["text"], match["tag"]
        if text is not None:
            page.append(("", text, aside, named, article))
        elif match["raw"]:
            page.append(("br", "", True, named, article))
        elif tag:
            tag = tag.lower()
            if match["end"]:
                page.append(("/" + tag, "", aside, named, article))
                while tag in open_tags:  # what was left open ends with its parent
                    aside, named, article = around.pop()
                    if open_tags.pop() == tag:
                        break
                continue
            if tag not in EMPTY and tag not in INLINE:
                for _ in range(ended_by(tag, open_tags)):
                    aside, named, article = around.pop()
                    open_tags.pop()
                open_tags.append(tag)
                around.append((aside, named, article))
                if tag in ARTICLE:
                    article = named
                    held = held or bool(named)
                elif tag in ASIDE or tag == "header" and article is None:
                    aside = True
                elif tag == "form" or tag not in ("html", "body") and named_aside(
                        tag, match["attributes"], article is not None):  # some forms hold a whole page
                    named = (*named, len(page))
            page.append((tag, "", aside, named, article))
    holders = article_holders(page) if held else set()
    return [(tag, text, aside or not holders.issuperset(named), article is not None)
            for tag, text, aside, named, article in page]


def best_region(scores: list[float]) -> tuple[int, int]:
    """The contiguous range with the largest sum, the first if several have
    it; empty if no score is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def scored(page: list[tuple[str, str, bool, bool]], weights: dict[str, float], word: float = 1.0) -> list[float]:
    return [0.0 if aside or tag.lstrip("/") in NEUTRAL else weights.get(tag, FIRST_WEIGHT) if tag else word * len(text.split())
            for tag, text, aside, _ in page]


def learned_weights(pages: list[str], rounds: int = ROUNDS) -> dict[str, float]:
    """Tag weights under which the best region of a labelled page is its
    article. Where the region is too small or too large, the tags that make
    the difference get lighter or heavier."""
    weights: dict[str, float] = {}
    labelled = []
    for html in pages:
        page = tokens(html)
        words = [i for i, (tag, text, aside, article) in enumerate(page) if article and not aside and text.strip()]
        if words:
            labelled.append((page, words[0], words[-1] + 1))
    for _ in range(rounds):
        for page, first, last in labelled:
            start, end = best_region(scored(page, weights, WORD_IN_TRAINING))
            change: dict[str, float] = defaultdict(float)
            for i in (*range(min(start, first), max(start, first)), *range(min(end, last), max(end, last))):
                tag, _, aside, _ = page[i]
                if tag and not aside:
                    change[tag] += STEP if first <= i < last else -STEP
            for tag, by in change.items():
                weights[tag] = min(SMALLEST_PENALTY, weights.get(tag, FIRST_WEIGHT) + by)
    return weights


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the best region: blocks in page order, joined by a space."""
    page = tokens(html)
    start, end = best_region(scored(page, weights))
    if any(article and text.strip() and not aside for _, text, aside, article in page[start:end]):
        while start and page[start - 1][3]:
            start -= 1
        while end < len(page) and page[end][3]:
            end += 1
    parts = []
    for tag, text, aside, _ in page[start:end]:
        if tag:
            if tag.lstrip("/") not in INLINE:
                parts.append(" ")
        elif not aside:
            parts.append(text)
    return " ".join(unescape("".join(parts)).split())


def fit_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                limit: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights from ``limit`` labelled pages, chosen by a hash of their ids.
    Very long pages are not used as labels. Only the chosen pages are fetched."""
    labelled = pages.where(F.octet_length(html_col) <= LABELLED_PAGE_BYTES).where(
        F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(
        F.xxhash64(id_col, html_col).alias("order"), F.col(html_col).alias("html"))
    chosen = [row.order for row in labelled.select("order").distinct().orderBy("order").limit(limit).collect()]
    found = labelled.where(F.col("order").isin(chosen)).dropDuplicates(["order"]).collect()
    return learned_weights([row.html for row in sorted(found)])


def extract(pages: DataFrame, weights: dict[str, float], id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``text``, the main text of every page."""
    schema = schema_of(pages, id_col, "url string, text string")
    return map_batches(pages.select(id_col, F.col(url_col).cast("string").alias("url"), whole_text(html_col)), schema,
                       lambda: lambda batch: [batch.column(0), batch.column(1),
                                              [main_text(html, weights) for html in batch.column(2).to_pylist()]])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with weights learned from the table."""
    pages = table(spark, data_dir, "pages")
    return extract(pages, fit_weights(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


ship_by_value(__name__)
