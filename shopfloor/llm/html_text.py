"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides each
block by itself: blocks full of links and plain page furniture (menus, headers,
footers, sidebars, notices, adverts, forms, comments) go; long blocks with many
stop words stay.  Short or doubtful blocks stay open.  The second pass gives
those the label of their nearest decided neighbour; in a marked article they
are kept unless doubtful.  Where no block is kept, the page may be in a language
without stop words here: then length and links alone decide.

A class or id that only holds a word for furniture among others, as
"social-impact" does, settles nothing: it makes a block doubtful, and such a
block needs its own text or its neighbours to be kept.

Defined cases: null or empty HTML, and pages without main text, give an empty
text.  Unclosed tags end with the element around them; an unclosed comment or
script runs to the end of the page.  The work grows in proportion to the page,
however long it is and however many tags stay open.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.25, 0.32
MOST_LINKED = 0.2
# Chinese, Japanese and Korean characters, each of which says about as much as three letters.
DENSE_SCRIPT = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui se sur un une "
    "auf das dem den der die ein eine ist mit nicht sich sie und von zu "
    "al con del el es las los no para por su".split()
)
FURNITURE_TAGS = frozenset(
    "nav aside footer form button select textarea template iframe object svg canvas dialog noscript title".split()
)
# Words of class, id and role attributes that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that stand beside them in names of furniture (site-footer, comment-list).
PLACE_WORDS = frozenset(
    "area bar block bottom box buttons col column form group icons inner item items left links list main outer post posts "
    "right section signup site slot text title top unit user".split()
)
READER_WORDS = frozenset(["comment", "comments", "disqus"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Beside these words such a name tells how the element around the text is laid out (no-sidebar, content-sidebar-wrap).
LAYOUT_WORDS = frozenset("no not has with without is content main page layout wrap wrapper container open".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none")


@dataclass(frozen=True, slots=True)
class Place:
    """What the elements around a text say of it."""

    furniture: bool = False
    article: int = 0  # number of the article around it, 0 outside
    doubtful: bool = False


class Block:
    """Text between two block-level tags, with its place in the page."""

    __slots__ = ("parts", "linked", "place")

    def __init__(self, place: Place):
        self.parts, self.linked, self.place = [], 0, place


def furniture_signs(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether its names leave that in doubt."""
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True, False
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, False
    values = {name: a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes.lower())}
    if is_hidden(values):
        return True, False
    doubtful = False
    for name in ("class", "id", "role"):
        for token in values.get(name, "").split():
            words = set(re.split(r"[^a-z]+", token)) - {""}
            if FURNITURE_NAMES.isdisjoint(words) or not LAYOUT_WORDS.isdisjoint(words):
                continue
            plain = words <= FURNITURE_NAMES | PLACE_WORDS or name == "class" and not READER_WORDS.isdisjoint(words)
            if plain and tag not in HEADINGS:
                return True, False
            doubtful = True
    return False, doubtful


def is_hidden(values: dict[str, str]) -> bool:
    """Whether the attributes ``values`` keep an element from being shown."""
    return (
        not values.get("hidden", "until-found").startswith("until")
        or values.get("aria-hidden") == "true"
        or bool(NOT_DISPLAYED.search(values.get("style", "")))
    )


class OpenElements:
    """The elements around the present place of a page, with what is asked of them at hand."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, Place]] = []
        self.count: Counter[str] = Counter()
        self.blocks: list[int] = []  # places of the block-level elements in the stack

    @property
    def place(self) -> Place:
        return self.stack[-1][1] if self.stack else Place()

    def push(self, tag: str, place: Place) -> None:
        if tag not in INLINE_TAGS:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, place))
        self.count[tag] += 1

    def close(self, tag: str) -> None:
        """End the innermost ``tag`` with all that is open in it; nothing when none is open."""
        while self.count[tag]:
            closed, _ = self.stack.pop()
            self.count[closed] -= 1
            if closed not in INLINE_TAGS:
                self.blocks.pop()
            if closed == tag:
                break

    def in_paragraph(self) -> bool:
        return bool(self.blocks) and self.stack[self.blocks[-1]][0] == "p"


def blocks_of(page: str) -> list[tuple[str, Block]]:
    """Texts of the page's blocks in order, white space joined, without the empty ones."""
    around, articles = OpenElements(), 0
    blocks, at = [Block(Place())], 0

    def add(text: str) -> None:
        blocks[-1].parts.append(text)
        if around.count["a"]:
            blocks[-1].linked += len(text.strip())

    last_tag = max(page.rfind(">"), page.rfind("<!--"), page.rfind("<script"), page.rfind("<style"))
    for markup in MARKUP.finditer(page) if last_tag >= 0 else ():
        if markup.start() > at:
            add(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag and markup[2]:
            around.close(tag)
        elif tag and tag not in VOID_TAGS and not markup[4].endswith("/"):
            if tag not in INLINE_TAGS and around.in_paragraph():
                around.close("p")  # an open paragraph ends where the next block begins
            outer = around.place
            article = outer.article
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            furniture, doubtful = furniture_signs(tag, markup[4], bool(outer.article))
            around.push(tag, Place(outer.furniture or furniture, article, outer.doubtful or doubtful))
        if tag and (tag not in INLINE_TAGS or around.place.furniture != blocks[-1].place.furniture):
            blocks.append(Block(around.place))
        elif tag == "br":
            blocks[-1].parts.append(" ")
    if at < len(page):
        add(page[at:])
    texts = ((" ".join(html.unescape("".join(block.parts)).split()), block) for block in blocks)
    return [(text, block) for text, block in texts if text]


def first_label(text: str, block: Block, known_language: bool = True) -> bool | None:
    """Whether a block is main text by itself; None where its neighbours must tell."""
    place = block.place
    if place.furniture:
        return False
    if block.linked > MOST_LINKED * len(text) and not (place.article and block.linked < len(text)):
        return False
    if "©" in text and not place.article:
        return False
    if not known_language:
        return True if len(text) + 2 * len(DENSE_SCRIPT.findall(text)) >= SHORT_CHARS else None
    if len(text) < SHORT_CHARS:
        return None
    words = text.lower().split()
    density = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if density >= MANY_STOP_WORDS and len(text) >= LONG_CHARS:
        return True
    return None if density >= FEW_STOP_WORDS or place.article else False


def settled(labels: list[bool | None]) -> list[bool]:
    """Open labels taken from the nearest decided neighbour.

    At equal distance the one after decides, as a heading belongs to the text
    below it.  Without any decided block none is kept.
    """
    known = [i for i, label in enumerate(labels) if label is not None]
    result, after = [], 0
    for i, label in enumerate(labels):
        while after < len(known) and known[after] < i:
            after += 1
        near = [known[j] for j in (after - 1, after) if 0 <= j < len(known)]
        nearest = min(near, key=lambda j: (abs(j - i), -j), default=None)
        result.append(label if label is not None else nearest is not None and bool(labels[nearest]))
    return result


def settle_articles(blocks: list[tuple[str, Block]], labels: list[bool | None]) -> None:
    """Decide the open blocks of every article by what stands in it.

    An advert tells nothing of the text beside it, so a block is kept unless it
    is doubtful itself; then its nearest decided neighbour in the article decides.
    """
    for article, group in groupby(range(len(blocks)), key=lambda i: blocks[i][1].place.article):
        own = list(group) if article else []
        for i, label in zip(own, settled([labels[i] for i in own])):
            if labels[i] is None:
                labels[i] = label or not blocks[i][1].place.doubtful


def main_text(page: str) -> str:
    blocks = blocks_of(page)
    labels = [first_label(text, block) for text, block in blocks]
    settle_articles(blocks, labels)
    if True not in labels:
        labels = [first_label(text, block, known_language=False) for text, block in blocks]
    return "\n".join(text for (text, _), keep in zip(blocks, settled(labels)) if keep)


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), extracted(html_col).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
