"""Main-text extraction from web pages by block rules in two passes.

A page is cut into blocks at block-level tags. The first pass labels each block
from its place in the page and from its length, link density and stop-word
density. Blocks too short to tell stay undecided; the second pass gives them
the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
    more no not of on one or other out she so than that the their them there they this to up was we were what when
    which who will with would you
    au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur mais ne nous on ou par pas
    plus pour qu que qui sa se ses son sont sur tout un une vous
    als am auch auf aus bei bis da das dass dem den der des die doch durch ein eine einem einen einer er es für hat
    ich ihr im ist kein man mit nach nicht noch nur oder sein sich sie sind so über um und uns von vor war wie wir
    wird zu zum zur
    al como con del desde donde el ella ellos entre era esta este esto fue ha hay las lo los me mi muy ni nos o para
    pero por porque se si sin sobre su sus también te tiene todo una uno y ya
    """.split()
)

# Elements that start a new block.
BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split()
)
# Elements whose content is never page text.
SILENT_TAGS = frozenset("audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split())
# Elements that hold page furniture or forms.
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that name page furniture, adverts, notices or reader comments.
FURNITURE_NAMES = frozenset(
    """
    ad ads adsense advert advertisement advertising adverts alert alertdialog banner bottombar breadcrumb breadcrumbs
    byline-links captcha comment comments complementary consent contentinfo cookie cookies discussion disqus dialog
    footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices notification
    pager pagination paywall popup promo promoted promotion recommended related replies respond search share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription tags toc toolbar topbar widget
    """.split()
)
MAIN_NAMES = frozenset("article main articlebody post-content entry-content article-content article-body".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME = re.compile(r"[A-Za-z0-9]+")
_WORD = re.compile(r"\w+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

SHORT = 70
LONG = 200
MAX_LINK_DENSITY = 0.33
SOME_STOP_WORDS = 0.15
MANY_STOP_WORDS = 0.30

GOOD, BAD, NEAR, UNSURE = "good", "bad", "near", "unsure"


class Block(NamedTuple):
    """A run of text between block tags and where it stood.

    In a ``sentence``, stop words stand between the links; a mere list of links has none.
    """

    text: str
    link_chars: int
    links: int
    sentence: bool
    heading: bool
    main: bool
    furniture: bool


class _Open(NamedTuple):
    tag: str
    silent: bool
    furniture: bool
    main: bool
    article: bool
    hint: int


class BlockParser(HTMLParser):
    """Cuts a page into blocks; tolerates tags that are never closed.

    A class like ``has-sidebar`` or ``comments-open`` has a furniture word as one
    of its parts. That is only a hint: it doesn't count for the page's article
    nor for the elements around it, which are known once the article opens.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open("", False, False, False, False, 0)]
        # For each hint the one around it, and whether it holds; 0 stands for none.
        self._around, self._holds = [0], [False]
        self._hints: list[int] = []
        self._text: list[str] = []
        self._plain: list[str] = []
        self._link_chars = self._links = self._in_link = 0
        self._heading = False

    def _cut(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            top = self._open[-1]
            sentence = self._links > 0 and any(w in STOP_WORDS for w in _WORD.findall(" ".join(self._plain).lower()))
            self.blocks.append(Block(text, self._link_chars, self._links, sentence, self._heading, top.main, top.furniture))
            self._hints.append(top.hint)
        self._text, self._plain, self._link_chars, self._links = [], [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._cut()
            self._in_link = 0
            self._heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if tag == "p" and self._open[-1].tag == "p":
                self._open.pop()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self._in_link = 1
            self._links += 1
        if tag in BLOCK_TAGS or tag in SILENT_TAGS or attrs and tag not in ("a", "b", "i", "em", "strong"):
            self._open.append(self._entered(tag, dict(attrs)))

    def _entered(self, tag: str, attrs: dict[str, str | None]) -> _Open:
        top = self._open[-1]
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        whole = {w.lower() for w in named.split()}
        parts = {w.lower() for w in _NAME.findall(_CAMEL.sub(" ", named))}
        main = tag in ("article", "main") or bool(whole & MAIN_NAMES)
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
        # A page has one body, whatever its class says; a header inside the article holds its title.
        nameable = tag not in ("html", "body", "main") and not (top.main and tag in ("header", "hgroup", "h1", "h2", "h3"))
        furniture = tag in FURNITURE_TAGS or tag == "header" and not top.main or nameable and bool(whole & FURNITURE_NAMES)
        hint = top.hint
        # An article inside an article is a comment on it or the like.
        if main and not (tag == "article" and top.article):
            if not (top.furniture or furniture):
                around = hint
                while self._holds[around]:
                    self._holds[around] = False
                    around = self._around[around]
        elif nameable and parts & FURNITURE_NAMES:
            self._around.append(hint)
            self._holds.append(True)
            hint = len(self._holds) - 1
        return _Open(
            tag, top.silent or hidden or tag in SILENT_TAGS, top.furniture or furniture, top.main or main,
            top.article or tag == "article", hint,
        )

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = 0
        if tag in BLOCK_TAGS:
            self._cut()
            self._heading = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if tag not in BLOCK_TAGS and self._open[depth].tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].silent:
            return
        self._text.append(data)
        if self._in_link:
            self._link_chars += len(data.strip())
        else:
            self._plain.append(data)

    def close(self) -> None:
        super().close()
        self._cut()

    def hinted(self) -> list[Block]:
        """The blocks, with those as furniture that stand in an element whose hint holds."""
        return [b._replace(furniture=b.furniture or self._holds[h]) for b, h in zip(self.blocks, self._hints, strict=True)]


def _first_label(block: Block, page_has_main: bool) -> str:
    """A block's label from its own features, or NEAR or UNSURE."""
    if block.furniture or page_has_main and not block.main:
        return BAD
    length = len(block.text)
    link_density = block.link_chars / length
    if block.main:
        if link_density <= MAX_LINK_DENSITY or block.sentence:
            return GOOD
        return BAD if block.links > 2 else UNSURE
    if link_density > MAX_LINK_DENSITY:
        return BAD
    if length < SHORT:
        return UNSURE
    found = block.text.lower().split()
    density = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in found) / len(found)
    if density >= MANY_STOP_WORDS:
        return GOOD if length > LONG else NEAR
    return NEAR if density >= SOME_STOP_WORDS else BAD


def labels(blocks: list[Block]) -> list[bool]:
    """For each block whether it is main text.

    Furniture is known from its tags and says nothing about the blocks next to it.
    """
    has_main = any(b.main and not b.furniture for b in blocks)
    first = [_first_label(b, has_main) for b in blocks]
    n = len(blocks)
    before, after = [(BAD, n)] * n, [(BAD, n)] * n
    for order, nearest in ((range(n), before), (range(n - 1, -1, -1), after)):
        label, distance = BAD, n
        for i in order:
            distance += 1
            nearest[i] = (label, distance)
            if first[i] in (GOOD, BAD) and not blocks[i].furniture:
                label, distance = first[i], 0
    kept = []
    for label, block, (left, left_by), (right, right_by) in zip(first, blocks, before, after, strict=True):
        if label == NEAR:
            kept.append(GOOD in (left, right) or left_by > n and right_by > n)
        elif label == UNSURE:
            nearer = right if right_by < left_by or block.heading else left
            kept.append(left == right == GOOD or left != right and nearer == GOOD)
        else:
            kept.append(label == GOOD)
    return kept


def _kept(blocks: list[Block]) -> str:
    return "\n".join(b.text for b, good in zip(blocks, labels(blocks), strict=True) if good)


def main_text(html: str | None) -> str:
    """The main text of one page, one line per block; empty for null or a page without any.

    When parts of class names would leave nothing, as with a wrapper around a
    page that has no article element, they don't count.
    """
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    hinted = parser.hinted()
    return _kept(hinted) or (_kept(parser.blocks) if hinted != parser.blocks else "")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored. Returns
    one row per input row: page_id, url, text (empty for null or empty html and
    for pages without main text) and n_chars, its length in code points. Pages
    are independent, so repeated rows and very long pages need no special care.
    """

    @F.pandas_udf("string")
    def extracted(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    texts = pages.select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
