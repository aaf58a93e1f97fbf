"""Main text of web pages by template deduction.

Pages of one host are filled from a template.  Its tokens are elements, named by
their path in the page.  Elements that occur equally often on every page share an
occurrence vector and form an equivalence class; a class on enough pages is valid.
The valid classes nest by their paths and make up the host's template.  The text of
an element is a slot of the template if it differs between pages; text that is
always the same shares the element's vector and is the template's own.

The class on most pages chooses the article: the innermost element, once on every
page, around most of the running text.  If it lies in an article element, that one
is taken.  What is inside stays whole, also text that all pages share.  Where only
the page itself is around most of the text, the slots tell: the template's own text
and slots filled with links are left out.  Pages without a template are read by
their article elements.

A template can't tell a reader's comment or an advert from a paragraph, as both
differ between pages.  Such parts, menus and footers are left out by their element
or class name.  A name doesn't count on an element around the article.

Occurrence vectors are never gathered.  Each page adds one hash to the sum of
a token, so equal sums mean equal vectors, and a host with most of the pages is
summed before the shuffle like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.text import broadcast_within
from hemoflow.llm.url_filter import url_host

#: Pages that an element must be on; a single page can't be told from its template.
MIN_PAGES = 2
#: Share of a host's text that the element around the article must hold.
MOST = 0.8
#: Share of links in a slot that makes it a menu.
LINKS = 0.9
MAX_BROADCAST_HOSTS = 200_000

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not part of the sentence around them.
_UNSEEN = frozenset("head script style noscript template iframe svg object button select textarea".split())
#: Elements that are always outside the main text.
_BESIDE = frozenset("nav footer aside menu dialog".split())
_MAIN = frozenset("html body main article".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label "
                    "mark q s samp small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold one text, so they are not around an article.
_TEXT = _HEADINGS | frozenset("p li dt dd td th pre blockquote".split())
#: Elements left open that the start of another one ends.
_ENDS = {"p": {"p"}, "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"},
         "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}}
_COMMENTS = frozenset("comment comments disqus replies reply".split())
#: Words in a class, id or role by which parts outside the main text are known.
_NAMED = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs cookie cookies "
    "footer form menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary "
    "contentinfo search".split())


@dataclass(slots=True)
class Beside:
    """A part whose name says that it is beside the text, unless it turns out to
    be ``around`` the page's main parts."""

    tag: str
    fixed: bool
    parent: Beside | None
    around: bool = False
    left_out: bool = True


@dataclass(slots=True)
class Element:
    """An open element.  ``region`` is the outermost article element around it, or
    the element itself; ``rank`` tells how surely it is in the article: 0 in an
    article element, 1 in a main element, 2 in either inside a part beside the text,
    ``NO_ARTICLE`` in none."""

    tag: str
    key: int
    depth: int
    region: int
    unseen: bool
    rank: int
    beside: Beside | None
    inside: bool
    chars: int = 0


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    links: int


@dataclass(slots=True)
class Token:
    """All elements of a page with one path."""

    depth: int
    region: int
    tag: str
    times: int = 0
    chars: int = 0
    own_chars: int = 0
    own_links: int = 0
    own_text: int = 0


NO_ARTICLE = 3


def _key(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed) >> 1


class PageParser(HTMLParser):
    """All blocks of text that a page shows, and its elements by path.  ``root`` is
    the path of the element around the article, if it is known.  Work grows with the
    length of the page, however deep its elements nest."""

    def __init__(self, root: int | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.root = root
        self.open = [Element("", 0, 0, 0, False, NO_ARTICLE, None, False)]
        self.count: dict[str, int] = {}
        self.blocks: list[Block] = []
        self.tokens: dict[int, Token] = {}
        self.besides: list[Beside] = []
        self.parts: list[str] = []
        self.links, self.in_link = 0, False

    def _end_block(self) -> None:
        text, links = " ".join("".join(self.parts).split()), self.links
        self.parts, self.links = [], 0
        if text:
            element = self.open[-1]
            self.blocks.append(Block(element, text, links))
            fixed = element.beside is not None and element.beside.fixed
            element.chars += 0 if fixed or 2 * links > len(text) else len(text)
            if token := self.tokens.get(element.key):
                token.own_chars += len(text)
                token.own_links += min(links, len(text))
                token.own_text = _key(text, token.own_text)

    def _close(self) -> None:
        if not self.open[-1].unseen:
            self._end_block()
        element = self.open.pop()
        self.count[element.tag] -= 1
        self.open[-1].chars += element.chars
        self.tokens[element.key].chars += element.chars

    def _beside(self, tag: str, attrs: dict[str, str | None], up: Element) -> Beside | None:
        """The innermost part beside the text that a new element is in."""
        names = set(re.split(r"[^a-z]+", " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()))
        fixed = (tag in _BESIDE or "hidden" in attrs or tag == "header" and up.rank == NO_ARTICLE
                 or not _COMMENTS.isdisjoint(names))
        main = tag in _MAIN and (tag != "article" or up.rank == NO_ARTICLE)
        around = up.beside
        while around and not around.around and (
                tag in ("h1", "main") or around.tag == "form" and tag in ("nav", "header", "footer")):
            around.around, around = True, around.parent
        if main or not (fixed or tag == "form" or not _NAMED.isdisjoint(names)):
            return up.beside
        part = Beside(tag, fixed or bool(up.beside and up.beside.fixed), up.beside)
        self.besides.append(part)
        return part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag in ("br", "img"):
                self.parts.append(" ")
            return
        if tag not in _UNSEEN and not self.open[-1].unseen:
            self._end_block()
        if tag in _VOID:
            return
        while self.open[-1].tag in _ENDS.get(tag, ()):
            self._close()
        up, known = self.open[-1], dict(attrs)
        key = _key(f"{tag}.{known.get('class') or ''}", up.key)
        unseen = tag != "body" and (up.unseen or tag in _UNSEEN)  # a body ends a head left open
        if unseen:
            element = Element(tag, key, up.depth + 1, up.region, True, up.rank, up.beside, up.inside)
        else:
            beside, rank = self._beside(tag, known, up), up.rank
            if tag in ("article", "main"):
                if rank == NO_ARTICLE:
                    rank, beside = (2 if beside and beside.tag != "form" else int(tag == "main")), None
                elif beside is None:
                    rank = min(rank, int(tag == "main"))
            region = up.region if up.rank < NO_ARTICLE else key
            if key == self.root:
                beside = None
            element = Element(tag, key, up.depth + 1, region, False, rank, beside,
                              up.inside or key == self.root)
        self.open.append(element)
        self.count[tag] = self.count.get(tag, 0) + 1
        self.tokens.setdefault(key, Token(element.depth, element.region, tag)).times += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.in_link = self.in_link and tag != "a"
        elif self.count.get(tag):
            while self.open[-1].tag != tag:
                self._close()
            self._close()
        elif not self.open[-1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            self.links += len(data) if self.in_link else 0

    def finish(self) -> PageParser:
        self.close()
        while len(self.open) > 1:
            self._close()
        self._end_block()
        for part in self.besides:  # outer parts come first
            part.left_out = part.fixed or not part.around or bool(part.parent and part.parent.left_out)
        return self


def parse(html: str | None, root: int | None = None) -> PageParser:
    """The parsed page; cut-off and malformed markup gives what can be read."""
    parser = PageParser(root)
    parser.feed(html or "")
    return parser.finish()


def page_tokens(pages: DataFrame) -> DataFrame:
    """One row per page and path of elements: how often it occurs, how much running
    text is inside, and the text of its own."""
    columns = ["depth", "region", "tag", "times", "chars", "own_chars", "own_links", "own_text"]

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = [(host, page_id, key, *[getattr(t, c) for c in columns])
                   for host, page_id, html in zip(rows["host"], rows["page_id"], rows["html"])
                   for key, t in parse(html).tokens.items()]
            yield pd.DataFrame(out, columns=["host", "page_id", "path", *columns])

    return pages.select("host", "page_id", "html").mapInPandas(
        tokens, "host string, page_id long, path long, depth long, region long, tag string, times long, "
                "chars long, own_chars long, own_links long, own_text long")


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, own, root, whole): paths of the elements whose text is the template's own
    or a menu, path of the element around the article, and whether that is the page
    itself.  ``pages`` has host, page_id and html."""
    vector = F.bit_xor(F.xxhash64("page_id", "times"))
    once, tag = F.max("times") == 1, F.first("tag")
    menu = (F.sum("own_links") >= LINKS * F.sum("own_chars")) & ~tag.isin(*_HEADINGS)
    seen = (page_tokens(pages).groupBy("host", "path")
            .agg(F.count(F.lit(1)).alias("pages"), vector.alias("vector"), F.sum("chars").alias("chars"),
                 (once & ~tag.isin(*_TEXT)).alias("holds"), tag.isin("html", "body").alias("whole"),
                 F.max("depth").alias("depth"), F.max("region").alias("region"),
                 ((F.sum("own_chars") > 0) & (menu | (F.min("own_text") == F.max("own_text")))).alias("own"))
            .where(F.col("pages") >= min_pages))
    valid = seen.groupBy("host", "vector", "pages").agg(
        F.max("chars").alias("most"), F.collect_list(F.when(F.col("own"), F.col("path"))).alias("own"),
        F.collect_list(F.when(F.col("holds") & (F.col("chars") > 0),
                              F.struct("depth", "region", "whole", "chars"))).alias("around"))
    root = F.array_max(F.filter("around", lambda e: e["chars"] >= MOST * F.col("most")))
    best = F.max_by(root, F.struct(root.isNotNull(), "pages", "most"))
    return (valid.groupBy("host").agg(F.flatten(F.collect_list("own")).alias("own"), best.alias("root"))
            .select("host", "own", F.col("root.region").alias("root"), F.col("root.whole").alias("whole")))


def main_text(html: str | None, own: frozenset = frozenset(), root: int | None = None,
              whole: bool = False) -> str:
    """Main text of one page, given its host's template: blocks with single
    spaces, joined by empty lines."""
    page = parse(html, None if whole else root)
    blocks = [b for b in page.blocks if not (b.element.beside and b.element.beside.left_out)]
    inside = [b for b in blocks if b.element.inside]
    differs = [b for b in blocks if b.element.key not in own]
    surest = min((b.element.rank for b in inside or blocks), default=NO_ARTICLE)
    if surest < NO_ARTICLE:
        blocks = [b for b in inside or blocks if b.element.rank <= max(surest, 1)]
    elif inside:  # a title may stand before the element around the text
        titles = {id(b) for b in differs if b.element.tag == "h1"}
        blocks = [b for b in blocks if b.element.inside or id(b) in titles]
    else:
        blocks = differs or blocks
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """page_id, url and text of every row of ``pages``.  A null or empty page has
    an empty text.  Pages without a url, or alone on their host, are read without a
    template.  If all of a page's text is in the template, it is kept."""
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = (deduce_templates(hosted.where("host <> ''"), min_pages)
                 .withColumnRenamed("host", "_host").checkpoint())

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html, own, root, whole in batches:
            yield pd.Series([main_text(h, frozenset(o) if o is not None else frozenset(),
                                       None if pd.isna(r) else int(r), not pd.isna(w) and bool(w))
                             for h, o, r, w in zip(html, own, root, whole)], dtype=object)

    # a path is a 63-bit number, which a column with nulls would round; so it goes as text
    return (hosted.join(broadcast_within(templates, MAX_BROADCAST_HOSTS),
                        F.col("host") == F.col("_host"), "left")
            .select("page_id", "url", text("html", "own", F.col("root").cast("string"), "whole").alias("text")))
