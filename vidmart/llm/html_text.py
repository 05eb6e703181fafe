"""Main text of web pages, with site templates found by counting element subtrees for each host.

Each page is parsed once into blocks of text. Every element is hashed from its tag
and the hashes of what it holds, and Spark counts on how many different pages of a
host each hash occurs. A subtree found on many of them is part of the site's template
and goes.

"Many" is a share of the host's pages, so a passage that some articles quote stays
in all of them, however many pages the host has.

Menus, adverts and the like are counted with all others. Those that change from page
to page go by their tag, class or id. All other text stays, however short, inside an
article and beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest, xxh64_intdigest

from vidmart.llm.common import stored, text_slices

#: Share of a host's different pages that have a subtree before it counts as template.
MIN_SHARE = 0.3
#: And how many pages at least. Inside an article it takes twice as many, as the markup speaks for the text.
MIN_PAGES = 5

#: Elements whose content is never shown as text.
HIDDEN = set("head script style template noscript iframe object svg canvas select textarea button".split())
#: Elements that hold no article text by their meaning.
CHROME = set("nav header footer aside form menu dialog".split())
#: Words in a class or id that say the same.
CHROME_NAMES = set(
    "ad ads advert advertisement adverts advertising sponsored sponsor promo promotion banner popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer masthead toolbar widget widgets "
    "cookie cookies consent gdpr notice newsletter subscribe subscription signup login "
    "comment comments disqus respond replies share sharing social related recommended".split())
#: Elements that do not interrupt a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A new element of these closes an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
_NAME_PARTS = re.compile("[a-z]+")


@dataclass(slots=True)
class Element:
    """An open element; ``parts`` has the hashes of the texts and elements it holds so far."""

    tag: str
    hidden: bool = False
    chrome: bool = False
    article: bool = False
    first: int = 0  # the number of its first block
    parts: list[bytes] = field(default_factory=list)


class Page(HTMLParser):
    """A page's texts block by block, and the subtrees around them.

    ``blocks`` has an empty text where an element goes by its name. ``subtrees`` has
    the hash of each element with text, odd inside articles, and its first and last
    block (exclusive).
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self._text: list[str] = []
        self._open = [Element("")]
        self._tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._close_to(1)
        self._flush()

    def _flush(self) -> None:
        text, inner = " ".join("".join(self._text).split()), self._open[-1]
        self._text.clear()
        if text and not inner.hidden:
            self.blocks.append("" if inner.chrome else text)
            inner.parts.append(xxh64_digest(text.encode("utf-8", "replace")))

    def _close_to(self, depth: int) -> None:
        """Close open elements until ``depth`` are left."""
        while len(self._open) > depth:
            if self._open[-1].tag not in INLINE:
                self._flush()
            done = self._open.pop()
            self._tags[done.tag] -= 1
            if done.parts:
                digest = xxh64_digest(b"".join([done.tag.encode("utf-8", "replace"), *done.parts]))
                self._open[-1].parts.append(digest)
                if done.tag not in INLINE and done.tag not in ("html", "body"):
                    number = int.from_bytes(digest, "big", signed=True) & ~1 | (done.article and not done.chrome)
                    self.subtrees.append((number, done.first, len(self.blocks)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._text.append(" ") if tag in INLINE else self._flush()
            return
        if tag not in INLINE:
            self._flush()
            closes = SIBLINGS.get(tag, {"p"})
            ends = INLINE if closes == {"p"} else None
            if any(self._tags[t] for t in closes):
                for depth in range(len(self._open) - 1, 0, -1):
                    own = self._open[depth].tag
                    if own in closes:
                        self._close_to(depth)
                        break
                    if own not in INLINE and (ends or own in ("ul", "ol", "dl", "table", "select")):
                        break
        around = self._open[-1]
        named = set(_NAME_PARTS.findall(" ".join(v.lower() for k, v in attrs if k in ("class", "id") and v)))
        own = tag in CHROME and not (tag == "header" and around.article) or bool(named & CHROME_NAMES and tag not in (
            "html", "body", "article", "main"))
        own |= tag == "article" and bool(named & {"comment", "comments", "related", "ad", "promo"})
        self._tags[tag] += 1
        self._open.append(Element(tag, around.hidden or tag in HIDDEN, around.chrome or own,
                                  around.article or tag == "article", len(self.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if self._tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_to(depth)
        elif tag not in INLINE:
            self._flush()

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections are markup, not text."""


def _parsed(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Pages as blocks with their subtrees; ``content`` is the hash of all their text."""
    source = pages.select(F.col(id_col), F.col(url_col).alias("url"), F.col(html_col).alias("text"))
    schema = T.StructType([
        *source.schema.fields[:2], T.StructField("host", T.StringType()), T.StructField("content", T.LongType()),
        T.StructField("blocks", T.ArrayType(T.StringType())), T.StructField("subtrees", T.ArrayType(T.LongType())),
        *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("first", "last"))])
    kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 2]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for url, html in zip(batch.column("url").to_pylist(), batch.column("text").to_pylist()):
                page = Page(html or "")
                content = xxh64_intdigest("\n".join(page.blocks).encode("utf-8", "replace")) >> 1
                host = re.match(r"(?:[^/?#]*//)?([^/?#]*)", url or "")[1].lower()
                rows.append((host, content, page.blocks, *(zip(*page.subtrees) if page.subtrees else ((), (), ()))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=schema.names)

    return source.mapInArrow(parse, schema)


def _templates(parsed: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Per ``host`` that has any, the hashes of its ``template`` subtrees."""
    sizes = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    least = F.when(F.col("subtree").bitwiseAND(F.lit(1)) == 1, 2 * min_pages).otherwise(min_pages)
    return (
        parsed.select("host", "content", F.explode("subtrees").alias("subtree")).distinct()
        .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least)
        .join(sizes, "host").where(F.col("n") >= min_share * F.col("pages"))
        .groupBy("host").agg(F.collect_list("subtree").alias("template"))
    )


def _without_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each page's blocks, but for those inside a template subtree."""
    for batch in batches:
        texts, (blocks, *ranges) = [], batch.columns[2:]
        for k, own in enumerate(blocks.to_pylist()):
            subtrees, first, last, template = (r[k].values for r in ranges)
            if template is not None and own:
                gone = np.isin(subtrees.to_numpy(), template.to_numpy())
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, first.to_numpy()[gone], 1)
                np.subtract.at(depth, last.to_numpy()[gone], 1)
                own = [text for text, inside in zip(own, np.cumsum(depth).tolist()) if not inside]
            texts.append("\n\n".join(filter(None, own)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                         names=[*batch.schema.names[:2], "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per page its id, ``url`` and main ``text``: blocks in page order with an empty line between.

    Pages of a host with the same text count once, so copies of a page do not
    turn it into template. Null and empty pages have an empty text; pages without
    a URL share one host. Repeated rows come back repeated. A page is parsed whole,
    in time and memory that grow with its length. Other columns, whatever their
    names, are not read.
    """
    parsed = stored(_parsed(pages, id_col, url_col, html_col), "pages")
    # written, so that its size is known and the pages stay in place if it is small
    template = stored(_templates(parsed, min_pages, min_share), "templates")
    joined = parsed.join(template, "host", "left").select(
        id_col, "url", "blocks", "subtrees", "first", "last", "template")
    return joined.mapInArrow(_without_template, T.StructType(
        [*joined.schema.fields[:2], T.StructField("text", T.StringType())]))
