"""Extracting the article of web pages by deducing the template that the pages of a host share.

1. Each page is broken into tokens: its tags and its texts, each told apart by the elements around it.
2. For each token, an occurrence vector counts how often it stands in each article of its host. Tokens
   with the same vector form an equivalence class. A class is valid if it holds tags, which give its place
   in the page, and spans enough articles; the elements around it put it inside the class of its parent.
   Nested in that way, the valid classes are the host's template.
3. What the template leaves over are slots. Those of the article are extracted: slots inside menus,
   headers, footers, sidebars, notices, adverts, forms and reader comments go by their elements' names.

Copies of an article on many pages would look like a template, so pages whose longest text is the same
count as one article. Vectors are added up as hashes, so a host's size never matters to one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.sources.tables import read_table

#: A valid class spans at least this many different articles of a host.
LEAST_ARTICLES = 10
#: Elements that run on with the text around them; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold a part of an article.
OUTSIDE = frozenset(
    "head script style noscript template nav aside footer form button select textarea dialog iframe object svg canvas audio video menu".split()
)
#: Words in the class, id or role of an element that holds no part of an article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related respond "
    "share sharing sidebar social sponsor sponsored subscribe complementary contentinfo".split()
)
#: These elements hold the article, if a page has them.
ARTICLE = frozenset({"article", "main"})
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME = re.compile("[a-z]+")


class Block(NamedTuple):
    """A text without element borders inside; ``path`` names the elements around it."""

    path: str
    text: str
    outside: bool
    article: bool


class Page(HTMLParser):
    """Splits a page into ``tags`` (the path of each element) and ``blocks`` of text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.blocks: list[Block] = []
        self.held: list[str] = []
        self.open: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # name, path, outside, article
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        if text:
            self.blocks.append(Block(self.open[-1][1], text, *self.open[-1][2:]))

    def handle_data(self, data: str) -> None:
        self.held.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        self.flush()
        if tag in VOID:
            return
        while self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            self.open.pop()
        _, path, outside, article = self.open[-1]
        words = {word for name, value in attrs if name in ("class", "id", "role") and value for word in NAME.findall(value.lower())}
        own = tag in OUTSIDE or bool(words & OUTSIDE_WORDS) or (tag == "header" or "header" in words) and not article
        if tag in ARTICLE and not own and outside and "comment" not in path:
            outside = False  # an article inside a menu or advert means that these were never closed
        path = f"{path}/{tag}.{'.'.join(sorted(words))}" if words else f"{path}/{tag}"
        self.tags.append(path)
        self.open.append((tag, path, outside or own, article or tag in ARTICLE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def slots(self) -> list[Block]:
        """The blocks that can belong to the article."""
        left = [block for block in self.blocks if not block.outside]
        return [block for block in left if block.article] or left


def text_token(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(f"{block.path}\n{block.text}") - (1 << 63)


def occurrences(pages: DataFrame) -> DataFrame:
    """(host, article, token, is_text, n): how often each tag and each text of the article stands in a page.

    ``article`` is the hash of the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], [], []]
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(html or "")
                slots = page.slots()
                if not slots:
                    continue
                article = xxhash.xxh3_64_intdigest(max((block.text for block in slots), key=len)) - (1 << 63)
                for is_text, tokens in (
                    (False, Counter(xxhash.xxh3_64_intdigest(path) - (1 << 63) for path in page.tags)),
                    (True, Counter(map(text_token, slots))),
                ):
                    for token, n in tokens.items():
                        for column, value in zip(columns, (host, article, token, is_text, n)):
                            column.append(value)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["host", "article", "token", "is_text", "n"])

    return pages.select("host", "html").mapInArrow(run, "host string, article long, token long, is_text boolean, n long")


def template_texts(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """(host, texts): the texts that belong to each host's template, where it has any inside the article."""
    each = occurrences(pages).groupBy("host", "token", "is_text", "article").agg(F.max("n").alias("n"))
    mark = F.xxhash64("article", "n")
    vectors = each.groupBy("host", "token", "is_text").agg(
        F.count(F.lit(1)).alias("articles"), F.bit_xor(mark).alias("marks"), F.sum(F.shiftright(mark, 24)).alias("total")
    )
    classes = vectors.where(F.col("articles") >= least_articles).groupBy("host", "articles", "marks", "total")
    # Tags of a class are few: elements repeat their paths on all pages of a host.
    valid = classes.agg(F.count_if(~F.col("is_text")).alias("tags"), F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    valid = valid.where((F.col("tags") > 0) & (F.size("texts") > 0))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))


def extract_articles(pages: DataFrame, least_articles: int = LEAST_ARTICLES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text.

    ``text`` has the blocks of the article in page order, joined by one space, with character references
    decoded and white space reduced to one space; it is empty if there is none or ``html`` is null. Pages
    whose url is null or names no host share no template. Repeated rows and other columns change nothing.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    texts = saved(template_texts(pages.where("host is not null"), least_articles), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, known in zip(batch.column("html").to_pylist(), batch.column("texts").to_pylist()):
                slots, known = Page(html or "").slots(), set(known or ())
                found.append(" ".join(block.text for block in slots if not known or text_token(block) not in known))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(texts, "host", "left").mapInArrow(run, f"page_id {kind}, url string, text string")


def articles_job(spark: SparkSession, root: str) -> DataFrame:
    articles = extract_articles(read_table(spark, root, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))
