"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of elements.  A branch whose
layout and text hardly vary from page to page carries little information about
any one of them, so it has low importance and is removed from each page.
What the markup declares adds to that: text of an article counts more, text
beside it less, and menus, footers, forms, adverts and comments not at all.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import prepare
from squall.llm.components import stored
from squall.session import run_folder

# Branches less important than this (0 to 1) are removed.
MIN_IMPORTANCE = 0.3
# Added to the importance of text in a declared article, and the pages that must repeat it before it is removed all the same:
# fewer may be quotations or revised copies.
MAIN_WEIGHT, MIN_REPEATS = 0.2, 10

# Unimportant blocks are sent to every task up to this many (8 bytes each); beyond it, pages are shuffled to those of their host.
BROADCAST_BLOCKS = 2_000_000

# Elements that are never part of the main text.
NOISE_TAGS = frozenset("nav header footer aside form button select textarea script style noscript template iframe object svg canvas head title dialog menu".split())
# Classes, ids and roles that declare such a part.
NOISE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form header
masthead menu nav navbar navigation newsletter notice notices popup promo promoted related responses share sharing sidebar social sponsor sponsored
subscribe toolbar widget contentinfo complementary search alert consent navigation-menu nav-menu main-menu main-nav site-header site-footer page-header
page-footer site-navigation comment-list comments-area ad-banner ad-container cookie-banner cookie-notice related-posts share-buttons social-links""".split())
MAIN_TAGS = frozenset(["article", "main"])
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
RAW_TAGS = "script|style|noscript|template|iframe|textarea|title|svg"

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_TAGS})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def page_blocks(page: str, skip_forms: bool = True) -> list[tuple[str, str, bool]]:
    """A page's text blocks in order: (path of elements, text, inside declared main content).

    Branches that declare themselves as other than main text are left out,
    except for an article in them if the page has no other, and for forms if
    the page has no text beside them.  An unclosed element ends with the
    element around it.
    """
    blocks: list[tuple[str, str, bool]] = []
    enclosed: list[tuple[str, str, bool]] = []  # articles inside such branches
    open_tags: list[tuple[str, str]] = []
    text: list[str] = []
    skip = main = 0  # depth at which the skipped or main branch began
    outer = 0  # depth of the skipped branch around the main one

    def end_block() -> None:
        words = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if words:
            (enclosed if outer else blocks).append(("/".join(name for _, name in open_tags), words, main > 0))

    at = 0
    for token in _TOKEN.finditer(page):
        if not skip:
            text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if not skip and tag not in INLINE_TAGS:
            end_block()
        if token[2]:
            depth = next((k for k in range(len(open_tags), 0, -1) if open_tags[k - 1][0] == tag), 0)
            if depth:
                del open_tags[depth - 1:]
                skip, main = skip if skip < depth else 0, main if main < depth else 0
                if outer and not main:
                    skip, outer = outer if outer < depth else 0, 0
        elif tag not in VOID_TAGS and not token[4].endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag and len(open_tags) != skip:
                open_tags.pop()
            names = {n for value in _NAMES.findall(token[4]) for n in _NAME.findall(value.lower())} if "=" in token[4] else set()
            open_tags.append((tag, ".".join([tag, *sorted(names)])))
            declared = {n for value in _NAMES.findall(token[4]) for n in value.lower().strip("\"'").split()} if names else set()
            noise = (tag in NOISE_TAGS and (skip_forms or tag != "form") or declared & NOISE_NAMES) and tag not in ("html", "body")
            if not main and (tag in MAIN_TAGS or "main" in declared and "role" in token[4].lower()):
                main = len(open_tags)
                skip, outer = 0, skip or (main if noise else 0)
            elif not skip and noise:
                skip = len(open_tags)
    if not skip:
        text.append(page[at:])
        end_block()
    if enclosed and not any(inside for _, _, inside in blocks):
        return enclosed
    return blocks if blocks or not skip_forms else page_blocks(page, skip_forms=False)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("main", pa.bool_())]))
    for whole in batches:
        for first in range(0, whole.num_rows, 500):
            batch = whole.slice(first, 500)
            blocks = [[{"path": path, "text": text, "main": main} for path, text, main in page_blocks(page or "")] for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("url"), pa.array(blocks, kind)], ["page", "url", "blocks"])


def unimportant_blocks(pages: DataFrame) -> DataFrame:
    """Per host, the blocks that its style tree finds unimportant: (host, low, lowest), `lowest` being those to remove even from an article.

    With m pages of a host sharing an element, layouts of share p_i give it the
    presentation importance -sum(p_i log_m p_i); a text found on n of them has
    the content importance 1 - log_m n.  A block counts with the larger one,
    and an element on a single page with 1.  Pages of equal text are one page.
    """
    marks = pages.select("host", F.transform("blocks", lambda b: F.struct(b["path"].alias("path"), b["content"].alias("content"))).alias("blocks"))
    marks = marks.withColumn("page", F.xxhash64("blocks")).dropDuplicates(["host", "page"])
    blocks = marks.select("host", "page", F.explode("blocks").alias("block")).select("host", "page", "block.*")
    # What an element looks like on a page: how many blocks it holds there.
    layouts = blocks.groupBy("host", "path", "page").agg(F.count("*").alias("layout")).groupBy("host", "path", "layout").agg(F.count("*").alias("pages"))
    shared = (layouts.groupBy("host", "path")
              .agg(F.sum("pages").alias("m"), F.sum(F.col("pages") * F.log("pages")).alias("plogp")).where("m > 1")
              .select("host", "path", "m", ((F.log("m") - F.col("plogp") / F.col("m")) / F.log("m")).alias("layout_importance")))
    contents = blocks.groupBy("host", "path", "content").agg(F.countDistinct("page").alias("n")).where("n > 1")
    importance = F.greatest("layout_importance", 1 - F.log("n") / F.log("m"))
    low = contents.join(shared, ["host", "path"]).withColumn("importance", importance).where(F.col("importance") < MIN_IMPORTANCE)
    lowest = (F.col("importance") + MAIN_WEIGHT < MIN_IMPORTANCE) & (F.col("n") >= MIN_REPEATS)
    return low.groupBy("host").agg(F.collect_set("content").alias("low"), F.collect_set(F.when(lowest, F.col("content"))).alias("lowest"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: id, url and `text`, one line per block; empty if there is none.

    A null page is empty.  Line breaks and block elements end a block;
    character references are decoded and white space is reduced to one space.
    Parsed pages are stored in the shared folder, since the pages of a host
    are read twice.
    """
    spark = pages.sparkSession
    prepare(spark)
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kind = dict(rows.dtypes)["page"]
    path = run_folder(spark, "page-blocks")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    (rows.mapInArrow(_parse, f"page {kind}, url string, blocks array<struct<path:string,text:string,main:boolean>>")
     .select("page", "url", host.alias("host"), F.transform("blocks", lambda b: F.struct(
         F.xxhash64(b["path"]).alias("path"), F.xxhash64(b["path"], b["text"]).alias("content"), b["text"].alias("text"), b["main"].alias("main"))).alias("blocks"))
     .write.parquet(path))
    parsed = spark.read.parquet(path)
    has = lambda name, block: F.coalesce(F.array_contains(name, block["content"]), F.lit(False))
    in_article = F.filter("blocks", lambda b: b["main"] & ~has("lowest", b))
    anywhere = F.filter("blocks", lambda b: ~has("low", b))
    kept = F.when(F.exists("blocks", lambda b: b["main"]), in_article).otherwise(anywhere)
    unimportant = stored(unimportant_blocks(parsed), "unimportant-blocks")
    few = (unimportant.agg(F.sum(F.size("low") + F.size("lowest"))).head()[0] or 0) <= BROADCAST_BLOCKS
    return parsed.join(F.broadcast(unimportant) if few else unimportant, "host", "left").select(
        F.col("page").alias(id_column), F.col("url").alias(url_column), F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
