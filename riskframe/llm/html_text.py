"""Main text of web pages, without the strings that repeat over the pages of a host.

A page is read into blocks of text. Markup says of many blocks what they are: menus,
headers, footers, sidebars, adverts, notices, forms, comments and hidden parts
are no main text, while an article element holds nothing else. What
lies in neither is decided by the host: strings of several words that stand on
a few different pages of the host, however large it is, are boilerplate. Those
words leave the undecided blocks; their unique runs stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textbytes import mix
from riskframe.session import cut_lineage, ship_package

#: A quote only opens a string right after an equals sign; elsewhere it is a letter like any other.
VALUE = r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:{VALUE}|[^>])*)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(rf"([^\s=/\"'>]+)(?:\s*({VALUE}))?")
#: Elements whose content is text for the browser, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "template", "svg", "select", "button", "object", "canvas"}
#: Elements that run on within a line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "math", "meter", "output", "progress", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Names in class, id or role that mark a block as no main text, alone or at the end of a longer name ("site-footer").
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar",
         "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Beginnings of names that describe a page's layout and not the block itself ("has-sidebar").
LAYOUT = {"has", "hide", "is", "no", "not", "show", "with", "without"}
MAIN, ASIDE_ZONE, OPEN = 0, 1, 2
#: More repeated strings than this are joined by a shuffle in place of a broadcast.
BROADCAST_STRINGS = 4_000_000


def names_in(value: str) -> set[str]:
    """The names of an attribute, each whole and by its last part."""
    found = set()
    for name in value.split():
        parts = re.split(r"[-_]+", name)
        found |= {name} if parts[0] in LAYOUT else {name, parts[-1]}
    return found


def is_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element's tag or attributes say that it is no main text."""
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    if not attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value[1:].strip(" \t\r\n\f\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and tag not in ("body", "html", "article", "main") and MARKS & names_in(value):
            return True
        if name in ("class", "id") and tag == "article" and {"comment", "comments", "reply"} & names_in(value):
            return True
    return False


def read_blocks(page: str) -> list[tuple[int, str]]:
    """(zone, text) of every block with text, in page order; a page that breaks off is read as far as it goes."""
    blocks, parts, at = [], [], 0
    aside, depth, article = "", 0, []  # the element that is skipped, and how often its tag is open in it

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((ASIDE_ZONE if aside else MAIN if article else OPEN, text))

    while found := MARKUP.search(page, at):
        parts.append(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE or is_aside(tag, found[3], bool(article)) and not found[1]:
            flush()
        if found[1]:
            if aside and tag == aside:
                depth -= 1
                aside = aside if depth else ""
            elif not aside and tag in article:
                del article[len(article) - 1 - article[::-1].index(tag):]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag in VOID or tag in RAW or found[3].endswith("/"):
            continue
        if aside and aside not in ASIDE and tag in ("article", "main") and not any(zone == MAIN for zone, _ in blocks) \
                and not is_aside(tag, found[3], False):
            # An element that holds the page's first article is its frame, whatever its name says.
            aside, depth = "", 0
            article.append(tag)
        elif aside:
            depth += tag == aside
        elif is_aside(tag, found[3], bool(article)):
            aside, depth = tag, 1
        elif tag in ("article", "main"):
            article.append(tag)
    parts.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[at:]))
    flush()
    return blocks


def outer_words(zones: np.ndarray, texts: np.ndarray) -> list[str]:
    """The words of a page outside its article."""
    return [w for zone, text in zip(zones, texts) if zone != MAIN for w in text.split(" ")]


def string_hashes(words: list[str], length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` words, by its first word."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.int64)
    codes = pd.util.hash_array(np.array(words, object), categorize=False)
    weights = mix(np.arange(2, 2 + length, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for i, weight in enumerate(weights):
        total += codes[i:i + n] * weight
    return mix(total).view(np.int64)


def main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", length: int = 8,
              min_pages: int = 3) -> DataFrame:
    """(id, url, text): the main text of every page, its blocks joined by line breaks.

    Text in an article or main element is kept whole, even where pages share
    it. Without such an element, strings of ``length`` words on ``min_pages`` or
    more pages of the host are removed; pages of equal text count once. White space inside
    a block becomes one space; character references are decoded. Null pages
    and pages without text give an empty text. Every row stays, repeated rows
    and null ids or addresses included; other columns are not read.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            read = [read_blocks(page or "") for page in frame["html"]]
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "host": frame["host"],
                                "zones": [[zone for zone, _ in page] for page in read], "texts": [[text for _, text in page] for page in read]})

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"host": frame["host"], "page": frame["page"], "undecided": [OPEN in z and MAIN not in z for z in frame["zones"]],
                                "strings": [np.unique(string_hashes(outer_words(z, t), length)) for z, t in zip(frame["zones"], frame["texts"])]})

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for zones, texts, known in zip(frame["zones"], frame["texts"], frame["known"]):
                if MAIN in zones or known is None:
                    wanted = MAIN if MAIN in zones else OPEN
                    out.append("\n".join(text for zone, text in zip(zones, texts) if zone == wanted))
                    continue
                words, kept, at = outer_words(zones, texts), [], 0
                start = np.flatnonzero(np.isin(string_hashes(words, length), known))
                change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
                covered = np.cumsum(change) > 0
                for zone, text in zip(zones, texts):
                    block = text.split(" ")
                    unique = [w for w, gone in zip(block, covered[at:at + len(block)]) if not gone]
                    at += len(block)
                    if zone == OPEN and unique:
                        kept.append(" ".join(unique))
                out.append("\n".join(kept))
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": out})

    read = pages.mapInPandas(blocks, "id long, url string, host string, zones array<int>, texts array<string>")
    read = read.withColumn("page", F.xxhash64("host", "texts"))
    found = read.select("host", "page", "zones", "texts").mapInPandas(strings, "host string, page long, undecided boolean, strings array<long>")
    found = found.select("page", "undecided", F.explode("strings").alias("string"), "host").select(
        "page", "undecided", "string", F.xxhash64("host", "string").alias("key"))
    often = cut_lineage(found.select("key", "page").distinct().groupBy("key").agg(F.count("*").alias("on"))
                        .where(F.col("on") >= min_pages).select("key"))
    often = F.broadcast(often) if often.count() <= BROADCAST_STRINGS else often
    known = cut_lineage(found.where("undecided").join(often, "key").groupBy("page").agg(F.collect_set("string").alias("known")))
    size = known.agg(F.sum(F.size("known") + 1)).first()[0] or 0
    known = F.broadcast(known) if size <= BROADCAST_STRINGS else known
    texts = read.join(known, "page", "left").select("id", "url", "zones", "texts", "known").mapInPandas(decide, "id long, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
