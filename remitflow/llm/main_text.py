"""Take the main text of web pages: the article without what a site repeats around it.

Each page is read as a stream of tags and words. The streams of a host's pages
are joined into one suffix array, in which passages that recur on several pages
stand side by side; these are the site's frame and go. What a page itself
declares is then checked: an article may well quote a passage that other pages
have, so text inside ``article`` or ``main`` stays, and menus, notices, reader
comments and the like go even where a site has a single page.

The pages of a large host are searched in several groups. How many pages hold a
passage is then added up over all of them, so the groups do not change a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import hash_words, stored, texts
from remitflow.llm.suffixes import sorted_suffixes

#: Bytes of pages that are searched together for repeated passages; any number gives the same texts.
GROUP_BYTES = 2 << 20
#: Hosts with less than this share of all bytes are never split, so at most its inverse are sent to the tasks.
SMALL_SHARE = 1e-6

#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|iframe|object|svg|math"
TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)
       | <(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^"'<>])*)>
       | <[/!?a-z][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What surrounds an article and may hold articles of others: neither ever belongs to the main text.
APART_TAGS = frozenset("nav aside footer".split())
APART_NAMES = frozenset("comment comments reply replies respond discussion disqus".split())
#: What surrounds an article, unless the article lies inside.
AROUND_TAGS = frozenset("header form menu dialog button fieldset".split())
AROUND_NAMES = frozenset(
    "nav navbar navigation menu header footer sidebar aside complementary contentinfo banner ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo cookie cookies consent notice notices alert popup modal "
    "newsletter subscribe subscription breadcrumb breadcrumbs share sharing social related recommended pagination "
    "pager search login".split())

APART, AROUND, OPEN, ARTICLE = range(4)


def _place(tag: str, attributes: str, outer: int) -> int:
    """Where text of an element stands, given where its parent stands."""
    names = {part.lower() for match in NAMES.finditer(attributes) for value in match.groups() if value
             for part in NAME_PART.findall(value)} if "=" in attributes else set()
    if outer == APART or tag in APART_TAGS or (tag != "body" and names & APART_NAMES):
        return APART
    if tag in ("article", "main") or "main" in names and "role" in attributes:
        return ARTICLE
    if tag in ("html", "body"):
        return outer
    if tag in AROUND_TAGS or names & AROUND_NAMES:
        # The header of an article holds its title.
        return outer if outer == ARTICLE and (tag == "header" or "header" in names) else AROUND
    return outer


def read_page(html: str) -> list[tuple[str, str, int]]:
    """Tags and texts of a page in order, as (tag or empty, text, place)."""
    parts: list[tuple[str, str, int]] = []
    open_ = [("", OPEN)]
    at = 0
    for match in TAG.finditer(html):
        if match.start() > at:
            parts.append(("", unescape(html[at:match.start()]), open_[-1][1]))
        at = match.end()
        if not (tag := match[3]):
            continue
        tag = tag.lower()
        if match[2]:
            if any(name == tag for name, _ in open_):
                while open_.pop()[0] != tag:
                    pass
        elif tag not in VOID and not match[4].endswith("/"):
            open_.append((tag, _place(tag, match[4], open_[-1][1])))
        if tag not in INLINE:
            parts.append((tag, "", open_[-1][1]))
    if at < len(html):
        parts.append(("", unescape(html[at:]), open_[-1][1]))
    return parts


def _outside(page: list[tuple[str, str, int]]) -> list[str]:
    """The tags and words of a page that are not in its article."""
    return [word for tag, text, place in page if place != ARTICLE for word in (["<" + tag] if tag else text.split())]


def _declares_article(page: list[tuple[str, str, int]]) -> bool:
    return any(place == ARTICLE and text.strip() for _, text, place in page)


def _joined(streams: list[list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """All streams as one row of word numbers, the stream of each, and the words by number."""
    numbers: dict[str, int] = {}
    flat, owner = [], []
    for page, stream in enumerate(streams):
        flat += [numbers.setdefault(word, len(numbers)) for word in stream]
        flat.append(-1 - page)  # no passage crosses the end of a page
        owner += [page] * (len(stream) + 1)
    return np.array(flat, np.int64), np.array(owner, np.int64), list(numbers)


def _page_counts(words: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """On how many of the pages the passage that starts at each word is found."""
    order, rank = sorted_suffixes(words, length)
    # Of the suffixes that begin alike, count those that are the first of their page.
    order = order[np.lexsort((owner[order], rank[order]))]
    new = (np.diff(rank[order], prepend=0) != 0) | (np.diff(owner[order], prepend=-1) != 0)
    return np.bincount(rank[order], new)[rank].astype(np.int64)


def _passages(words: np.ndarray, names: list[str], host: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where whole passages start, and a hash of each that no other host shares."""
    length = max(2, 1 << (length - 1).bit_length())  # as many words as sorted suffixes are compared by
    ends = np.concatenate([[0], np.cumsum(words < 0)])
    starts = np.flatnonzero(ends[length:] == ends[:-length]) if len(words) >= length else np.zeros(0, np.int64)
    hashes = hash_words([name.encode() for name in names])
    keys = np.full(len(starts), hash_words([host.encode()])[0])
    for i in range(length):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[words[starts + i]]
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return starts, (keys ^ (keys >> np.uint64(32))).view(np.int64)


def repeated_words(streams: list[list[str]], length: int, pages: int, host: str = "",
                   known: np.ndarray | None = None) -> list[np.ndarray]:
    """Which words of each stream lie in a passage of ``length`` words found on ``pages`` pages or more.

    ``known`` has the hashes of passages found on so many pages of the whole host.
    """
    words, owner, names = _joined(streams)
    repeated = _page_counts(words, owner, length) >= pages
    if known is not None and len(known):
        at, keys = _passages(words, names, host, length)
        repeated[at[np.isin(keys, known)]] = True
    change = np.zeros(len(words) + length + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    covered = np.cumsum(change)[:len(words)] > 0
    ends = np.cumsum([len(x) + 1 for x in streams])
    return [covered[end - len(x) - 1:end - 1] for x, end in zip(streams, ends)]


def main_texts(pages: list[str], length: int, least_pages: int, host: str = "",
               known: np.ndarray | None = None) -> list[str]:
    """The main text of each of some pages of one host; see :func:`repeated_words` for ``known``."""
    parts = [read_page(html) for html in pages]
    covered = repeated_words(list(map(_outside, parts)), length, least_pages, host, known)
    found = []
    for page, repeats in zip(parts, covered):
        declared = _declares_article(page)
        kept, at = [], 0
        for tag, text, place in page:
            if tag:
                kept.append(" ")
                at += place != ARTICLE
            elif place == ARTICLE:
                kept.append(text)
            else:
                size = len(text.split())
                own = ~repeats[at:at + size]
                at += size
                if place == OPEN and not declared and own.any():
                    kept.append(text if own.all() else f" {' '.join(np.array(text.split(), object)[own])} ")
        found.append(" ".join("".join(kept).split()))
    return found


def _common_passages(pages: DataFrame, length: int, least_pages: int) -> DataFrame:
    """The passages that ``least_pages`` pages of a host share, for each group of pages that needs to know.

    A page that declares its article counts, but does not ask.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = texts(batch, "html")
            piece = np.cumsum([len(html) for html in found]) // GROUP_BYTES
            together: dict[tuple[str, int], list[int]] = {}
            for i, key in enumerate(zip(batch.column("host").to_pylist(), piece.tolist())):
                together.setdefault(key, []).append(i)
            parts = batch.column("part").to_numpy()
            for (host, _), rows in together.items():
                read = [read_page(found[i]) for i in rows]
                words, owner, names = _joined(list(map(_outside, read)))
                at, keys = _passages(words, names, host, length)
                passages, first = np.unique(keys, return_index=True)
                asks = ~np.array(list(map(_declares_article, read)))[owner[at]]
                asked = np.unique(np.stack([parts[rows][owner[at[asks]]], keys[asks]]), axis=1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([passages, asked[1]])),
                    pa.array(np.concatenate([_page_counts(words, owner, length)[at[first]], 0 * asked[1]])),
                    pa.array([None] * len(passages) + [host] * asked.shape[1], pa.string()),
                    pa.array([None] * len(passages) + asked[0].tolist(), pa.int64())],
                    ["passage", "pages", "host", "part"])

    found = stored(pages.select("host", "part", "html").mapInArrow(
        count, "passage bigint, pages bigint, host string, part bigint"), "passages")
    common = found.groupBy("passage").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= least_pages)
    return (found.where("host IS NOT NULL").join(common.select("passage"), "passage", "left_semi")
            .select("host", "part", "passage").distinct())


def extract_main_text(pages: DataFrame, length: int = 8, least_pages: int = 3) -> DataFrame:
    """Return page_id, url, the main ``text`` of each page and ``n_chars``, its number of characters.

    Passages of ``length`` words and tags or more that ``least_pages`` pages of
    one host have in common are left out, unless they lie in what a page
    declares as its article. On pages that declare one, nothing else is kept.
    Character references are decoded and white space becomes single spaces.

    A null or empty page, or one without main text, gives an empty text; pages
    without a host in their url form one host. Repeated rows and null ids stay
    as they are, other columns are not returned.
    """
    def extract(table: pa.Table, common: pa.Table) -> pa.Table:
        host = table.column("host")[0].as_py() if len(table) else ""
        found = main_texts([html or "" for html in table.column("html").to_pylist()], length, least_pages, host,
                           common.column("passage").to_numpy())
        return pa.table({"page_id": table.column("page_id"), "url": table.column("url"),
                         "text": pa.array(found, pa.string()),
                         "n_chars": pa.array([len(x) for x in found], pa.int64())})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    placed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                          "html", host.alias("host"))
    sizes = placed.groupBy("host").agg(F.sum(F.octet_length("html")).alias("bytes"))
    total = F.broadcast(sizes.agg(F.sum("bytes").alias("total")))  # a single row
    large = (sizes.where(F.col("bytes") > GROUP_BYTES).join(total, F.col("bytes") > SMALL_SHARE * F.col("total"))
             .select("host", F.ceil(F.col("bytes") / GROUP_BYTES).alias("groups")))
    dealt = placed.join(F.broadcast(large), "host", "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))
    common = _common_passages(dealt, length, least_pages)
    return dealt.groupBy("host", "part").cogroup(common.groupBy("host", "part")).applyInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")
