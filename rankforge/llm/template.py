"""Main text of web pages by template deduction.

Pages of one host share a template.  A page is read as tokens: its elements,
named by the tags along their path, and the texts in them.  Tokens that occur
equally often on every page of the host have the same occurrence vector and
form an equivalence class.  Classes nest as their elements do: the page's own
class is outermost, and one of a repeated element lies in a slot of it.  A text
in one class with an element around it comes with that element wherever it
appears: it belongs to the template, inside the article too.  What remains are
the slots, and the main text is in those outside menus, adverts and the like.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.functions.html import decode_references
from rankforge.functions.urls import host
from rankforge.llm.shared import saved

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^>]*/>"
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select)(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|<[a-z/!?][^>]*>", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
MASK = (1 << 64) - 1
# Elements and words in class, id or role that mark what surrounds an article.
SIDE = frozenset("nav footer aside form dialog menu button".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted promotion related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


# Page builders put the first on any block of the main text, and all of them on blocks of an article.
NEUTRAL_IN_MAIN = frozenset(["widget"])
NEUTRAL_IN_ARTICLE = frozenset(["widget", "social", "banner", "promo", "sidebar", "toolbar"])
COMMENTS = re.compile(r"(?:(?:post|article|story|page|blog|user|reader)[-_](?=comments|replies))?"
                      r"(?:comments?|replies|disqus)(?![a-z0-9])", re.IGNORECASE)
HEADING = re.compile(r"/h[1-6](?:/|\Z)")


@dataclass
class Block:
    path: str
    main: bool
    side: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @functools.cached_property
    def text(self) -> str:
        return " ".join(decode_references("".join(self.parts)).split())


def read_page(markup: str) -> tuple[list[str], list[Block]]:
    """The paths of the page's elements, and its texts block by block."""
    open_tags: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]  # name, path, main, side, comments
    paths, blocks, links, at = [], [Block("", False, False)], 0, 0
    for token in TOKEN.finditer(markup):
        blocks[-1].parts.append(markup[at:token.start()])
        blocks[-1].linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            blocks[-1].parts.append(" ")
        if not name or name in VOID:
            continue
        if name == "a":
            links = 0 if token[2] else 1
        words = set(re.split(r"[^a-z0-9]+", " ".join(map("".join, ATTRIBUTE.findall(token[4]))).lower())) if token[4] else ()
        if open_tags[-1][2] and words:
            words = words - (NEUTRAL_IN_ARTICLE if any(tag[0] == "article" for tag in open_tags) else NEUTRAL_IN_MAIN)
        side_words = not SIDE_WORDS.isdisjoint(words) and name not in ("html", "body")
        if name in INLINE and not side_words and not (token[2] and open_tags[-1][0] == name):
            continue
        if token[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), None)
            if depth:
                del open_tags[depth:]
        else:
            while open_tags[-1][0] in ("p", *INLINE) and name not in INLINE:  # a new block ends an open paragraph
                open_tags.pop()
            _, path, main, side, replies = open_tags[-1]
            path = f"{path}/{name}"
            replies = replies or (name not in ("html", "body") and _is_comment(token[4]))
            if name in MAIN and not replies and not any(tag[0] == "article" for tag in open_tags):
                side = False  # other marks on or around the article say nothing of its text
            else:
                side = side or side_words or name in SIDE or (name == "header" and not main)
            open_tags.append((name, path, main or name in MAIN, side, replies))
            paths.append(path)
        _, path, main, side, _ = open_tags[-1]
        blocks.append(Block(path, main, side))
    blocks[-1].parts.append(markup[at:])
    return paths, [block for block in blocks if block.text]


def _is_comment(attributes: str | None) -> bool:
    """Does a class, id or role name reader comments, as ``comment-list`` and
    ``post-comments`` do and ``no-comments`` does not?"""
    return any(COMMENTS.match(name) for found in ATTRIBUTE.findall(attributes or "") for name in "".join(found).split())


def _digest(path: str, text: str = "") -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}".encode()) - (1 << 63)


def page_tokens(markup: str) -> dict[tuple[str, int], list[int]]:
    """How often each token occurs on a page, and a digest of all text inside it.

    A token is an element, (path, 0), or a text in it, (path, digest).  The
    path "" is the page itself.
    """
    paths, blocks = read_page(markup)
    tokens: dict[tuple[str, int], list[int]] = {("", 0): [1, 0]} if blocks else {}
    for path in paths:
        tokens.setdefault((path, 0), [0, 0])[0] += 1
    inside: dict[str, int] = {}
    for block in blocks:
        digest = _digest(block.path, block.text)
        tokens.setdefault((block.path, digest), [0, 0])[0] += 1
        inside[block.path] = inside.get(block.path, 0) + digest
    for path, digest in inside.items():
        end = len(path)
        while end >= 0:
            tokens[path[:end], 0][1] += digest
            end = path.rfind("/", 0, end) if end else -1
    return tokens


def template_texts(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Texts that belong to the template of their host: ``host`` and ``texts``,
    an array of digests.

    An occurrence vector is kept as the exclusive-or of one hash per page and
    count, so vectors of any length compare as one number and add up map-side.
    A class counts once it spans ``min_pages`` pages and its element holds
    other text on some of them; where all is equal, the pages are copies.
    """
    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple, list[int]] = {}
            for page, site, markup in batch.itertuples(index=False):
                for key, (n, inside) in page_tokens(markup).items():
                    inside = (inside & MASK) - (1 << 63)
                    entry = seen.setdefault((site, *key), [0, 0, inside, inside])
                    entry[0] += 1
                    entry[1] ^= xxhash.xxh3_64_intdigest(f"{page}:{n}".encode()) - (1 << 63)
                    entry[2:] = min(entry[2], inside), max(entry[3], inside)
            yield pd.DataFrame([(*k, *v) for k, v in seen.items()],
                               columns=["host", "path", "text", "pages", "vector", "least", "most"])

    tokens = saved(pages.select(F.xxhash64("page_id", "url", "html"), "host", "html")
                   .mapInPandas(occurrences, "host string, path string, text long, pages long, vector long, least long, most long")
                   .groupBy("host", "path", "text").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"),
                                                        F.min("least").alias("least"), F.max("most").alias("most"))
                   .filter(F.col("pages") >= min_pages))
    elements = tokens.filter("text = 0 and least < most").select("host", "path", "pages", "vector")
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    return (tokens.filter("text != 0").select("host", "text", "pages", "vector", F.explode(around).alias("path"))
            .join(elements, ["host", "path", "pages", "vector"], "left_semi")
            .groupBy("host").agg(F.collect_set("text").alias("texts")))


def main_text(markup: str, template: set[int]) -> str:
    """The text of the slots that hold the page's article."""
    _, blocks = read_page(markup)
    # Headings such as "Ingredients" stand in every article of a host and still belong to it.
    slots = [b for b in blocks if _digest(b.path, b.text) not in template or (b.main and HEADING.search(b.path))]
    # An article without any text of its own is a copy of those on other pages, and stays.
    kept = [b for b in slots if b.main and not b.side] or [b for b in blocks if b.main and not b.side]
    if not kept:  # no element is named as the article: what neither surrounds it nor is mostly links
        kept = [b for b in slots if not b.side and 2 * b.linked <= sum(map(len, b.parts))]
    return " ".join(b.text for b in kept)


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """page_id, url and ``text``, the main text, of every row of ``pages``
    (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  Null and empty
    pages give an empty text.  Pages without a host form a site of their own,
    repeated rows are each extracted, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce(host(F.col("url")), F.lit("")).alias("host"),
                         F.coalesce("html", F.lit("")).alias("html"))
    templates = saved(template_texts(pages, min_pages))

    @F.pandas_udf("string")
    def extracted(markup: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(m, set(() if t is None else t)) for m, t in zip(markup, texts, strict=True)], dtype=object)

    # Spark broadcasts the templates when their table is small enough.
    return pages.join(templates, "host", "left").select("page_id", "url", extracted("html", "texts").alias("text"))
