"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of element and text tokens in which neighbouring
elements, or short runs of them, with the same structure are folded into one
repeated group.  The distinct streams of a host are aligned into a wrapper: a
union-free regular expression whose parts are tokens, repeated groups, text
slots and, where streams differ, optional groups.  Small groups of streams are
aligned first and their wrappers then merged in rounds, so no task holds a
whole host.  Each slot of the wrapper is article text or not by the weight of
the pages behind it, and the slots of every page take their verdict from the
wrapper.

Of the article text, what varies from page to page is content.  A text that
most pages of a host have in common is a constant of its template, however it
is marked up, and is left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.url_filters import url_host
from strata.llm.words import text_slices

#: Elements whose whole content is no text of the page.
SKIPPED = "script|style|noscript|template|textarea|select|svg|iframe|title|object|button"
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike"
    " strong sub sup time tt u var".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind closes.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
SCOPES = frozenset("article section div main body ul ol dl table blockquote aside nav header footer form figure".split())
#: Elements and words of class, id and role that mark what isn't the article.
APART = frozenset("nav footer aside form menu dialog".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices popup promo"
    " promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())
LONGEST_GROUP = 4
#: Streams or wrappers that one task aligns.
ALIGNED_TOGETHER = 64
#: Different pages that must share a text before it can be template text.
MIN_TEMPLATE_PAGES = 5

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


class _Element:
    """An open element: its name, folded children and the texts of each slot."""

    __slots__ = ("children", "inline", "name", "token")

    def __init__(self, name: str, token: str, inline: bool = False):
        self.name, self.token, self.inline = name, token, inline
        self.children: list[tuple[str, list[list[int]]]] = []

    def add(self, structure: str, slots: list[list[int]]) -> None:
        """Append a child, then fold equal neighbouring runs of children."""
        children = self.children
        children.append((structure, slots))
        for size in range(1, LONGEST_GROUP + 1):
            new, old = children[-size:], children[-2 * size : -size]
            if len(old) == size and all(a[0] == b[0] for a, b in zip(old, new)):
                for a, b in zip(old, new):
                    for texts, more in zip(a[1], b[1]):
                        texts.extend(more)
                del children[-size:]
                return

    def closed(self) -> tuple[str, list[list[int]]]:
        inner = "".join(f"{structure}\n" for structure, _ in self.children)
        return f"<{self.token}>\n{inner}</>", [texts for _, slots in self.children for texts in slots]


def _marks(name: str, attributes: str) -> str:
    """The element's name and those words of its attributes that tell its role."""
    words = {w for found in _MARKS.findall(attributes) for w in re.findall("[a-z]+", "".join(found).lower())} if attributes else set()
    telling = sorted(words & (APART_WORDS | MAIN_WORDS))
    return " ".join([name, *telling, *(["hidden"] if attributes and _HIDDEN.search(attributes) else [])])


def page_stream(html: str) -> tuple[str, list[str], list[int]]:
    """A page's folded token stream, its texts in order and each text's slot."""
    stack, texts, pieces = [_Element("", "")], [], []

    def end_text() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            next(e for e in reversed(stack) if not e.inline).add("#", [[len(texts)]])
            texts.append(text)

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if not element.inline:
                next(e for e in reversed(stack) if not e.inline).add(*element.closed())

    at = 0
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            pieces.append(unescape(html[at : tag.start()]))
        at = tag.end()
        if not tag[3]:
            continue
        name, inline = tag[3].lower(), tag[3].lower() in INLINE
        if tag[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    if not inline or not stack[depth].inline:
                        end_text()
                    close(depth)
                    break
                if inline and not stack[depth].inline:
                    break
            else:
                if not inline:
                    end_text()
            continue
        if name in VOID:
            if name in ("br", "hr"):
                pieces.append(" ")
            continue
        token = _marks(name, tag[4])
        if inline and not set(token.split()) & (APART_WORDS | {"hidden"}):
            stack.append(_Element(name, token, inline=True))
            continue
        end_text()
        if name in CLOSED_BY_NEXT or (not inline and any(e.name == "p" for e in stack[-8:])):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name or stack[depth].name == "p":
                    close(depth)
                    break
                if stack[depth].name in SCOPES:
                    break
        stack.append(_Element(name, token))
    pieces.append(unescape(html[at:]))
    end_text()
    close(1)
    _, slots = stack[0].closed()
    slot_of = [0] * len(texts)
    for slot, members in enumerate(slots):
        for text in members:
            slot_of[text] = slot
    return "\n".join(structure for structure, _ in stack[0].children), texts, slot_of


def slot_roles(stream: list[str]) -> list[bool]:
    """Whether each text slot of a stream looks like article text by itself.

    The article is the content of ``article`` elements, else of ``main``, else
    of elements named like one, else the whole body.
    """
    paths, open_elements = [], []
    for token in stream:
        if token == "#":
            paths.append([e.split() for e in open_elements])
        elif token == "</>":
            open_elements.pop()
        else:
            open_elements.append(token[1:-1])

    def inside(path: list[list[str]], kind) -> int | None:
        return next((i for i, element in enumerate(path) if kind(element)), None)

    def apart(element: list[str], in_article: bool) -> bool:
        words = set(element[1:])
        return element[0] in APART or bool(words & APART_WORDS) or "hidden" in words or (element[0] == "header" and not in_article)

    kinds = (lambda e: e[0] == "article", lambda e: e[0] == "main", lambda e: bool(set(e[1:]) & MAIN_WORDS))
    for kind in kinds:
        starts = [inside(path, kind) for path in paths]
        kept = [s is not None and not any(apart(e, i > s) for i, e in enumerate(path) if e[0] != "body") for path, s in zip(paths, starts)]
        if any(kept):
            return kept
    return [not any(apart(e, False) for e in path) and not (path and path[0][0] == "head") for path in paths]


class Wrapper:
    """Tokens of aligned streams, which of them are optional, and the pages
    that count for and against each text slot."""

    def __init__(self, tokens: list[str], optional: list[bool], votes: list[int]):
        self.tokens, self.optional, self.votes = tokens, optional, votes

    @classmethod
    def of_stream(cls, stream: list[str], pages: int) -> Wrapper:
        roles = iter(slot_roles(stream))
        votes = [(pages if next(roles) else -pages) if token == "#" else 0 for token in stream]
        return cls(stream, [False] * len(stream), votes)

    def align(self, stream: list[str]) -> list[int | None]:
        """The wrapper's position of each token of the stream."""
        places: list[int | None] = [None] * len(stream)
        for a, b, size in SequenceMatcher(None, self.tokens, stream, autojunk=False).get_matching_blocks():
            places[b : b + size] = range(a, a + size)
        return places

    def merge(self, other: Wrapper) -> Wrapper:
        """A wrapper of both sides' pages: what only one side has is optional."""
        merged, at = [], 0
        own = list(zip(self.tokens, self.optional, self.votes))
        for place, token, optional, votes in zip(self.align(other.tokens), other.tokens, other.optional, other.votes):
            if place is None:
                merged.append((token, True, votes))
                continue
            merged += [(t, True, v) for t, _, v in own[at:place]]
            merged.append((token, optional or self.optional[place], votes + self.votes[place]))
            at = place + 1
        merged += [(t, True, v) for t, _, v in own[at:]]
        return Wrapper(*map(list, zip(*merged))) if merged else self

    def verdicts(self, stream: list[str]) -> list[bool]:
        """Whether each text slot of a stream is article text.  A slot on which
        the host's pages are divided goes by the stream itself."""
        own = iter(slot_roles(stream))
        votes = [(self.votes[place] if place is not None else 0, next(own)) for token, place in zip(stream, self.align(stream)) if token == "#"]
        return [vote > 0 or (vote == 0 and alone) for vote, alone in votes]


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        found = [page_stream(html or "") for html in batch.column("html").to_pylist()]
        keys = [hashlib.blake2b(stream.encode(), digest_size=16).digest() for stream, _, _ in found]
        kept = [i for i, name in enumerate(batch.schema.names) if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(i) for i in kept),
                pa.array(keys, pa.binary()),
                pa.array([stream for stream, _, _ in found], pa.string()),
                pa.array([texts for _, texts, _ in found], pa.list_(pa.string())),
                pa.array([slots for _, _, slots in found], pa.list_(pa.int32())),
            ],
            names=[*(batch.schema.names[i] for i in kept), "stream_key", "stream", "texts", "slots"],
        )


_WRAPPERS = "host string, part bigint, pages bigint, tokens string, optional array<boolean>, votes array<bigint>"
_WRAPPERS_ARROW = pa.schema(
    [("host", pa.string()), ("part", pa.int64()), ("pages", pa.int64()), ("tokens", pa.string()),
     ("optional", pa.list_(pa.bool_())), ("votes", pa.list_(pa.int64()))]
)
_VERDICTS = "host string, stream_key binary, article array<boolean>"
_VERDICTS_ARROW = pa.schema([("host", pa.string()), ("stream_key", pa.binary()), ("article", pa.list_(pa.bool_()))])


def _tokens(stream: str) -> list[str]:
    return stream.split("\n") if stream else []


def _single_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            wrapper = Wrapper.of_stream(_tokens(row["tokens"]), row["pages"])
            rows.append({**row, "optional": wrapper.optional, "votes": wrapper.votes})
        yield pa.RecordBatch.from_pylist(rows, schema=_WRAPPERS_ARROW)


def _merged(table: pa.Table) -> pa.Table:
    """One wrapper for all wrappers of a group, those of most pages first."""
    rows = sorted(table.to_pylist(), key=lambda row: (-row["pages"], row["tokens"]))
    wrapper = reduce(Wrapper.merge, (Wrapper(_tokens(row["tokens"]), row["optional"], row["votes"]) for row in rows))
    merged = {"tokens": "\n".join(wrapper.tokens), "optional": wrapper.optional, "votes": wrapper.votes}
    return pa.Table.from_pylist([{**rows[0], "pages": sum(row["pages"] for row in rows), **merged}], schema=_WRAPPERS_ARROW)


def _stream_verdicts(streams: pa.Table, wrappers: pa.Table) -> pa.Table:
    """Verdicts of a group of streams from their host's wrapper."""
    found = wrappers.to_pylist()[0]
    wrapper = Wrapper(_tokens(found["tokens"]), found["optional"], found["votes"])
    rows = [{**row, "article": wrapper.verdicts(_tokens(row["stream"]))} for row in streams.to_pylist()]
    return pa.Table.from_pylist(rows, schema=_VERDICTS_ARROW)


_STREAMS = "page_id bigint, url string, host string, stream_key binary, stream string, texts array<string>, slots array<int>"


def _parsed(pages: DataFrame) -> DataFrame:
    columns = [F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url")]
    host = F.coalesce(url_host(F.col("url").cast("string")), F.lit("")).alias("host")
    return pages.select(*columns, host, F.col("html").cast("string").alias("html")).mapInArrow(_streams, _STREAMS)


def _distinct_streams(parsed: DataFrame) -> DataFrame:
    """The streams of each host, dealt to parts of about ALIGNED_TOGETHER."""
    streams = parsed.groupBy("host", "stream_key").agg(F.any_value("stream").alias("stream"), F.count("*").alias("pages"))
    streams = staged(streams, "html-extraction")
    parts = streams.groupBy("host").agg(F.ceil(F.count("*") / ALIGNED_TOGETHER).alias("parts"))
    return streams.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("stream_key"), "parts")).drop("parts")


def _merged_wrappers(streams: DataFrame) -> DataFrame:
    """One wrapper for each host, merged in rounds."""
    wrappers = streams.select("host", "part", "pages", F.col("stream").alias("tokens")).mapInArrow(_single_wrappers, _WRAPPERS)
    while True:
        wrappers = staged(wrappers.groupBy("host", "part").applyInArrow(_merged, _WRAPPERS), "html-extraction")
        if not wrappers.agg(F.max("part")).first()[0]:
            return wrappers
        wrappers = wrappers.withColumn("part", F.floor(F.col("part") / ALIGNED_TOGETHER))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host's pages as an expression: host, wrapper."""
    wrappers = _merged_wrappers(_distinct_streams(_parsed(pages)))
    written = F.zip_with(F.split("tokens", "\n"), "optional", lambda token, optional: F.when(optional, F.concat(F.lit("("), token, F.lit(")?"))).otherwise(token))
    return wrappers.select("host", F.array_join(written, " ").alias("wrapper"))


def _template_texts(articles: DataFrame) -> DataFrame:
    """Texts (as hashes) that most pages of a host have: host, constants.

    Pages with the same article count once.
    """
    pages = articles.select("host", F.xxhash64("texts").alias("page"), F.transform("texts", lambda text: F.xxhash64(text)).alias("texts")).distinct()
    totals = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= MIN_TEMPLATE_PAGES)
    found = pages.select("host", F.explode(F.array_distinct("texts")).alias("text")).groupBy("host", "text").agg(F.count("*").alias("found"))
    common = found.where(F.col("found") >= MIN_TEMPLATE_PAGES).join(totals, "host").where(2 * F.col("found") > F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("text").alias("constants"))


def main_texts(pages: DataFrame) -> DataFrame:
    """The article text of every page: page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    html, and a page without article text, gives an empty text.  Pages without
    a host in their URL are taken as one host.  Other columns of ``pages`` may
    have any name and are not returned.

    A block that more than half of a host's different articles hold, five at
    least, is template text and left out.  Where such blocks are more than half
    of an article, it is a variant of other articles and keeps them.
    """
    parsed = _parsed(pages)
    streams = _distinct_streams(parsed)
    groups = streams.select("host", F.col("part").alias("group")).distinct()
    wrappers = _merged_wrappers(streams).join(groups, "host")
    own = streams.select("host", "part", "stream_key", "stream").groupBy("host", "part")
    verdicts = staged(own.cogroup(wrappers.groupBy("host", "group")).applyInArrow(_stream_verdicts, _VERDICTS), "html-extraction")
    kept = F.filter("texts", lambda text, i: F.get("article", F.get("slots", i)))
    articles = parsed.drop("stream").join(verdicts, ["host", "stream_key"], "left")
    articles = staged(articles.select("page_id", "url", "host", F.coalesce(kept, F.array()).alias("texts")), "html-extraction")
    templates = staged(_template_texts(articles), "html-extraction")
    varying = F.filter("texts", lambda text: ~F.array_contains("constants", F.xxhash64(text)))
    texts = articles.join(templates, "host", "left").select(
        "page_id", "url", F.array_join("texts", " ").alias("whole"), F.when(F.col("constants").isNotNull(), F.array_join(varying, " ")).alias("varying")
    )
    text = F.when(2 * F.length("varying") >= F.length("whole"), F.col("varying")).otherwise(F.col("whole"))
    return texts.select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
