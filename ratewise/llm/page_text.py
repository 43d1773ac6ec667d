"""Extract the main text of web pages, with the help of each page's neighbour on its site.

A site's pages carry the same menus and notices around different articles. The
pages of a host are ordered by path, each is laid beside the next, their text
lines are aligned by longest common subsequence, and what both have is the
site's and not the page's, if at least three pages with different main text share
it so. Versions of one page, which share most of their text, and copies say nothing
about each other. Copies also share what their other neighbours tell.
Markup says the rest: elements that never hold prose are left out, with all
headers, and where a page marks its article, all of that is taken and nothing else.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored
from ratewise.llm.url_filter import host_and_path

#: Comments, elements whose content is no text, and tags with quoted attributes, in page order.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.I | re.S,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_APART = frozenset("nav header footer aside form button select dialog menu".split())
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in the class, id or role of elements around the main text. In a class or id they may also tell of the
#: layout ("has-sidebar"), so there they say nothing about an article or an element that holds one.
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navbar navigation"
    " newsletter notice notices pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_SPACE = re.compile(r"\s+")
#: Pages with different main text that have to share a line for it to be the site's.
SITE_PAGES = 3


def page_lines(page: str | None) -> list[tuple[str, bool, bool, bool]]:
    """A page's lines of text in order: text, whether it stands apart from the main text, and is in a marked article."""
    lines: list[tuple[str, bool, bool, bool]] = []
    text: list[str] = []
    linked = plain = 0
    apart, article = 0, 0
    #: Open elements: name, whether it stands apart by name or role, whether it does by class or id, whether it is an article.
    opened: list[tuple[str, bool, bool, bool]] = []
    #: Open elements apart by class or id, as numbers; those of each line; and those that turn out to hold an article.
    named: list[int] = []
    around: list[tuple[int, ...]] = []
    holders: set[int] = set()
    count = 0

    def close_line() -> None:
        nonlocal linked, plain
        line = _SPACE.sub(" ", "".join(text)).strip()
        if line:
            lines.append((line, apart > 0, article > 0, linked > plain))
            around.append(tuple(named))
        text.clear()
        linked = plain = 0

    def add(raw: str) -> None:
        nonlocal linked, plain
        if raw:
            text.append(html.unescape(raw))
            size = len(raw.strip())
            if any(e[0] == "a" for e in opened[-4:]):
                linked += size
            else:
                plain += size

    page, at = page or "", 0
    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_line()
        if name in _VOID:
            continue
        if not m[2]:
            marks = {n[0].lower() == "role" for n in _NAMES.findall(m[4]) if not _APART_NAMES.isdisjoint(re.split(r"[^a-z]+", "".join(n[1:]).lower()))} if m[4] else ()
            aside = name in _APART or (name not in ("html", "body") and True in marks)
            main = name in ("article", "main") and not aside
            by_class = name not in ("html", "body", "article", "main") and False in marks
            if not m[4].endswith("/"):
                opened.append((name, aside, by_class, main))
                apart, article = apart + aside, article + main
                if by_class:
                    count += 1
                    named.append(count)
                if main and not apart:
                    holders.update(named)
        elif any(e[0] == name for e in opened):
            while True:
                last, aside, by_class, main = opened.pop()
                apart, article = apart - aside, article - main
                if by_class:
                    named.pop()
                if last == name:
                    break
    add(page[at:])
    close_line()
    return [(line, aside or not holders.issuperset(names), main, links) for (line, aside, main, links), names in zip(lines, around)]


def _main(lines: list[tuple[str, bool, bool, bool]]) -> list[int]:
    """Places of the lines that may be main text."""
    inside = [i for i, (_, apart, article, _) in enumerate(lines) if article and not apart]
    return inside or [i for i, (_, apart, _, _) in enumerate(lines) if not apart]


def _common_lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The length of a longest common subsequence of ``x`` and each start of ``y``."""
    row = np.zeros(len(y) + 1, np.int32)
    for value in x:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (y == value)))
    return row


def shared_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of a longest common subsequence.

    ``a`` is halved, and ``b`` cut where the lengths of both halves add up to the
    most, until single lines are left, so that memory grows only with the lines.
    """
    x, y = np.flatnonzero(np.isin(a, b)), np.flatnonzero(np.isin(b, a))
    pairs, todo = [], [(0, len(x), 0, len(y))]
    while todo:
        i, j, k, m = todo.pop()
        own, other = a[x[i:j]], b[y[k:m]]
        # What both begin with needs no search.
        same = own[: m - k] == other[: j - i]
        ahead = int(same.argmin()) if not same.all() else len(same)
        pairs += zip(x[i : i + ahead].tolist(), y[k : k + ahead].tolist())
        i, k = i + ahead, k + ahead
        own, other = own[ahead:], other[ahead:]
        if len(own) == 1:
            pairs += [(x[i], y[k + at]) for at in np.flatnonzero(other == own[0])[:1]]
        elif len(own) and len(other):
            half = len(own) // 2
            cut = int((_common_lengths(own[:half], other) + _common_lengths(own[half:][::-1], other[::-1])[::-1]).argmax())
            todo += [(i, i + half, k, k + cut), (i + half, j, k + cut, m)]
    found = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _outlines(pages: DataFrame) -> DataFrame:
    """Per page its line hashes, the places of main lines that would go if the site shared them, and a hash of host and main lines, ``main``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hashes, sizes, unsure, mains = [], [], [], []
            for host, page in zip(part.column(1), part.column(3)):
                lines = page_lines(page.as_py())
                main = _main(lines)
                hashes.append([xxhash.xxh64_intdigest(t[0].encode("utf-8", "surrogatepass")) - (1 << 63) for t in lines])
                sizes.append([len(t[0]) for t in lines])
                unsure.append([i for i in main if not lines[i][2]])
                mains.append(xxhash.xxh64_intdigest("\n".join([host.as_py() or "", *(lines[i][0] for i in main)]).encode("utf-8", "surrogatepass")) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(hashes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())), pa.array(unsure, pa.list_(pa.int32())), pa.array(mains, pa.int64())],
                ["page_id", "host", "path", "lines", "sizes", "unsure", "main"],
            )

    host, path = host_and_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    columns = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    return columns.mapInArrow(batches, f"page_id {kind}, host string, path string, lines array<bigint>, sizes array<int>, unsure array<int>, main bigint")


def _site_lines(pages: DataFrame) -> DataFrame:
    """``page_id`` and the hashes of its unsure lines that the nearest other page before or after it, or a copy of it, on the host has too.

    Pages are ordered over all partitions and numbered, and each is joined to
    the number after its own, so that a host with very many pages is spread out.
    """
    # Ordering reads its input twice, so the pages are parsed before it.
    ordered = stored(_outlines(pages), "page-text").repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    ordered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "page-text")
    # Numbers run on within a partition; the last of each is followed by the first of the next, one row for each partition.
    ends = ordered.groupBy(F.shiftright("number", 33).alias("p")).agg(F.min("number").alias("a"), F.max("number").alias("b")).orderBy("p").collect()
    jumps = pages.sparkSession.createDataFrame([(one["b"], two["a"]) for one, two in zip(ends, ends[1:])], "number bigint, jump bigint")
    follows = F.coalesce("jump", F.col("number") + 1)
    after = ordered.select(F.col("number").alias("next"), F.col("host").alias("next_host"), F.struct("main", "lines", "sizes", "unsure").alias("second"))
    pairs = ordered.join(F.broadcast(jumps), "number", "left").select("host", follows.alias("next"), F.struct("main", "lines", "sizes", "unsure").alias("first")).join(after, "next")
    pairs = pairs.where("host = next_host and first.main != second.main and (size(first.unsure) > 0 or size(second.unsure) > 0)").select("first", "second", "host")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hosts, mains, lines = [], [], []
            for one, two, host in zip(*(c.to_pylist() for c in part.columns)):
                places = shared_places(np.array(one["lines"], np.int64), np.array(two["lines"], np.int64))
                shared = [(page, sorted(set(own.tolist()).intersection(page["unsure"]))) for page, own in zip((one, two), places)]
                if all(2 * sum(page["sizes"][i] for i in gone) > sum(page["sizes"][i] for i in page["unsure"]) for page, gone in shared):
                    continue
                for page, gone in shared:
                    if gone:
                        hosts.append(host)
                        mains.append(page["main"])
                        lines.append([page["lines"][i] for i in gone])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(mains, pa.int64()), pa.array(lines, pa.list_(pa.int64()))], ["host", "main", "site_lines"])

    found = pairs.mapInArrow(batches, "host string, main bigint, site_lines array<bigint>")
    found = stored(found.select("host", "main", F.explode("site_lines").alias("line")).distinct(), "page-text")
    common = found.groupBy("host", "line").count().where(F.col("count") >= SITE_PAGES).select("host", "line")
    found = found.join(common, ["host", "line"]).groupBy("main").agg(F.collect_set("line").alias("site_lines"))
    return ordered.select("page_id", "main").join(found, "main").groupBy("page_id").agg(F.array_distinct(F.flatten(F.collect_list("site_lines"))).alias("site_lines"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars``, one row for each row of ``pages``.

    A line is the text of one block, with character references decoded, white
    space turned into single spaces and trimmed; lines are joined by line
    breaks. A null or empty page, or one without main text, gives an empty text.
    An article's own ``header`` counts as a header. Rows that share a ``page_id``
    also share the lines that go as the site's.
    """
    site = stored(_site_lines(pages.where("html is not null")), "page-text").withColumnRenamed("page_id", "_id")
    marked = pages.select("page_id", "url", "html").join(site, F.col("page_id").eqNullSafe(F.col("_id")), "left").select("page_id", "url", "html", "site_lines")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = []
            for page, shared in zip(part.column(2), part.column(3).to_pylist()):
                lines, gone = page_lines(page.as_py()), set(shared or ())
                kept = [
                    lines[i][0] for i in _main(lines)
                    if not gone or lines[i][2] or xxhash.xxh64_intdigest(lines[i][0].encode("utf-8", "surrogatepass")) - (1 << 63) not in gone
                ]
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return marked.mapInArrow(batches, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
