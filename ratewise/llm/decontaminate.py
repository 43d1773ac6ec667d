"""Find documents that contain passages of benchmark items.

An item is looked up by its windows of consecutive words. A window is a set of
word shingles, and a document that contains the window has all of them, so one
shingle is a sufficient prefix for the search: the rarest one.

1. One pass over the texts keeps the stretches of words whose shingles all
   occur in some item and that are long enough for the shortest window. The
   shingles are tested against a bit table of bounded size; whatever passes it
   by chance is removed below.
2. Each window is joined to the stretches on its rarest shingle only, its place
   there fixes where the window would have to start, and the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored
from ratewise.llm.text_arrays import mixed, span_hashes, text_blocks, word_spans

#: Words that a shingle has, unless its window has fewer.
SHINGLE_WORDS = 4
#: Bits of the table of item shingles at most: 16 MB to send. A fuller table lets more stretches pass to the join.
TABLE_BITS = 27

_LETTERS = np.full(256, 32, np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_c] = _c
_LETTERS[65:91] = _LETTERS[97:123]

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _shingles(data, starts, ends, firsts, size):
    """Hashes of all runs of ``size`` words within a text, and the place of each one's first word."""
    words = span_hashes(data, starts, ends)
    last = np.repeat(firsts[1:], np.diff(firsts))
    at = np.flatnonzero(np.arange(len(words)) + size <= last)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mixed(out + words[at + k])
    return out, at


def _item_words(items: DataFrame) -> DataFrame:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return items.select("item_id", F.regexp_extract_all(F.translate("text", upper, lower), F.lit(WORD_PATTERN), F.lit(0)).alias("words"))


def item_windows(items: DataFrame, window_words: int = 13) -> DataFrame:
    """``item_id`` and each window of the item: its words joined by spaces, ``window``, and their number, ``size``."""
    words = _item_words(items).where("item_id is not null and size(words) > 0")
    words = words.withColumn("size", F.least(F.size("words"), F.lit(window_words)))
    at = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return at.select("item_id", "size", F.concat_ws(" ", F.slice("words", F.col("at"), F.col("size"))).alias("window")).distinct()


def _shingle_table(windows: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """The item shingles as a table of bits, and for each shingle length the shortest window that uses it."""

    def places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = part.column(1).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = part.column(0).filter(pa.array(sizes == size))
                for block in text_blocks(some):
                    data = _LETTERS[block.data]
                    found, _ = _shingles(data, *word_spans(data != 32, block.starts), min(int(size), SHINGLE_WORDS))
                    yield pa.RecordBatch.from_arrays([pa.array((np.unique(found) >> np.uint64(64 - TABLE_BITS)).view(np.int64))], ["place"])

    shortest = {min(r["size"], SHINGLE_WORDS): 0 for r in windows.select("size").distinct().collect()}
    for r in windows.groupBy("size").count().collect():
        length = min(r["size"], SHINGLE_WORDS)
        shortest[length] = min(shortest[length] or r["size"], r["size"])
    bits = windows.select("window", "size").mapInArrow(places, "place bigint")
    eights = bits.groupBy(F.shiftright("place", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("bits"))
    table, rows = np.zeros(1 << (TABLE_BITS - 3), np.uint8), eights.toArrow()
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table, shortest


def _stretches(docs: DataFrame, table: np.ndarray, shortest: dict[int, int]) -> DataFrame:
    """Each document's ``n_words`` and its stretches of words that may hold a window."""
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def covered(data, starts, ends, firsts) -> np.ndarray:
        marks = np.zeros(len(starts) + 1, np.int32)
        for length, window in shortest.items():
            hashes, at = _shingles(data, starts, ends, firsts, length)
            place = hashes >> np.uint64(64 - TABLE_BITS)
            hit = at[(sent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(hit):
                continue
            text = np.searchsorted(firsts, hit, side="right")
            cut = np.flatnonzero((np.diff(hit) > 1) | (np.diff(text) > 0))
            a, b = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
            enough = b - a + length >= window
            np.add.at(marks, a[enough], 1)
            np.add.at(marks, b[enough] + length, -1)
        return np.cumsum(marks[:-1]) > 0

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts, found = [], []
            for block in text_blocks(part.column(1)):
                data = _LETTERS[block.data]
                starts, ends, firsts = word_spans(data != 32, block.starts)
                counts.append(np.diff(firsts))
                own: list[list[str]] = [[] for _ in block.starts]
                a, b, _ = word_spans(covered(data, starts, ends, firsts), firsts[:-1])
                for x, y, row in zip(a, b, np.searchsorted(firsts, a, side="right") - 1):
                    own[row].append(b" ".join(data[starts[x] : ends[y - 1]].tobytes().split()).decode("utf-8", "replace"))
                found += own
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "n_words", "stretches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_words bigint, stretches array<string>")


def _window_hits(stretches: DataFrame, windows: DataFrame) -> DataFrame:
    """For each distinct ``stretch`` with a window: how many of its words are in one, ``n_hit``, and the items, ``items``."""
    length = F.least(F.col("size"), F.lit(SHINGLE_WORDS))
    texts = stretches.select("stretch").distinct().withColumn("words", F.split("stretch", " "))
    lengths = windows.select(length.alias("length")).distinct()
    placed = texts.join(F.broadcast(lengths), F.size("words") >= F.col("length"))
    placed = placed.select(
        "stretch", "length", F.posexplode(F.expr("transform(sequence(1, size(words) - length + 1), i -> concat_ws(' ', slice(words, i, length)))")).alias("at", "shingle")
    )
    often = placed.groupBy("shingle").count()
    parts = windows.select("window", "size").distinct().withColumn("words", F.split("window", " ")).withColumn("length", length)
    parts = parts.select(
        "window", "size", F.posexplode(F.expr("transform(sequence(1, size(words) - length + 1), i -> concat_ws(' ', slice(words, i, length)))")).alias("offset", "shingle")
    )
    rarest = parts.join(often, "shingle").groupBy("window", "size").agg(F.min(F.struct("count", "shingle", "offset")).alias("rarest"))
    prefix = rarest.select("window", "size", "rarest.shingle", "rarest.offset")
    start = F.col("at") - F.col("offset")
    found = placed.join(prefix, "shingle").where(start >= 0).select("stretch", "window", "size", start.alias("start"))
    words = F.split("stretch", " ")
    found = found.where(F.col("start") + F.col("size") <= F.size(words))
    found = found.where(F.concat_ws(" ", F.slice(words, F.greatest("start", F.lit(0)) + 1, F.col("size"))) == F.col("window")).distinct()
    owners = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    return found.join(owners, "window").groupBy("stretch").agg(
        F.expr("size(array_distinct(flatten(collect_list(sequence(start, start + size - 1)))))").cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = 13, least_percent: int = 5) -> DataFrame:
    """How much of each document consists of benchmark windows, one row for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``item_ids`` (of the items with such windows, sorted as strings)
    and ``contaminated``: some word is hit, and at least ``least_percent`` of
    all are.

    Words are letters, digits and all non-ASCII characters, with A-Z
    lower-cased. An item of fewer than ``window_words`` words is one window; an
    item without words (or a null text or id) has none. A document without
    words is never contaminated.
    """
    windows = stored(item_windows(items, window_words), "decontaminate")
    table, shortest = _shingle_table(windows)
    passed = _stretches(docs, table, shortest).withColumn("row", F.monotonically_increasing_id())
    passed = stored(passed, "decontaminate")
    own = passed.where("size(stretches) > 0").select("row", F.explode("stretches").alias("stretch"))
    hits = own.join(_window_hits(own, windows), "stretch").groupBy("row").agg(
        F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("items").cast("array<string>"))))).alias("item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return passed.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"),
    )
