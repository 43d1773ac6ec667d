"""Remove long passages that occur more than once in a corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts
elsewhere, in the same text or another. The work is narrowed in steps:

1. Every string of that length has an anchor, the part of it with the least
   hash, so equal strings have equal anchors at the same place. Neighbouring
   strings mostly share theirs, which cuts each text into runs of strings.
2. Runs that occur twice as a whole are duplicates without further work, and
   runs whose anchor occurs once are not. These are nearly all.
3. What is left lies at the ends of repeated passages. There the suffixes that
   start in the runs are sorted, and equal neighbours are duplicates.

The sort is deep-shallow: a multikey sort orders suffixes by their first bytes,
eight at a time, and the few groups still equal after that are ordered by blind
tries, which look at branching bytes only and compare each suffix once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored
from ratewise.llm.text_arrays import span_hashes, text_blocks

#: Bytes that the multikey sort looks at before the tries take over.
SHALLOW = 64
#: Runs sorted together, and the runs of one anchor beyond which its strings are counted by hash instead.
GROUP_RUNS, MOST_RUNS = 2000, 4000


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first and last start (from the block's start), hashes of anchor and run."""
    part = length // 2
    window = length - part + 1
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    values = data.astype(np.uint16) + 1
    at = np.arange(len(data) - part + 1)
    parts = span_hashes(values, at, at + part)
    # The place in the low bits makes the first of equal parts the least, and tells where it is.
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    order = parts & ~low | at.astype(np.uint64)
    blocks = np.full(-(-len(order) // window) * window, np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, window)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(onward[:n], upto[window - 1 : window - 1 + n]) & low).astype(np.int64)
    text = np.repeat(np.arange(len(starts)), ends - starts)
    inside = np.flatnonzero(text[:n] == text[length - 1 :])
    if not len(inside):
        return _runs(data[:0], starts, ends, length)
    anchor = anchor[inside]
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(inside) != 1)) + 1
    first, last = inside[np.append(0, cut)], inside[np.append(cut - 1, len(inside) - 1)]
    anchors = anchor[np.append(0, cut)]
    # A run is told by its bytes and by where its anchor lies in it.
    whole = span_hashes(values, first, last + length) ^ (anchors - first).astype(np.uint64)
    return text[first], first, last, parts[anchors], whole


def _all_runs(texts: DataFrame, length: int) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = part.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(part.column(1)):
                text, first, last, anchor, whole = _runs(block.data, block.starts, block.ends, length)
                base = block.starts[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys[block.first + text], first - base, last - base, anchor.view(np.int64), whole.view(np.int64))],
                    ["key", "first", "last", "anchor", "whole"],
                )

    return texts.select("key", "text").mapInArrow(batches, "key bigint, first bigint, last bigint, anchor bigint, whole bigint")


def _common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix of two different strings of one length."""
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differ.bit_length() + 7) // 8


def _trie_groups(suffixes: list[bytes]) -> list[list[int]]:
    """Places of equal strings, in the order of a blind trie over distinct strings of one length."""
    leaves: list[list[int]] = [[0]]
    # An inner node is a depth and its branches by byte; a leaf is its number.
    root: int | tuple[int, dict] = 0
    for k in range(1, len(suffixes)):
        own = suffixes[k]
        node = root
        while not isinstance(node, int):
            node = node[1].get(own[node[0]]) if own[node[0]] in node[1] else next(iter(node[1].values()))
        other = suffixes[leaves[node][0]]
        if own == other:
            leaves[node].append(k)
            continue
        depth = _common_bytes(own, other)
        above, node = None, root
        while not isinstance(node, int) and node[0] < depth:
            above, node = node, node[1][own[node[0]]]
        leaves.append([k])
        if not isinstance(node, int) and node[0] == depth:
            node[1][own[depth]] = len(leaves) - 1
            continue
        branch = (depth, {other[depth]: node, own[depth]: len(leaves) - 1})
        if above is None:
            root = branch
        else:
            above[1][own[above[0]]] = branch
    return leaves


def repeated_suffixes(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its strings of ``length`` bytes that another start, in any of the texts, has too."""
    joined = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    count = np.maximum(0, sizes - length + 1)
    owner = np.repeat(np.arange(len(texts)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + base[owner]
    words = np.zeros(len(joined) - 7, np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | joined[k : len(joined) - 7 + k]
    group = np.zeros(len(start), np.int64)
    found = np.zeros(len(start), bool)
    rest = np.arange(len(start))
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        word = words[start[rest] + depth]
        order = np.lexsort((word, group[rest]))
        rest, word = rest[order], word[order]
        fresh = np.ones(len(rest) + 1, bool)
        fresh[1:-1] = (np.diff(group[rest]) != 0) | (word[1:] != word[:-1])
        group[rest] = np.cumsum(fresh[:-1])
        rest = rest[~(fresh[:-1] & fresh[1:])]
    raw = joined.tobytes()
    for some in np.split(rest, np.flatnonzero(np.diff(group[rest])) + 1) if len(rest) else []:
        places = start[some].tolist()
        for same in _trie_groups([raw[p : p + length] for p in places]):
            if len(same) > 1:
                found[some[same]] = True
    return np.split(np.flatnonzero(found) - np.repeat(np.cumsum(count) - count, count)[found], np.searchsorted(owner[found], np.arange(1, len(texts))))


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that strings of ``length`` bytes at sorted ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return list(zip(starts[np.append(0, cut)].tolist(), (starts[np.append(cut - 1, len(starts) - 1)] + length).tolist()))


def _sorted_spans(length: int):
    def sort(group: pa.Table) -> pa.Table:
        rows = {"key": [], "start": [], "end": []}
        found = repeated_suffixes(group["run"].to_pylist(), length)
        for key, first, starts in zip(group["key"].to_pylist(), group["first"].to_pylist(), found):
            for a, b in _spans(starts, length):
                for name, value in (("key", key), ("start", first + a), ("end", first + b)):
                    rows[name].append(value)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in rows.items()})

    return sort


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``key``, ``start`` and ``end`` of byte stretches in which every byte is in a repeated string; they may overlap.

    ``texts`` has ``key`` and ``text``; rows with the same key have the same text.
    """
    runs = stored(_all_runs(texts, length), "suffix-dedup")
    kinds = runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at"))
    kinds = stored(kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("in_all")), "anchor").where("in_all > 1"), "suffix-dedup")
    whole = runs.join(kinds.where("n > 1").select("whole", "anchor"), ["anchor", "whole"], "left_semi")
    whole = whole.select("key", "first", (F.col("last") + length).alias("end"))

    ends = kinds.where("kinds > 1").select("anchor", "kinds", "at.*")
    wanted = ends.groupBy("key").agg(F.collect_list(F.struct("anchor", "kinds", "first", "last")).alias("ends"))
    cut = texts.join(wanted, "key").select("key", F.encode("text", "UTF-8").alias("raw"), F.explode("ends").alias("e"))
    cut = cut.select("key", "e.*", F.expr(f"substring(raw, cast(e.first as int) + 1, cast(e.last - e.first as int) + {length})").alias("run"))
    cut = stored(cut.distinct(), "suffix-dedup")
    groups = max(1, cut.count() // GROUP_RUNS)
    usual = cut.where(F.col("kinds") <= MOST_RUNS).withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    some = usual.select("group", "key", "first", "run").groupBy("group").applyInArrow(_sorted_spans(length), "key bigint, start bigint, end bigint")
    # A passage in very many different surroundings would fill one task, so its strings are counted across all tasks.
    strings = cut.where(F.col("kinds") > MOST_RUNS).select("key", F.explode(F.sequence("first", "last")).alias("start"), "first", "run")
    strings = strings.select("key", "start", F.xxhash64(F.expr(f"substring(run, cast(start - first as int) + 1, {length})")).alias("string"))
    often = strings.groupBy("string").count().where("count > 1")
    many = strings.join(often, "string", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))
    return whole.toDF("key", "start", "end").union(some).union(many)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    One row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept`` (the other bytes, which need
    not be valid UTF-8). Strings are judged on the input, not on what is left,
    so every copy of a passage goes. A null text is empty. Equal rows count
    as separate documents.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.where(F.octet_length("text") >= length).select("key", "text"), length)
    spans = stored(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "suffix-dedup")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, found in zip(part.column(1), part.column(2)):
                raw = text.as_py().encode("utf-8", "surrogatepass")
                kept, at, removed, count = [], 0, 0, 0
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if span[0] > at or not count:
                        kept.append(raw[at : span[0]])
                        count += 1
                        at = span[0]
                    if span[1] > at:
                        removed += span[1] - at
                        at = span[1]
                rows.append((len(raw), removed, count, b"".join(kept) + raw[at:]))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.large_binary()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([part.column(0), *columns[:3], columns[3].cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = keyed.join(spans, "key", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(batches, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
