"""Near-duplicate documents by SimHash, found through shared points between fingerprints.

Two fingerprints within ``2 * r`` bits of each other have a point within ``r``
bits of both. So each fingerprint emits every value in the ball of radius ``r``
around it, equal values meet, and all fingerprints that meet at one value are
linked. Two that meet are never more than ``2 * r`` bits apart, so linking each
to the least one there loses no link and writes no pairs within a group.

A ball has 2,081 values at ``r = 2``. They are dealt out by some of their bits,
and a task that holds those bits writes out the rest of the ball itself, so a
fingerprint travels some dozens of times instead of thousands.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.storage import stored

#: Fingerprints that one group of values should come from, and the most values in a group before it is split.
GROUP_TARGET, GROUP_MOST = 1000, 5_000_000
_SLICE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and a text of
    fewer words is one shingle. No words (or null) give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = ends - lengths, ends[min(shingle_words, len(words)) - 1 :]
    ones, n, digest = np.zeros(64, np.int64), len(ends), xxhash.xxh64_digest
    for at in range(0, n, _SLICE):
        spans = zip(starts[at : min(at + _SLICE, n)].tolist(), ends[at : at + _SLICE].tolist())
        hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and its fingerprint ``fp``, a signed 64-bit number, one row for each row of ``docs``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, fp bigint")


def _flips(bits: range, most: int) -> np.ndarray:
    """All masks that set up to ``most`` of the given bits."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in itertools.combinations(bits, k)], np.uint64)


def _meetings(key_bits: int, radius: int):
    """Links between the fingerprints whose balls share a value with the group's key bits."""
    rest = [_flips(range(key_bits, 64), k) for k in range(radius + 1)]

    def links(group: pa.Table) -> pa.Table:
        fps = np.unique(group["fp"].to_numpy().view(np.uint64))
        key, parts, part = (group[c][0].as_py() for c in ("key", "parts", "part"))
        low = np.uint64((1 << key_bits) - 1)
        used = np.bitwise_count((fps & low) ^ np.uint64(key))
        values, owners = [], []
        for flipped in range(radius + 1):
            own = np.flatnonzero(used == flipped)
            for some in np.array_split(own, max(1, len(own) // 512)):
                ball = ((fps[some] & ~low)[:, None] ^ rest[radius - flipped][None, :]).ravel()
                who = np.repeat(some.astype(np.int32), len(rest[radius - flipped]))
                if parts > 1:
                    mine = (ball * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part
                    ball, who = ball[mine], who[mine]
                values.append(ball)
                owners.append(who)
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        fresh = np.ones(len(value), bool)
        fresh[1:] = value[1:] != value[:-1]
        least = np.minimum.reduceat(owner, np.flatnonzero(fresh)) if len(value) else owner
        first = least[np.cumsum(fresh) - 1] if len(value) else owner
        met = np.unique((first.astype(np.int64) << 32 | owner)[first != owner])
        a, b = fps[met >> 32], fps[met & 0xFFFFFFFF]
        near = np.bitwise_count(a ^ b) <= 2 * radius
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return links


def fingerprint_links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct values of ``fp`` up to ``max_bits`` apart.

    Fingerprints in one component of these pairs are exactly those that
    steps of at most ``max_bits`` (an even number) join.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    distinct = fps.select("fp").where("fp is not null").distinct()
    key_bits = min(30, max(4, int(np.ceil(np.log2(max(1, distinct.count()) / GROUP_TARGET + 1)))))
    masks = F.array(*[F.lit(int(m)) for m in _flips(range(key_bits), radius)])
    dealt = distinct.select("fp", F.explode(masks).alias("mask"))
    dealt = dealt.select("fp", F.col("fp").bitwiseAND((1 << key_bits) - 1).bitwiseXOR(F.col("mask")).alias("key"))
    # A group that many similar fingerprints fill is split by a hash of the values in it.
    sizes = F.array(*[F.lit(len(_flips(range(64 - key_bits), radius - k))) for k in range(radius + 1)])
    values = F.sum(sizes[F.bit_count(F.col("fp").bitwiseAND((1 << key_bits) - 1).bitwiseXOR(F.col("key")))])
    large = dealt.groupBy("key").agg(values.alias("values")).where(F.col("values") > GROUP_MOST)
    large = large.select("key", F.ceil(F.col("values") / GROUP_MOST).cast("int").alias("parts"))
    split = dealt.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    split = split.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return split.groupBy("key", "parts", "part").applyInArrow(_meetings(key_bits, radius), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``, the least ``doc_id`` reachable over near fingerprints.

    One row for each row of ``docs``. Null and blank texts have the
    fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` take part, but never name a component unless none there has one.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = stored(
        least.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root")), "simhash"
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(component, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least ``doc_id``.

    Rows that share a ``doc_id`` count as one document, of which one row
    stays. Rows without a ``doc_id`` stay.
    """
    found = stored(near_duplicates(docs, shingle_words, max_bits), "simhash")
    gone = found.where("doc_id != component_id").select("doc_id").distinct()
    again = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )
