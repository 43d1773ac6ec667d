"""Allow or block pages by a list of hosts and paths, however long the list.

An entry ``example.com/en/`` covers the host, all its subdomains, and every
path that starts with ``/en/``. So a URL is looked up under each parent domain
and each path length that entries have. Nearly all of these look-ups find
nothing. A blocked Bloom filter, in which all bits of a key lie in one 64-bit
block, drops them without a shuffle, and an exact join on the rest removes its
false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

#: Blocks of the filter at most; they are sent to every executor (16 bytes each). A fuller filter only passes more keys to the join.
MOST_BLOCKS = 1 << 20
ENTRIES_PER_BLOCK = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, taken from the key's hash."""
    hashed = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    bits = None
    for k in range(4):
        bit = F.call_function("shiftleft", one, F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(63).cast("int"))
        bits = bit if bits is None else bits.bitwiseOR(bit)
    return bits


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each page's ``url``, one row for each row of ``pages``.

    ``rules`` has ``rule`` (host, slash and the start of a path, such as
    ``example.com/en/``) and ``verdict``. The longest rule that fits wins; of
    rules as long, the one with the longer host, then ``block``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``default`` if none fits). A URL without a path fits no rule,
    as every rule's path starts with a slash.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = rules.where("instr(rule, '/') > 0").select(
        F.concat(F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER), F.expr("substr(rule, instr(rule, '/'))")).alias("key"), "rule", "verdict"
    )
    listed = stored(listed.groupBy("key").agg(F.max(F.struct(F.col("verdict") == "block", "verdict", "rule")).alias("r")).select("key", "r.rule", "r.verdict"), "url-filter")
    blocks = min(MOST_BLOCKS, max(64, listed.count() // ENTRIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    bloom = listed.select(block, _bits(F.col("key")).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filled"))
    lengths = listed.select(F.expr("length(key) - instr(key, '/') + 1").alias("n")).distinct()

    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))
    looked_up = urls.where("host != '' and path != ''").select("host", "path", F.explode(parents).alias("parent"))
    looked_up = looked_up.join(F.broadcast(lengths), F.length("path") >= F.col("n"))
    looked_up = looked_up.select("host", "path", F.concat("parent", F.expr("left(path, n)")).alias("key"), F.length("parent").alias("host_length"))
    looked_up = looked_up.select("*", block, _bits(F.col("key")).alias("bits"))
    possible = looked_up.join(F.broadcast(bloom), "block").where(F.col("filled").bitwiseAND(F.col("bits")) == F.col("bits"))
    found = possible.join(listed, "key").groupBy("host", "path").agg(
        F.max(F.struct(F.length("key"), "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("best")
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
