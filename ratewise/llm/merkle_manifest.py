"""A manifest of digests that proves what a data set held.

Every row is a leaf. The leaves of each group make up a tree in which a node is
the digest of up to 16 children, and the roots of the groups make up another. The
siblings along the way to the top prove a single row without the others.

Nodes are handled by time-forward processing. In order of their labels (level and
place), a priority queue delivers each node's digest to its parent, and then, in
reverse, each node's siblings and what lies above it to its children. A task's
queue holds one stretch of a tree, three levels high. The digests of whole
stretches travel on to the next storey, and proofs back, by label through Spark's
sorted shuffle, so that a tree of any size is spread out.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

CHILDREN = 16
_LEVELS = 3
STRETCH = CHILDREN**_LEVELS
_PATH = "array<struct<before: string, after: string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: Column) -> Column:
    """A row's SHA-256 in hex: of each value its length in bytes, a colon and the value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests on a ``path`` as one text, level by level."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _height(n: int) -> int:
    """Levels above ``n`` nodes of a tree, as far as they lie in one stretch."""
    height, size = 0, 1
    while size < n and height < _LEVELS:
        height, size = height + 1, size * CHILDREN
    return height


def _nodes(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of a stretch, level by level."""
    levels = [leaves, *([] for _ in range(height))]
    queue = [(1, i // CHILDREN, i, digest) for i, digest in enumerate(leaves)] if height else []
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        levels[level].append(digest)
        if level < height:
            heapq.heappush(queue, (level + 1, place // CHILDREN, place, digest))
    return levels


def _paths(levels: list[list[str]], above: tuple) -> list[tuple]:
    """For each leaf of a stretch the digests before and after it among its siblings, those of its parent, and so on, then ``above``."""
    paths: list[tuple] = []
    queue = [(1 - len(levels), 0, above)]
    while queue:
        level, place, path = heapq.heappop(queue)
        if not level:
            paths.append(path)
            continue
        first = place * CHILDREN
        family = levels[-level - 1][first : first + CHILDREN]
        for i in range(len(family)):
            heapq.heappush(queue, (level + 1, first + i, (("".join(family[:i]), "".join(family[i + 1 :])), *path)))
    return paths


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with their ``place`` in their tree and its size ``n``; and the size of the largest tree.

    They are sorted over all partitions, so that a large tree is spread out,
    and each partition counts on from where the one before it ended.
    """
    order = ["tree", F.asc_nulls_first("key"), "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    ordered = stored(ordered.drop("key"), "merkle-manifest")
    part = F.shiftright("number", 33)
    tree = Window.partitionBy("tree")
    pieces = ordered.groupBy("tree", part.alias("part")).agg(F.count("*").alias("size"), F.min("number").alias("first"))
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = stored(pieces.select(F.col("tree").alias("_tree"), "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")), "merkle-manifest")
    placed = ordered.join(pieces, (part == F.col("part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    largest = pieces.agg(F.max("n")).first()[0] or 1
    return placed.select("tree", (F.col("number") + F.col("shift")).alias("place"), "n", "digest", "kept"), largest


def _storeys(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The leaves and, storey by storey, the nodes on top of all stretches; the last has each tree's root."""

    def rise(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n = table["n"][0].as_py()
        root = _nodes(table["digest"].to_pylist(), _height(n))[-1][0]
        top = [table["tree"][0].as_py()], [table["place"][0].as_py() // STRETCH], [-(-n // STRETCH)], [root]
        return pa.table([pa.array(v, f.type) for v, f in zip(top, kind)], kind)

    kind = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())])
    storeys = [leaves]
    while len(storeys) == 1 or largest > 1:
        nodes = storeys[-1].select("tree", "place", "n", "digest", F.floor(F.col("place") / STRETCH).alias("stretch"))
        tops = nodes.groupBy("tree", "stretch").applyInArrow(lambda t: rise(t), "tree string, place bigint, n bigint, digest string")
        storeys.append(stored(tops, "merkle-manifest"))
        largest = -(-largest // STRETCH)
    return storeys


def _descend(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the ``roots`` and ``path`` that ``tops`` has for their tree, the path extended by their own siblings."""

    def sink(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        rest = tuple((s["before"], s["after"]) for s in above["path"][0].as_py())
        paths = _paths(_nodes(nodes["digest"].to_pylist(), _height(nodes["n"][0].as_py())), rest)
        before, after = ([step[k] for step in chain.from_iterable(paths)] for k in (0, 1))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP))
        offsets = pa.array(range(0, len(steps) + 1, len(paths[0])) if paths[0] else [0] * (len(paths) + 1), pa.int32())
        roots = pa.array([above["roots"][0].as_py()] * len(paths), pa.list_(pa.string()))
        nodes = nodes.drop_columns(["n", "stretch"])
        return nodes.append_column("roots", roots).append_column("path", pa.ListArray.from_arrays(offsets, steps))

    for storey in reversed(storeys[:-1]):
        own = storey.withColumn("stretch", F.floor(F.col("place") / STRETCH))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in storey.drop("n").schema) + f", roots array<string>, path {_PATH}"
        above = tops.select("tree", F.col("place").alias("stretch"), "roots", "path")
        tops = own.groupBy("tree", "stretch").cogroup(above.groupBy("tree", "stretch")).applyInArrow(lambda a, b: sink(a, b), schema)
    return tops


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's ``leaf`` with the root of its group, ``subroot``, the ``root`` of all groups, and the ``path`` between.

    ``leaf`` is a digest in hex, as :func:`row_digest` gives. A group's leaves
    are in order of ``key`` (nulls first; equal keys by digest), and the groups, by
    name, nulls first, in bytewise order. Returns ``group``, ``key`` and the columns in
    ``keep`` as well. A repeated row is a leaf of its own; no rows give no rows.
    """
    kept = F.struct(key, *keep).alias("kept")
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), kept)
    storeys = _storeys(*_numbered(leaves))
    groups = storeys[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("kept"))
    above = _storeys(*_numbered(groups))
    top = above[-1].select("tree", "place", F.array("digest").alias("roots"), F.expr(f"cast(array() as {_PATH})").alias("path"))
    tops = _descend(above, top).select("kept.tree", F.lit(0).cast("bigint").alias("place"), F.array("digest", F.col("roots")[0]).alias("roots"), "path")
    proven = _descend(storeys, stored(tops, "merkle-manifest"))
    return proven.select(
        F.col("tree").alias(group), *[F.col(f"kept.{c}").alias(c) for c in (key, *keep)], F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path",
    )
