"""The manifest against a tree built by plain loops."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ratewise.llm.merkle_manifest import CHILDREN, _nodes, _paths, folded, manifest, row_digest, siblings


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """The root, and each leaf's siblings level by level."""
    proofs, own = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, owners = [], []
        for k in range(0, len(digests), CHILDREN):
            run = digests[k : k + CHILDREN]
            for j in range(len(run)):
                for i in own[k + j]:
                    proofs[i] += run[:j] + run[j + 1 :]
            above.append(digest(*run))
            owners.append(sum(own[k : k + CHILDREN], []))
        digests, own = above, owners
    return digests[0], proofs


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 256, 257, 300])
def test_stretches_equal_the_plain_tree(n):
    leaves = [digest(str(i)) for i in range(n)]
    height = next(h for h in range(4) if CHILDREN**h >= n)
    levels = _nodes(leaves, height)
    root, proofs = plain_tree(leaves)
    assert levels[-1] == [root]
    assert [[d for step in p for part in step for d in (part[i : i + 64] for i in range(0, len(part), 64))] for p in _paths(levels, ())] == proofs


def test_rows_are_proven_over_several_storeys(spark):
    """One group spans more than one stretch; others are null, alone, or hold repeated and nameless rows."""
    rows = [("a", i, "x") for i in range(4500)] + [(None, 1, None), (None, 2, "y"), ("é", 7, "z"), ("b", None, "n"), ("b", 5, "r"), ("b", 5, "r")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(5)
    leaves = docs.select("*", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"), F.lit(1).alias("tree"), F.lit(2).alias("place"))
    found = manifest(leaves, "source", "doc_id", keep=("text",))
    found = found.withColumn("proof", siblings(F.col("path"))).withColumn("again", folded(F.col("leaf"), F.col("path"))).drop("path").collect()

    def leaf(i, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])

    groups = {}
    for source, i, text in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf(i, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(groups[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = sorted(
        (str(s), x[2], trees[s][0], root, "".join(proof + up)) for s, up in zip(order, above) for x, proof in zip(sorted(groups[s]), trees[s][1])
    )
    assert sorted((str(r.source), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.again == root and r.leaf == leaf(r.doc_id, r.text) for r in found)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert manifest(empty, "source", "doc_id").count() == 0
