"""Remove lines that many sites share, such as notices and menus.

How widely a line is spread is the number of distinct sites that have it.
Each line hash gets a HyperLogLog sketch of its sites; sketches merge in the
aggregation, partly before the shuffle, so a line in a third of all documents
costs no more than any other. Only the few lines whose estimate is too near the
threshold to decide are looked up in the texts again, and their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

#: Sketches have 2**12 registers, which gives a standard error of 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly: five standard errors.
NEAR = 0.08


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _whole(text: Column) -> Column:
    """Hash of a whole text; the added word tells it from the hash of a line."""
    return F.xxhash64(text, F.lit("whole"))


def _copied_texts(docs: DataFrame) -> DataFrame:
    """``line``: the ``_whole`` hashes of texts that more than one site has."""
    site = F.xxhash64("source")
    texts = docs.where("source is not null and text is not null").groupBy(_whole(F.col("text")).alias("line"))
    return texts.agg(F.min(site).alias("a"), F.max(site).alias("b")).where("a < b").select("line")


def shared_lines(docs: DataFrame, least_sites: int = 10) -> DataFrame:
    """``line`` hashes on at least ``least_sites`` distinct values of ``source``; null sources count as no site."""
    hashes = F.array_distinct(F.transform(_lines(F.col("text")), _hash))
    lines = docs.where("source is not null").select("source", F.explode(hashes).alias("line")).where("line is not null")
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= least_sites * (1 - NEAR)), "line-dedup")
    unsure = spread.where(F.col("sites") <= least_sites * (1 + NEAR)).select("line")
    counted = lines.join(unsure, "line", "left_semi").groupBy("line").agg(F.countDistinct("source").alias("sites"))
    return spread.join(unsure, "line", "left_anti").select("line").union(counted.where(F.col("sites") >= least_sites).select("line"))


def without_shared_lines(docs: DataFrame, least_sites: int = 10) -> DataFrame:
    """``docs`` with lines shared by at least ``least_sites`` sites taken out of ``text``.

    Adds ``n_lines`` (lines that are not blank) and ``n_removed``. Columns of
    ``docs`` with these names are replaced; all others stay as they are.

    A document stays whole only if it has no other lines and several sites
    have the same text: its lines are shared because the document is, and
    removing them would erase every copy. Null and empty texts stay. Blank
    lines are never removed.
    """
    keyed = docs.drop("n_lines", "n_removed")
    columns = keyed.columns
    shared = stored(shared_lines(docs, least_sites).union(_copied_texts(docs)), "line-dedup")
    hashes = F.concat(F.transform(_lines(F.col("text")), _hash), F.array(_whole(F.col("text"))))
    found = docs.select("doc_id", F.explode(hashes).alias("line")).join(shared, "line")
    # Keyed by doc_id for the join only: a shared line goes wherever it stands, so rows with the same id may share the list.
    found = found.groupBy("doc_id").agg(F.collect_set("line").alias("_shared"))
    marked = keyed.join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    marked = marked.withColumn("_lines", F.when(F.col("_shared").isNotNull(), _lines(F.col("text"))))
    own = F.filter("_lines", lambda line: ~F.coalesce(F.array_contains("_shared", _hash(line)), F.lit(False)))
    marked = marked.withColumn("_kept", F.when(F.col("_shared").isNotNull(), own))
    rest = F.array_join("_kept", "\n")
    cut = F.coalesce(rest.rlike(r"\S") | ~F.array_contains("_shared", _whole(F.col("text"))), F.lit(False))
    return marked.select(
        *[F.when(cut, rest).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        F.coalesce(F.size(F.filter(_lines(F.col("text")), lambda line: F.trim(line) != "")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(cut, F.size("_lines") - F.size("_kept")).otherwise(0).cast("long").alias("n_removed"),
    )
