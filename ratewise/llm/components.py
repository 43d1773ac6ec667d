"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the least node it knows."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, ``root``, for all nodes with an edge except the roots.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter. Each turn contracts the graph towards stars around
    the least nodes, with aggregates and joins only, so that a node with very
    many neighbours is never gathered in one task. Turns grow with the
    logarithm of the number of nodes.
    """
    a, b = edges.columns
    current = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    seen = state(current)
    while seen[0]:
        current = stored(_smaller_to_least(_larger_to_least(current).distinct()).distinct(), "components")
        now = state(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
