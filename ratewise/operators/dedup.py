"""Keep the newest load of every key."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType


def load_order(loaded_at: str = "loaded_at", load_seq: str = "load_seq") -> Column:
    """Sort key of loads: later ``loaded_at`` wins, NULL is oldest, then higher ``load_seq``."""
    return F.struct(
        F.col(loaded_at).isNotNull().alias("has_time"),
        F.col(loaded_at).alias("loaded_at"),
        F.col(load_seq).alias("load_seq"),
    )


def load_number(loaded_at: str = "loaded_at", load_seq: str = "load_seq") -> Column:
    """The order of :func:`load_order` as one whole number: the load time in steps of 2^64, plus the load's number."""
    # Earlier than any timestamp, and small enough for the product to fit into 38 digits.
    time = F.coalesce(F.unix_micros(loaded_at), F.lit(-(10**18))).cast("decimal(19,0)")
    seq = F.coalesce(F.col(load_seq), F.lit(-(2**63))).cast("decimal(19,0)")
    return (time * F.lit(Decimal(2**64)) + seq).cast("decimal(38,0)")


def newest_load(
    loads: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Column | None = None,
) -> DataFrame:
    """One row per ``key``: the ``values`` of the load with the greatest ``order``.

    This is a ``max_by`` aggregate, so Spark combines loads on the map side
    before the shuffle on ``key``; a key loaded many times a day, or a feed
    holding most rows, adds no skew to the shuffle. Exact repeats of a load
    tie on ``order`` and carry equal values, so they count once. Spark sorts all
    loads to aggregate texts or structs, but not numbers, dates and times, so leave
    out text ``values`` that are not needed.
    """
    if order is None and all(isinstance(loads.schema[c].dataType, (NumericType, DateType, TimestampType)) for c in values):
        return loads.groupBy(*key).agg(*[F.max_by(c, load_number()).alias(c) for c in values])
    order = load_order() if order is None else order
    best = F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_best")
    return loads.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in values])


def dedup_latest(quotes: DataFrame, key: Sequence[str] = ("feed_id", "currency_pair")) -> DataFrame:
    """Newest valid load per series and ``rate_date``, with no date limit.

    Rows whose rate is not positive are dropped first, so a newer zero load
    never hides an older valid one.
    """
    valid = quotes.where(F.col("rate") > 0)
    out = newest_load(valid, [*key, "rate_date"], ["rate", "source", "loaded_at", "load_seq"])
    return out.select(*key, "rate_date", "rate", "source", "loaded_at", "load_seq")
