"""Rates as they were known at any moment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config


def rate_versions(quotes: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Every rate that a series' day has shown, with the span of load times in which it was current.

    Of loads at the same time the one with the highest ``load_seq`` counts, and
    loads that repeat the rate and source before them make no new version.
    ``valid_from`` is NULL for what is known from the start, and ``valid_to`` for the
    current version.
    """
    day = [*key, "rate_date"]
    valid = quotes.where(F.col("rate") > 0)
    loads = valid.groupBy(*day, "loaded_at").agg(F.max_by(F.struct("rate", "source"), "load_seq").alias("_v"))
    order = Window.partitionBy(*day).orderBy(F.asc_nulls_first("loaded_at"))
    changes = loads.withColumn("_before", F.lag("_v").over(order)).where(~F.col("_v").eqNullSafe(F.col("_before")))
    return changes.select(
        *day, F.row_number().over(order).alias("version"), "_v.rate", "_v.source",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"),
    )


def rates_known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The versions that were current at ``moment``, at most one per series and day."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
