"""Choose between the daily page and the JSON fallback per ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ("payload_id", "batch_id", "feed_id", "currency_pair", "rate_date", "rate", "source")
RUN_KEY = ["batch_id", "feed_id", "currency_pair"]


def source_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """All primary quotes, plus fallback quotes of runs and series without a primary one.

    The choice is per run and series, not per date: a fallback quote for
    another date is dropped too when the run has a primary quote.
    """
    both = primary.select(*COLUMNS, F.lit(True).alias("_primary")).unionByName(fallback.select(*COLUMNS, F.lit(False).alias("_primary")))
    # One window over both sides, so that the primary pages are parsed once. A run holds few quotes.
    answered = F.max("_primary").over(Window.partitionBy(*RUN_KEY))
    return both.withColumn("_answered", answered).where(F.col("_primary") | ~F.col("_answered")).select(*COLUMNS)
