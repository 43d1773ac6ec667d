"""One trusted rate per pair and day, with more say for feeds that usually agree with the others."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators.audit import feed_quotes
from ratewise.plans.marts import write_dataset


def consensus_rates(spark: SparkSession, quotes: DataFrame, root: str, as_of: date = config.DEFAULT_AS_OF, rounds: int = 10) -> DataFrame:
    """The weighted median of all feeds' quotes per pair and day, ``consensus_rate``, and the number of ``feeds``.

    In each round a feed's error is the median distance of its quotes from the
    weighted median of the others', on days with three or more, and its new
    weight is one over that error. The final weights are stored as ``feed_weights``
    below ``root``, next to the rates.

    Quotes are brought together by pair and day once. A day's quotes are as many
    as its feeds, and a round sends back one number for each feed.
    """
    days = feed_quotes(quotes).where(F.col("rate_date") <= F.lit(as_of)).groupBy("currency_pair", "rate_date").agg(
        F.sort_array(F.collect_list(F.struct((F.col("rate") * 10000).cast("bigint").alias("rate"), "feed_id"))).alias("q")
    )
    days = days.select("currency_pair", "rate_date", F.col("q.rate").alias("rates"), F.col("q.feed_id").alias("feeds"))
    days = spark.read.parquet(write_dataset(days, root, "daily_quotes"))
    known, weights = np.zeros(1, np.int64), np.ones(1, np.int64)

    def weighed(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The batch's rates and feeds in one row each, their days' first place, double total weight so far, and the weight of each quote and its day."""
        rates, feeds = (part.column(c).flatten().to_numpy() for c in ("rates", "feeds"))
        size = pc.list_value_length(part.column("rates")).to_numpy()
        at = np.minimum(np.searchsorted(known, feeds), len(known) - 1)
        weight = np.where(known[at] == feeds, weights[at], 1)
        total = np.append(0, np.cumsum(weight))
        first = np.cumsum(size) - size
        return rates, feeds, size, 2 * total, weight, first, total[first + size] - total[first]

    def errors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rates, feeds, size, upto, weight, first, whole = weighed(part)
            start, whole = np.repeat(upto[first], size), np.repeat(whole, size)
            # Half of the others' weight is reached before the quote itself, or else after it.
            before = np.searchsorted(upto[1:], start + whole - weight)
            after = np.searchsorted(upto[1:], start + whole + weight)
            some = np.repeat(size, size) >= 3
            middle = rates[np.where(before < np.arange(len(rates)), before, np.minimum(after, len(rates) - 1))]
            yield pa.RecordBatch.from_arrays([pa.array(feeds[some]), pa.array((np.abs(rates - middle) / middle)[some])], ["feed_id", "error"])

    def medians(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rates, _, size, upto, _, first, whole = weighed(part)
            middle = rates[np.searchsorted(upto[1:], upto[first] + whole)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(middle), pa.array(size.astype(np.int64))], ["currency_pair", "rate_date", "rate", "feeds"])

    for _ in range(rounds):
        found = days.mapInArrow(errors, "feed_id bigint, error double").groupBy("feed_id").agg(F.median("error").alias("error")).orderBy("feed_id").toArrow()
        if found.num_rows:
            known = found["feed_id"].to_numpy()
            weights = np.maximum(1, np.floor(1 / (found["error"].to_numpy() + 0.0001) + 0.5)).astype(np.int64)
    learned = spark.createDataFrame(pa.table({"feed_id": known, "weight": weights}), "feed_id bigint, weight bigint")
    every = days.select(F.explode("feeds").alias("feed_id")).distinct().join(learned, "feed_id", "left")
    write_dataset(every.select("feed_id", F.coalesce("weight", F.lit(1).cast("bigint")).alias("weight")), root, "feed_weights")
    rates = days.mapInArrow(medians, "currency_pair string, rate_date date, rate bigint, feeds bigint")
    rates = rates.select("currency_pair", "rate_date", (F.col("rate").cast("decimal(12,0)") / 10000).cast("decimal(12,4)").alias("consensus_rate"), "feeds")
    return spark.read.parquet(write_dataset(rates, root, "consensus_rates"))
