"""Laws of the staged series, the marts and the merges on generated loads."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import dedup, series
from ratewise.plans import marts

BASE = dt.date(2023, 12, 20)
AS_OF = dt.date(2024, 1, 20)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

load = st.tuples(
    st.sampled_from([1, 2]),                                  # feed
    st.sampled_from(["USD/PHP", "usd/php", "EUR/PHP"]),       # pair, as stored
    st.integers(0, 40),                                       # day offset (some after the as-of date)
    st.sampled_from(["0", "-1", "55.1234", "56.5", "57.0001", "4000.5"]),
    st.one_of(st.none(), st.integers(0, 5)),                  # loaded_at hour, or NULL
)
loads = st.lists(load, min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [
        (seq, feed, BASE + dt.timedelta(days=off), pair, Decimal(rate), "src",
         None if hour is None else T0 + dt.timedelta(hours=hour))
        for seq, (feed, pair, off, rate, hour) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.FX_QUOTES)


@SETTINGS
@given(rows=loads)
def test_yearly_range_holds_and_series_are_independent(spark, rows):
    quotes = frame(spark, rows)
    trend = marts.trend_mart(marts.staged_rates(quotes, AS_OF))
    assert trend.where((F.col("ytd_low") > F.col("rate")) | (F.col("rate") > F.col("ytd_high"))).count() == 0
    alone = marts.trend_mart(marts.staged_rates(quotes.where(F.col("feed_id") == 1), AS_OF))
    together = trend.where(F.col("feed_id") == 1)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_loads_are_ordered_alike_as_numbers(spark):
    times = [None, dt.datetime(1, 1, 2), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2026, 5, 1), dt.datetime(9999, 12, 30)]
    loads = [(t, s) for t in times for s in (None, -(2**63) + 1, -1, 0, 7, 2**63 - 1)]
    df = spark.createDataFrame(loads, "loaded_at timestamp_ntz, load_seq long").select(F.col("loaded_at").cast("timestamp"), "load_seq")
    ranked = df.select("*", dedup.load_number().alias("n"))
    assert ranked.orderBy("n").collect() == ranked.orderBy(dedup.load_order()).collect()
    assert ranked.select("n").distinct().count() == len(loads)
