"""Days on which a feed's quotes moved to another level than those of the other feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.decimals import round_to
from ratewise.operators.audit import daily_medians, feed_quotes

#: Deviations count up to this many percent, so that one mistyped rate cannot look like a new level.
MOST_PCT = 10


def level_breaks(quotes: DataFrame, length: int = 30, least_pct: Decimal = Decimal("0.2"), errors: int = 6) -> DataFrame:
    """Days from which a feed quotes a pair lastingly higher or lower, compared with the other feeds.

    A rate itself wanders, so what is searched is a quote's deviation from the
    median of at least three feeds on that day. A break is a quote where the mean
    deviation of the ``length`` quotes from it on differs from that of the ``length``
    quotes before it by at least ``least_pct`` points and ``errors`` standard errors,
    and by more than at any other quote so near (of equals, the first counts).
    Both means come from running sums in integers, so they are exact and cost the
    same for any ``length``. Quotes nearer than that to either end are not judged.
    """
    series = list(config.SERIES_KEY)
    newest = feed_quotes(quotes)
    both = newest.join(daily_medians(newest).where("feeds >= 3"), ["currency_pair", "rate_date"])
    pct = round_to((F.col("rate") - F.col("median_rate")) * 100 / F.col("median_rate"), 4, 24)
    off = (F.greatest(F.least(pct, F.lit(MOST_PCT)), F.lit(-MOST_PCT)) * 10000).cast("long")
    in_order = Window.partitionBy(*series).orderBy("rate_date")
    # Sums up to and with each quote, of deviations in ten-thousandths of a percent and of their squares.
    summed = both.select(*series, "rate_date", off.alias("_off")).select(
        *series, "rate_date", F.row_number().over(in_order).alias("_n"), "_off",
        F.sum("_off").over(in_order).alias("_sum"), F.sum(F.col("_off") * F.col("_off")).over(in_order).alias("_squares"),
    )

    def stretches(total: str, own):
        """Sums over the ``length`` quotes before each quote, and over those from it on."""
        here = F.col(total) - own
        start = F.when(F.col("_n") == length + 1, 0).otherwise(F.lag(total, length + 1).over(in_order))
        return here - start, F.lead(total, length - 1).over(in_order) - here

    before, after = stretches("_sum", F.col("_off"))
    before_squares, after_squares = stretches("_squares", F.col("_off") * F.col("_off"))
    judged = summed.select(
        *series, "rate_date", "_n", before.alias("_before"), after.alias("_after"),
        (length * (before_squares + after_squares)).alias("_squares"),
    )
    step = F.col("_after") - F.col("_before")
    spread = F.col("_squares") - F.col("_before") * F.col("_before") - F.col("_after") * F.col("_after")
    marked = judged.where((F.abs(step) >= F.lit(least_pct) * 10000 * length) & (step * step * (length - 1) >= errors**2 * spread))
    near = Window.partitionBy(*series).orderBy("_n").rangeBetween(1 - length, length - 1)
    size = F.struct(F.abs(step).alias("size"), (-F.col("_n")).alias("place"))
    largest = marked.withColumn("_largest", F.max(size).over(near)).where(F.col("_largest.place") == -F.col("_n"))

    def mean(total):
        return round_to(total.cast("decimal(20,0)") / (10000 * length), 4, 10)

    return largest.select(
        *series, F.col("rate_date").alias("first_day"), mean(F.col("_before")).alias("pct_before"),
        mean(F.col("_after")).alias("pct_after"), mean(step).alias("step_pct"),
    )
