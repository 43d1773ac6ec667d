"""Monthly averages, CPI attachment, base-month anchoring and deflation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import config, schemas
from ratewise.functions.decimals import round_to
from ratewise.functions.text import normalize_code
from ratewise.operators.dedup import load_order


def monthly_average(
    staged: DataFrame, key: Sequence[str] = config.SERIES_KEY, rate_col: str = "rate"
) -> DataFrame:
    """Mean staged rate per series and month (first day of month), filled days included.

    ``avg_rate`` is the exact mean rounded to 8 places and ``days`` the rows
    averaged. The hidden ``_sum`` carries the exact sum so that later steps
    divide once, from unrounded values. The aggregate combines partially
    before its shuffle.
    """
    month = F.trunc("rate_date", "month").alias("month")
    agg = staged.groupBy(*key, month).agg(
        F.sum(rate_col).alias("_sum"), F.count(F.lit(1)).cast("int").alias("days")
    )
    mean = round_to(F.col("_sum") / F.col("days").cast("decimal(10,0)"), 8, 16)
    return agg.select(*key, "month", mean.alias("avg_rate"), "days", "_sum")


def official_cpi(cpi: DataFrame, source: str = config.SOURCE_CPI_OFFICIAL) -> DataFrame:
    """Official CPI rows keyed by the month of ``period_date``; revisions are not merged."""
    return cpi.where(F.col("source") == source).select(
        F.trunc("period_date", "month").alias("month"), "cpi_index", "inflation_pct"
    )


def cpi_month_join(monthly: DataFrame, cpi: DataFrame, source: str = config.SOURCE_CPI_OFFICIAL) -> DataFrame:
    """Each series-month joined to every official CPI row of its month.

    A month without CPI keeps one row with NULL CPI columns; a month with two
    official rows appears twice. The CPI side holds one row per month of
    history, so Spark's size-checked broadcast normally applies; past the
    threshold the plan falls back to a sort-merge join.
    """
    return monthly.join(official_cpi(cpi, source), "month", "left")


def base_month_anchor(
    monthly: DataFrame, base_month: date, key: Sequence[str] = config.SERIES_KEY
) -> DataFrame:
    """Attach each series' ``avg_rate`` of ``base_month`` as ``base_nominal``.

    Series without a row for ``base_month`` drop out (an inner join on the
    series key against one row per series).
    """
    base = monthly.where(F.col("month") == F.lit(base_month)).select(
        *key, F.col("avg_rate").alias("base_nominal")
    )
    return monthly.join(base, list(key), "inner")


def _real_parts(guard):
    """Exact real rate and inflation gap from the monthly sum, day count and CPI."""
    # Operands no wider than they need to be leave the quotient 16 decimals, so that rounding it to 4 is the only rounding.
    days = F.col("days").cast("decimal(2,0)")
    total = F.col("_sum").cast("decimal(14,4)")
    cpi = F.col("cpi_index")
    ok = (cpi > 0) & guard
    denom = days * cpi
    real = total * F.lit(100) / denom
    gap = total * (cpi - F.lit(100)) / denom
    return (
        F.when(ok, round_to(real, 4, 12)).cast(schemas.RATE),
        F.when(ok, round_to(gap, 4, 12)).cast(schemas.RATE),
    )


def cpi_deflate(joined: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """``real_rate = mean / (cpi_index / 100)`` and ``inflation_gap = mean - real_rate``.

    Both come from the unrounded mean and round once to 4 places; both are
    NULL unless ``cpi_index > 0``.
    """
    real, gap = _real_parts(F.lit(True))
    return joined.select(*key, "month", "cpi_index", real.alias("real_rate"), gap.alias("inflation_gap"))


def real_rate_frame(
    monthly: DataFrame,
    cpi: DataFrame,
    base_month: date | None = None,
    key: Sequence[str] = config.SERIES_KEY,
) -> DataFrame:
    """Monthly nominal and CPI-deflated rate per series.

    With ``base_month``, series lacking that month drop out and real values
    are NULL unless the base month's mean is positive.
    """
    if base_month is not None:
        monthly = base_month_anchor(monthly, base_month, key)
        guard = F.col("base_nominal") > 0
    else:
        guard = F.lit(True)
    joined = cpi_month_join(monthly, cpi)
    nominal = round_to(F.col("_sum") / F.col("days").cast("decimal(10,0)"), 4, 12)
    real, gap = _real_parts(guard)
    return joined.select(
        *key,
        "month",
        nominal.alias("nominal_rate"),
        real.alias("real_rate"),
        gap.alias("inflation_gap"),
        "cpi_index",
        "inflation_pct",
    )


def cpi_differential(monthly: DataFrame, home: DataFrame, foreign: DataFrame, source: str = config.SOURCE_CPI_OFFICIAL) -> DataFrame:
    """Monthly real exchange rate: the nominal one times foreign over home consumer prices.

    It rises when foreign goods become dearer at home than home goods. Of
    several readings of a month the newest load counts; for foreign prices, any
    final reading comes before a flash estimate. Readings that are not positive
    are ignored. Months without either index, and currencies whose prices
    nobody measures, keep their row with a NULL ``real_rate``.
    """
    order = load_order()
    month = F.trunc("period_date", "month").alias("month")
    home = home.where((F.col("source") == source) & (F.col("cpi_index") > 0)).groupBy(month).agg(F.max_by("cpi_index", order).alias("home_cpi"))
    final = F.struct((F.col("source") != config.SOURCE_CPI_ESTIMATE).alias("final"), order.alias("load"))
    foreign = foreign.where(F.col("cpi_index") > 0).groupBy(normalize_code(F.col("currency")).alias("_currency"), month)
    foreign = foreign.agg(F.max_by("cpi_index", final).alias("foreign_cpi"))
    rates = monthly.withColumn("_currency", F.substring_index(normalize_code(F.col("currency_pair")), "/", 1))
    joined = rates.join(home, "month", "left").join(foreign, ["_currency", "month"], "left")
    real = F.col("avg_rate") * F.col("foreign_cpi") / F.col("home_cpi")
    return joined.select("feed_id", "currency_pair", "month", "avg_rate", "foreign_cpi", "home_cpi", round_to(real, 4, 12).alias("real_rate"))
