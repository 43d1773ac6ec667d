"""Gap-free daily series: calendar spine, forward fill and staging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config, schemas
from ratewise.operators.dedup import newest_load

#: Ten-thousandths of a peso in one peso; sums are kept in them, as whole numbers.
UNITS = 10_000

#: Columns that give a day access to the whole series it belongs to; see :func:`days_with_past`.
PAST = ("_at", "_units", "_totals", "_squares", "_first_year", "_lows", "_highs")


def as_rate(units: Column, dtype=schemas.RATE) -> Column:
    """Whole ten-thousandths as an exact decimal of type ``dtype``."""
    return (units.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast(dtype)


def observations(
    quotes: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
    with_source: bool = True,
) -> DataFrame:
    """Newest valid load per series and day, up to ``as_of``.

    Both filters reach the Parquet scan. Filtering on ``as_of`` first also
    keeps the day sequences of the fill from counting backwards. Without the
    ``source``, no task has to sort its loads.
    """
    kept = quotes.where((F.col(rate_col) > 0) & (F.col("rate_date") <= F.lit(as_of)))
    return newest_load(kept, [*key, "rate_date"], [rate_col, "source"] if with_source else [rate_col])


def with_run_lengths(obs: DataFrame, as_of: date = config.DEFAULT_AS_OF, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """``obs`` with ``_days``: for how many days an observation holds, until the next one or up to ``as_of``.

    This is a whole series in short. What fills days adds the column itself if it is missing; keep
    its result to fill the same series several times.
    """
    if "_days" in obs.columns:
        return obs
    w = Window.partitionBy(*key).orderBy("rate_date")
    until = F.coalesce(F.lead("rate_date").over(w), F.date_add(F.lit(as_of), 1))
    return obs.select("*", F.datediff(until, "rate_date").alias("_days"))


def _spread_days(obs: DataFrame, as_of: date, key: Sequence[str]) -> DataFrame:
    """Each observation expanded to the days until the next one (or ``as_of``).

    One window over the series finds the next observed day; ``sequence`` then
    emits the covered days. This replaces a calendar join plus a fill window.
    """
    last = F.date_add("rate_date", F.col("_days") - 1)
    return with_run_lengths(obs, as_of, key).select(
        *[c for c in obs.columns if c != "_days"],
        F.col("rate_date").alias("_observed_on"),
        F.explode(F.sequence(F.col("rate_date"), last)).alias("_day"),
    )


def calendar_spine(
    obs: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
    keep_last: bool = False,
) -> DataFrame:
    """One row per calendar day of every series, from its first observation to ``as_of``.

    ``rate_col`` and ``source`` hold the day's observation, or NULL on days
    without one. ``obs`` must hold at most one row per series and day, none
    after ``as_of`` (as :func:`observations` gives). ``keep_last`` adds ``_last``,
    the last rate observed up to the day, which saves :func:`forward_fill` sorting the days.
    """
    spread = _spread_days(obs, as_of, key)
    seen = F.col("_day") == F.col("_observed_on")
    return spread.select(
        *key,
        F.col("_day").alias("rate_date"),
        F.when(seen, F.col(rate_col)).alias(rate_col),
        F.when(seen, F.col("source")).alias("source"),
        *([F.col(rate_col).alias("_last")] if keep_last else []),
    )


def forward_fill(
    spine: DataFrame,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """Fill every day without an observation with the last observed rate.

    Filled days get source ``forward_fill``; a gap of any length is filled.
    """
    w = Window.partitionBy(*key).orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_last") if "_last" in spine.columns else F.last(rate_col, ignorenulls=True).over(w)
    observed = F.col(rate_col).isNotNull()
    return spine.select(
        *key,
        "rate_date",
        last.alias(rate_col),
        F.when(observed, F.col("source")).otherwise(F.lit(config.SOURCE_FILLED)).alias("source"),
    )


def stage_series(
    quotes: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """Clean, unique, gap-free daily series up to ``as_of``.

    Keeps positive rates dated on or before ``as_of``, takes the newest load
    per series and day, and emits every day from the series' first day to
    ``as_of``; days without a load carry the last rate with source
    ``forward_fill``. Equal to :func:`forward_fill` over
    :func:`calendar_spine`, in one window instead of a join and two windows.
    Each series is one window partition, at most one row per day.
    """
    return fill_days(observations(quotes, as_of, key, rate_col), as_of, key, rate_col)


def fill_days(
    obs: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """Every day from a series' first observation to ``as_of``; days without one carry the last rate."""
    spread = _spread_days(obs, as_of, key)
    seen = F.col("_day") == F.col("_observed_on")
    return spread.select(
        *key,
        F.col("_day").alias("rate_date"),
        F.col(rate_col),
        F.when(seen, F.col("source")).otherwise(F.lit(config.SOURCE_FILLED)).alias("source"),
    )


def days_with_past(
    obs: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """The days and rates of :func:`fill_days`, each with the :data:`PAST` columns.

    Indicators look earlier days up in these columns, so the filled days, which are
    many times the observations, are neither sorted nor buffered. ``_at`` is the day's
    position in its series. ``_units`` (the rate in ten-thousandths), ``_totals`` and
    ``_squares`` (running sums of the rates and of their squares) hold a value for every
    position, ``_lows`` and ``_highs`` one for every calendar year from ``_first_year`` on.
    Select what is needed before the rows are stored or shuffled: each would
    carry its whole series.
    """
    w = Window.partitionBy(*key).orderBy("rate_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    runs = with_run_lengths(obs, as_of, key).select(
        *key, "rate_date", (F.col(rate_col) * F.lit(UNITS)).cast("long").alias("units"), F.col("_days").alias("days")
    )
    square = F.col("units").cast("decimal(13,0)") * F.col("units").cast("decimal(13,0)")
    runs = runs.select(
        *key, "rate_date", "units", "days", square.alias("square"),
        F.coalesce(F.sum(F.col("units") * F.col("days")).over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(square * F.col("days")).over(before), F.lit(0)).cast("decimal(38,0)").alias("squares"),
    )
    run = F.struct("rate_date", "units", "days", "total", "square", "squares")
    packed = runs.groupBy(*key).agg(F.sort_array(F.collect_list(run)).alias("_runs"))

    def daily(value) -> Column:
        return F.flatten(F.transform("_runs", value))

    def summed(total: str, step: str) -> Column:
        return daily(lambda r: F.transform(F.sequence(F.lit(1), r["days"]), lambda n: (r[total] + r[step] * n).cast("long" if step == "units" else "decimal(38,0)")))

    start = F.col("_runs")[0]["rate_date"]
    packed = packed.select(
        *key, start.alias("_start"), F.year(start).alias("_first_year"), F.datediff(F.lit(as_of), start).alias("_last"),
        daily(lambda r: F.array_repeat(r["units"], r["days"])).alias("_units"), daily(lambda r: F.array_repeat(as_rate(r["units"]), r["days"])).alias("_rates"),
        summed("total", "units").alias("_totals"), summed("squares", "square").alias("_squares"),
    )

    def in_year(year) -> Column:
        first = F.greatest(F.datediff(F.make_date(year, F.lit(1), F.lit(1)), "_start"), F.lit(0))
        last = F.least(F.datediff(F.make_date(year, F.lit(12), F.lit(31)), "_start"), "_last")
        return F.slice("_units", first + 1, last - first + 1)

    years = F.sequence("_first_year", F.lit(as_of.year))
    packed = packed.select(
        "*", F.transform(years, lambda y: as_rate(F.array_min(in_year(y)))).alias("_lows"), F.transform(years, lambda y: as_rate(F.array_max(in_year(y)))).alias("_highs")
    )
    days = packed.select("*", F.explode(F.sequence(F.lit(0), "_last")).alias("_at"))
    return days.select(*key, F.date_add("_start", F.col("_at")).alias("rate_date"), F.get("_rates", "_at").alias(rate_col), *PAST)
