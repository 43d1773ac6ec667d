"""Window indicators over a staged, gap-free daily series.

Every window partitions by the series key and orders by ``rate_date``, so
all of them share one shuffle with the staging step. Trailing sums are
differences of running sums (one pass, O(1) per row) rather than sliding
frames that re-aggregate up to 90 rows for every row. Sums are kept in
integer ten-thousandths of a peso, so means and variances are exact and
only the final square root is a double.

Days that come with their series' past (:func:`ratewise.operators.series.days_with_past`)
need no windows: what a window would give is looked up there.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config, schemas
from ratewise.operators.series import PAST, UNITS, as_rate


def _ordered(key: Sequence[str]) -> Window:
    return Window.partitionBy(*key).orderBy("rate_date")


def _running(key: Sequence[str]) -> Window:
    return _ordered(key).rowsBetween(Window.unboundedPreceding, 0)


def _has_past(days: DataFrame) -> bool:
    return set(PAST) <= set(days.columns)


def _past(values: str, n: int = 0) -> Column:
    """The element of ``values``, one of the past's daily columns, for the day ``n`` rows earlier; NULL before the first."""
    return F.get(values, F.col("_at") - F.lit(n) if n else F.col("_at"))


def _with_running_sums(staged: DataFrame, key: Sequence[str], rate_col: str, squares: bool) -> DataFrame:
    """Add row number, running sum of rate units and optionally of squared units.

    Columns already present (from an earlier indicator) are reused.
    """
    units = (F.col(rate_col) * F.lit(UNITS)).cast("long")
    cols = []
    if _has_past(staged):
        if "_n" not in staged.columns:
            cols += [(F.col("_at") + 1).alias("_n"), _past("_totals").alias("_s1")]
        return staged.select("*", *cols, *([_past("_squares").alias("_s2")] if squares else []))
    if "_n" not in staged.columns:
        cols += [
            F.row_number().over(_ordered(key)).alias("_n"),
            F.sum(units).over(_running(key)).alias("_s1"),
        ]
    if squares and "_s2" not in staged.columns:
        wide = units.cast("decimal(20,0)")
        cols.append(F.sum(wide * wide).over(_running(key)).cast("decimal(38,0)").alias("_s2"))
    return staged.select("*", *cols)


def _trailing(col: str, n: int, key: Sequence[str], past: bool) -> Column:
    """Sum of the last ``n`` rows, from the running sum ``col``."""
    earlier = _past({"_s1": "_totals", "_s2": "_squares"}[col], n) if past else F.lag(col, n).over(_ordered(key))
    return F.col(col) - F.coalesce(earlier, F.lit(0))


def _log_return(rate_col: str, key: Sequence[str], past: bool) -> Column:
    """Log of the rate over that of one row earlier, to 6 places."""
    rate, prev = (_past("_units"), _past("_units", 1)) if past else (F.col(rate_col), F.lag(rate_col, 1).over(_ordered(key)))
    return F.when(prev > 0, F.round(F.log(rate / prev), 6)).alias("log_return")


def _with_counts(df: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add ``_c{n}``, how many of the last ``n`` rows there are, unless an earlier indicator has."""
    return df.select("*", *[F.least(F.col("_n"), F.lit(n)).alias(f"_c{n}") for n in windows if f"_c{n}" not in df.columns])


def _half_up_div(twice: str, den: str) -> Column:
    """Half of ``twice / den`` rounded half away from zero, in long arithmetic, for ``den > 0``."""
    return F.expr(f"({twice} + if({twice} < 0, -{den}, {den})) div (2 * {den})")


def _mean(n: int) -> Column:
    """Exact trailing mean of ``n`` rows of positive rates, rounded half up to 4 places.

    Needs the count ``_c{n}`` and the trailing sum ``_t{n}``.
    """
    return as_rate(F.expr(f"(2 * _t{n} + _c{n}) div (2 * _c{n})"))


def _variance_numerator(n: int, key: Sequence[str], past: bool, summed: bool) -> Column:
    """``count * sum(x^2) - sum(x)^2`` over the last ``n`` rows, exactly, in units squared."""
    s1 = (F.col(f"_t{n}") if summed else _trailing("_s1", n, key, past)).cast("decimal(20,0)")
    s2 = _trailing("_s2", n, key, past)
    return (F.col(f"_c{n}").cast("decimal(10,0)") * s2 - s1 * s1).cast("decimal(38,0)")


def _stddev(numerator: Column, n: int) -> Column:
    """Population standard deviation in pesos from the exact variance numerator."""
    return F.sqrt(numerator.cast("double")) / (F.col(f"_c{n}").cast("double") * F.lit(float(UNITS)))


def _above(numerator: Column, n: int, limit: float) -> Column:
    """Exactly whether the standard deviation exceeds ``limit`` pesos."""
    square = (Decimal(str(limit)) * UNITS) ** 2
    return numerator > F.lit(int(square) if square == int(square) else square) * F.col(f"_cc{n}")


def rolling_averages(
    staged: DataFrame,
    windows: Sequence[int] = config.AVERAGE_WINDOWS,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
    keep_sums: bool = False,
) -> DataFrame:
    """Add ``avg_{n}d``: mean of the current and up to ``n - 1`` preceding rows, 4 places.

    ``keep_sums`` keeps the row number, the sums and the counts for a later indicator.
    """
    df = _with_running_sums(staged, key, rate_col, squares=False)
    past = _has_past(df)
    df = _with_counts(df.select("*", *[_trailing("_s1", n, key, past).alias(f"_t{n}") for n in windows]), windows)
    kept = [c for c in df.columns if c in ("_n", "_s1", *[f"_{c}{n}" for n in windows for c in "tc"])] if keep_sums else []
    cols = [c for c in staged.columns if c not in kept]
    return df.select(*cols, *kept, *[_mean(n).alias(f"avg_{n}d") for n in windows])


def period_changes(
    staged: DataFrame,
    lags: Sequence[int] = config.CHANGE_LAGS,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """Add the percent change against 1, 7, 30 and 90 rows earlier, 4 places.

    Named ``daily_change_pct`` for a lag of 1 and ``change_{n}d_pct``
    otherwise; NULL without a row ``n`` back or when that rate is not positive.
    """
    w = _ordered(key)

    def name(n: int) -> str:
        return "daily_change_pct" if n == 1 else f"change_{n}d_pct"

    units = (F.col(rate_col) * F.lit(UNITS)).cast("long")
    past = _has_past(staged)
    lagged = staged.select(
        "*", (_past("_units") if past else units).alias("_u"), *[(_past("_units", n) if past else F.lag(units, n).over(w)).alias(f"_lag{n}") for n in lags]
    )

    lagged = lagged.select("*", *[((F.col("_u") - F.col(f"_lag{n}")) * F.lit(2_000_000)).alias(f"_up{n}") for n in lags])

    def change(n: int) -> Column:
        # Percent change in ten-thousandths: (u - lag) * 10^6 / lag, rounded once; ``_up`` is twice its numerator.
        q = _half_up_div(f"_up{n}", f"_lag{n}")
        return F.when(F.col(f"_lag{n}") > 0, as_rate(q, schemas.CHANGE))

    return lagged.select(*staged.columns, *[change(n).alias(name(n)) for n in lags])


def yearly_low_high(
    staged: DataFrame,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
    running: bool = False,
) -> DataFrame:
    """Add ``ytd_low`` and ``ytd_high``.

    By default they span the whole calendar year of each day, later days
    included. With ``running=True`` they are true year-to-date values, over
    the days of the year up to the current one.
    """
    if _has_past(staged) and not running:
        year = F.year("rate_date") - F.col("_first_year")
        return staged.select("*", F.get("_lows", year).alias("ytd_low"), F.get("_highs", year).alias("ytd_high"))
    staged = staged.drop(*PAST)
    w = Window.partitionBy(*key, F.year("rate_date"))
    if running:
        w = w.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    return staged.select(
        "*",
        F.min(rate_col).over(w).alias("ytd_low"),
        F.max(rate_col).over(w).alias("ytd_high"),
    )


def running_ytd_range(
    staged: DataFrame, key: Sequence[str] = config.SERIES_KEY, rate_col: str = "rate"
) -> DataFrame:
    """Add true year-to-date ``ytd_low`` and ``ytd_high``."""
    return yearly_low_high(staged, key, rate_col, running=True)


def volatility_columns(
    staged: DataFrame,
    windows: Sequence[int] = config.VOLATILITY_WINDOWS,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
    high: float = config.HIGH_VOLATILITY,
    moderate: float = config.MODERATE_VOLATILITY,
    annualization_days: int = config.ANNUALIZATION_DAYS,
    regime_window: int = 30,
) -> DataFrame:
    """Add rate-level volatility columns.

    ``vol_{n}d`` is the population standard deviation of the rate over the
    current and up to ``n - 1`` preceding rows, to 6 places.
    ``annualized_vol`` is the unrounded ``regime_window``-row value times
    ``sqrt(annualization_days)``, to 6 places. ``vol_regime`` is ``high``
    above ``high`` pesos, ``moderate`` above ``moderate``, else ``low``,
    decided exactly on the unrounded value. ``log_return`` is
    ``ln(rate / previous rate)``, to 6 places.
    """
    df = _with_running_sums(staged, key, rate_col, squares=True)
    past = _has_past(df)
    df = _with_counts(df, sorted({*windows, regime_window}))
    nums = {n: _variance_numerator(n, key, past, f"_t{n}" in df.columns) for n in sorted({*windows, regime_window})}
    df = df.select("*", *[nums[n].alias(f"_v{n}") for n in nums], (F.col(f"_c{regime_window}") * F.col(f"_c{regime_window}")).cast("long").alias(f"_cc{regime_window}"))
    regime_num = F.col(f"_v{regime_window}")
    df = df.select("*", *[_stddev(F.col(f"_v{n}"), n).alias(f"_d{n}") for n in nums])
    regime = (
        F.when(_above(regime_num, regime_window, high), F.lit("high"))
        .when(_above(regime_num, regime_window, moderate), F.lit("moderate"))
        .otherwise(F.lit("low"))
    )
    out = df.select(
        "*",
        *[F.round(f"_d{n}", 6).alias(f"vol_{n}d") for n in windows],
        F.round(F.col(f"_d{regime_window}") * F.lit(float(annualization_days) ** 0.5), 6).alias("annualized_vol"),
        regime.alias("vol_regime"),
        _log_return(rate_col, key, past),
    )
    return out.drop("_n", "_s1", "_s2", *[c for c in out.columns if c.startswith(("_t", "_c")) and c[2:].lstrip("c").isdigit()], *[f"_{c}{n}" for n in nums for c in "vd"])


def rolling_volatility(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Add ``vol_7d`` and ``vol_30d`` (population standard deviation of levels)."""
    return volatility_columns(staged, key=key).drop("annualized_vol", "vol_regime", "log_return")


def volatility_regime(
    staged: DataFrame,
    key: Sequence[str] = config.SERIES_KEY,
    high: float = config.HIGH_VOLATILITY,
    moderate: float = config.MODERATE_VOLATILITY,
) -> DataFrame:
    """Add ``vol_regime`` from the unrounded 30-row standard deviation."""
    out = volatility_columns(staged, key=key, high=high, moderate=moderate)
    return out.drop("vol_7d", "vol_30d", "annualized_vol", "log_return")


def annualized_volatility(
    staged: DataFrame, key: Sequence[str] = config.SERIES_KEY, days: int = config.ANNUALIZATION_DAYS
) -> DataFrame:
    """Add ``annualized_vol``: unrounded 30-row volatility times ``sqrt(days)``."""
    out = volatility_columns(staged, key=key, annualization_days=days)
    return out.drop("vol_7d", "vol_30d", "vol_regime", "log_return")


def log_returns(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY, rate_col: str = "rate") -> DataFrame:
    """Add ``log_return``: ``ln(rate / previous rate)`` to 6 places, NULL on the first row."""
    return staged.select("*", _log_return(rate_col, key, _has_past(staged)))


def calendar_parts(staged: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` of ``rate_date``."""
    return staged.select(
        "*", F.year("rate_date").cast("int").alias("year"), F.month("rate_date").cast("int").alias("month")
    )

