"""The staged series and the trend, volatility and real-rate marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import indicators, monthly
from ratewise.operators.series import days_with_past, fill_days, observations, stage_series, with_run_lengths
from ratewise.sinks import versioned

TREND_COLUMNS = (
    "rate_date", "rate", "avg_7d", "avg_30d", "avg_90d", "ytd_low", "ytd_high",
    "daily_change_pct", "change_7d_pct", "change_30d_pct", "change_90d_pct", "year", "month",
)
VOLATILITY_COLUMNS = ("rate_date", "rate", "vol_30d", "vol_7d", "annualized_vol", "vol_regime", "log_return")
REAL_RATE_COLUMNS = ("month", "nominal_rate", "real_rate", "inflation_gap", "cpi_index", "inflation_pct")


def staged_rates(quotes: DataFrame, as_of: date = config.DEFAULT_AS_OF) -> DataFrame:
    """Gap-free daily series per feed and pair, up to ``as_of``."""
    return stage_series(quotes, as_of)


def daily_rates(
    quotes: DataFrame,
    as_of: date = config.DEFAULT_AS_OF,
    key: Sequence[str] = config.SERIES_KEY,
    rate_col: str = "rate",
) -> DataFrame:
    """The days of the staged series, each with its series' past, for the trend and volatility marts."""
    obs = observations(quotes, as_of, key, rate_col, with_source=False)
    return days_with_past(obs, as_of, key, rate_col).withColumnRenamed(rate_col, "rate")


def trend_mart(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Rate, 7/30/90-row means, whole-year range, 1/7/30/90-row changes, year and month."""
    df = indicators.rolling_averages(staged, key=key)
    df = indicators.period_changes(df, key=key)
    df = indicators.yearly_low_high(df, key=key)
    df = indicators.calendar_parts(df)
    return df.select(*key, *TREND_COLUMNS)


def volatility_mart(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Rate, 7/30-row volatility, annualised volatility, regime and log return."""
    return indicators.volatility_columns(staged, key=key).select(*key, *VOLATILITY_COLUMNS)


def real_rate_mart(
    staged: DataFrame,
    cpi: DataFrame,
    base_month: date | None = None,
    key: Sequence[str] = config.SERIES_KEY,
) -> DataFrame:
    """Monthly nominal rate, CPI-deflated rate, inflation gap and the CPI columns."""
    return monthly.real_rate_frame(monthly.monthly_average(staged, key), cpi, base_month, key).select(
        *key, *REAL_RATE_COLUMNS
    )


def write_dataset(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of dataset ``name`` under ``root``; return its folder."""
    return versioned.write_version(df, f"{root.rstrip('/')}/{name}")


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of dataset ``name`` under ``root``."""
    return versioned.read_current(spark, f"{root.rstrip('/')}/{name}")


def mart_scan(spark: SparkSession, root: str, name: str, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """The stored mart ``name`` in series order, then by month for the real-rate mart and by date for the others."""
    return read_dataset(spark, root, name).orderBy(*key, "month" if name == "real_rate_mart" else "rate_date")


def _write_daily_marts(days: DataFrame, out_root: str, key: Sequence[str]) -> dict[str, str]:
    """Write the trend and volatility marts of days with their past; return their folders."""
    return {
        "trend_mart": write_dataset(trend_mart(days, key), out_root, "trend_mart"),
        "volatility_mart": write_dataset(volatility_mart(days, key), out_root, "volatility_mart"),
    }


def build_cross_marts(spark: SparkSession, quotes: DataFrame, out_root: str, as_of: date = config.DEFAULT_AS_OF) -> dict[str, str]:
    """Write the staged cross rates and their trend and volatility marts under ``out_root``; return their folders.

    The marts have the columns of the daily-rate marts, with ``php_rate`` as ``rate``.
    """
    key = config.CROSS_SERIES_KEY
    obs = observations(quotes, as_of, key, "php_rate").withColumnRenamed("php_rate", "rate")
    series = with_run_lengths(obs, as_of, key).persist()
    try:
        paths = {"staged_rates": write_dataset(fill_days(series, as_of, key), out_root, "staged_rates")}
        return paths | _write_daily_marts(days_with_past(series, as_of, key), out_root, key)
    finally:
        series.unpersist()


def build_marts(
    spark: SparkSession,
    quotes: DataFrame,
    cpi: DataFrame,
    out_root: str,
    as_of: date = config.DEFAULT_AS_OF,
    base_month: date | None = None,
) -> DataFrame:
    """Rebuild the staged series and the three marts under ``out_root``.

    The loads are sorted out once. Their series is kept in short, as observations
    and how long each holds, and all four datasets are filled from that, so no
    filled day is shuffled. Each dataset lands in a new version folder that replaces
    the previous one only after its write commits. Returns one row per
    dataset with its row count.
    """
    series = with_run_lengths(observations(quotes, as_of), as_of).persist()
    try:
        staged = fill_days(series, as_of)
        paths = {"staged_rates": write_dataset(staged, out_root, "staged_rates")}
        paths |= _write_daily_marts(days_with_past(series, as_of), out_root, config.SERIES_KEY)
        paths["real_rate_mart"] = write_dataset(real_rate_mart(staged, cpi, base_month), out_root, "real_rate_mart")
    finally:
        series.unpersist()
    return dataset_counts(spark, paths)


def dataset_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written dataset with its row count, counted from the stored files."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for name, path in paths.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def trend_volatility_frame(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Trend and volatility columns of every staged day in one pass.

    Equal to joining the two marts on series and date, but no day is
    shuffled for it. Given the days of :func:`daily_rates`, none is sorted
    either. The JVM compiles no method over 8,000 bytes, and the one that
    Spark generates for these columns comes close: a test watches its size.
    """
    df = indicators.rolling_averages(staged, key=key, keep_sums=True)
    df = indicators.period_changes(df, key=key)
    df = indicators.volatility_columns(df, key=key)
    df = indicators.yearly_low_high(df, key=key)
    df = indicators.calendar_parts(df)
    return df.select(*key, *TREND_COLUMNS, *VOLATILITY_COLUMNS[2:])
