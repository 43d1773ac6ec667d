"""Row filters on raw loads and finished marts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import config


def valid_rate_filter(
    quotes: DataFrame,
    pairs: Iterable[str] | None = None,
    rate_col: str = "rate",
    pair_col: str = "currency_pair",
) -> DataFrame:
    """Rows whose rate is positive, and whose pair is in ``pairs`` when given.

    Pairs compare exactly as stored. Rows pass unchanged, repeats included,
    because this filter runs before deduplication: a newer load with a zero
    rate must never hide an older valid one.
    """
    out = quotes.where(F.col(rate_col) > 0)
    if pairs is not None:
        out = out.where(F.col(pair_col).isin(list(pairs)))
    return out


def year_range_filter(mart: DataFrame, lo: int = 2020, hi: int | None = None) -> DataFrame:
    """Mart rows whose ``rate_date`` falls in years ``lo`` to ``hi`` inclusive.

    The bounds are dates rather than ``year(...)`` so that they reach the
    Parquet scan of a stored mart. Apply it after the windows, so that the
    first days of the range still average and compare with earlier history.
    """
    hi = config.DEFAULT_AS_OF.year if hi is None else hi
    return mart.where(
        (F.col("rate_date") >= F.lit(date(lo, 1, 1))) & (F.col("rate_date") <= F.lit(date(hi, 12, 31)))
    )
