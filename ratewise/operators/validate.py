"""Row validation with reasons for every reject.

Each validator keeps one output row per input row, normalises the code
columns first, and adds ``accepted`` and ``reasons`` (an array listing, in a
fixed order, every rule the row breaks). :func:`split_valid` then separates
accepted rows from rejected ones, which keep their reasons for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.text import is_pair, normalize_code


def reasons(*rules: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]))


def _with_verdict(df: DataFrame, columns: list[Column], why: Column) -> DataFrame:
    out = df.select(*columns, why.alias("reasons"))
    return out.select(*[c for c in out.columns if c != "reasons"], (F.size("reasons") == 0).alias("accepted"), "reasons")


def validate_fx_rates(quotes: DataFrame) -> DataFrame:
    """Check daily-quote rows: date present, pair ``XXX/PHP``, rate in (0, 10^8), source present.

    The pair is trimmed and upper-cased first, so `` usd/php`` passes as
    ``USD/PHP``. The rate is checked after rounding to 4 places.
    """
    pair = normalize_code(F.col("currency_pair"))
    rate = F.round(F.col("rate"), 4)
    why = reasons(
        ("missing_date", F.col("rate_date").isNull()),
        ("bad_pair", ~is_pair(pair)),
        ("bad_rate", ~((rate > 0) & (rate < config.MAX_RATE))),
        ("missing_source", F.col("source").isNull() | (F.col("source") == "")),
    )
    cols = [F.col("load_seq"), F.col("feed_id"), F.col("rate_date"), pair.alias("currency_pair"), F.col("rate"),
            F.col("source"), F.col("loaded_at")]
    return _with_verdict(quotes, cols, why)


def validate_cross_rates(quotes: DataFrame, default_source: str = config.SOURCE_CROSS_PAGE) -> DataFrame:
    """Check cross-rate rows: date present, a three-character code, positive rate.

    The code is trimmed and upper-cased first; any three characters pass, so
    ``YEN`` does and ``EURO`` does not. A missing source gets the default.
    """
    code = normalize_code(F.col("base_currency"))
    why = reasons(
        ("missing_date", F.col("rate_date").isNull()),
        ("bad_code", F.length(code) != 3),
        ("bad_rate", ~(F.round(F.col("php_rate"), 4) > 0)),
    )
    cols = [F.col("load_seq"), F.col("feed_id"), F.col("rate_date"), code.alias("base_currency"), F.col("php_rate"),
            F.coalesce(F.col("source"), F.lit(default_source)).alias("source"), F.col("loaded_at")]
    return _with_verdict(quotes, cols, why)


def validate_cpi(cpi: DataFrame, default_source: str = config.SOURCE_CPI_OFFICIAL) -> DataFrame:
    """Check CPI rows: period date present and a positive index; inflation may be NULL or negative."""
    why = reasons(
        ("missing_date", F.col("period_date").isNull()),
        ("bad_index", ~(F.col("cpi_index") > 0)),
    )
    cols = [F.col("period_date"), F.col("cpi_index"), F.col("inflation_pct"),
            F.coalesce(F.col("source"), F.lit(default_source)).alias("source"), F.col("loaded_at"), F.col("load_seq")]
    return _with_verdict(cpi, cols, why)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: accepted rows without the verdict columns, rejected rows with reasons."""
    accepted = checked.where(F.col("accepted")).drop("accepted", "reasons")
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    return accepted, rejected


