"""DuckDB statements of the series queries, used by the tests as a second opinion.

Each statement reads tables registered as views under their own names
(``fx_quotes``) and uses the default as-of date 2026-12-31. Rates are handled
in integer ten-thousandths so that rounding is exact, as in the Spark code.
"""

def staged_cte(table: str = "fx_quotes", code: str = "currency_pair", rate: str = "rate") -> str:
    """CTEs ``obs``, ``spine``, ``calendar`` and ``staged`` over ``table``.

    ``obs`` is the newest valid load per series and day up to the as-of
    date, ``calendar`` the spine of days joined to it, and ``staged`` the
    gap-free series; the rate column is called ``rate`` throughout.
    """
    return f"""
obs AS (
  SELECT feed_id, {code}, rate_date, {rate} AS rate, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feed_id, {code}, rate_date
      ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) AS rn
    FROM {table} WHERE {rate} > 0 AND rate_date <= DATE '2026-12-31')
  WHERE rn = 1
),
spine AS (
  SELECT feed_id, {code},
         CAST(unnest(generate_series(min(rate_date), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM obs GROUP BY feed_id, {code}
),
calendar AS (
  SELECT s.feed_id, s.{code}, s.rate_date, o.rate, o.source
  FROM spine s LEFT JOIN obs o USING (feed_id, {code}, rate_date)
),
staged AS (
  SELECT feed_id, {code}, rate_date,
         CAST(last_value(rate IGNORE NULLS) OVER (
           PARTITION BY feed_id, {code} ORDER BY rate_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,4)) AS rate,
         CASE WHEN rate IS NULL THEN 'forward_fill' ELSE source END AS source
  FROM calendar
)"""


# Gap-free staged daily-rate series.
STAGED_CTE = staged_cte()

CALENDAR_SPINE_SQL = "WITH " + STAGED_CTE + """
SELECT feed_id, currency_pair, rate_date, rate, source FROM calendar"""

STAGED_RATES_SQL = "WITH " + STAGED_CTE + """
SELECT feed_id, currency_pair, rate_date, rate, source FROM staged"""

# Same rows as the staged series: the fill over the calendar spine.
FORWARD_FILL_SQL = STAGED_RATES_SQL

DEDUP_LATEST_SQL = """
SELECT feed_id, currency_pair, rate_date, rate, source, loaded_at, load_seq FROM (
  SELECT *, row_number() OVER (
    PARTITION BY feed_id, currency_pair, rate_date
    ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) AS rn
  FROM fx_quotes WHERE rate > 0)
WHERE rn = 1"""

VALID_RATE_FILTER_SQL = """
SELECT load_seq, feed_id, rate_date, currency_pair, rate, source, loaded_at
FROM fx_quotes WHERE rate > 0"""

# Staged rows with integer units, row numbers and running sums for the window checks.
UNITS_CTE = STAGED_CTE + """,
units AS (
  SELECT *, CAST(rate * 10000 AS HUGEINT) AS u,
         row_number() OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date) AS n
  FROM staged
)"""


def _mean(n: int) -> str:
    frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
    s = f"sum(u) OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date {frame})"
    c = f"least(n, {n})"
    return f"CAST(((2 * {s} + {c}) // (2 * {c})) / 10000.0 AS DECIMAL(12,4))"


def _change(n: int) -> str:
    lag = f"lag(u, {n}) OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date)"
    num = f"((u - {lag}) * 1000000)"
    q = f"sign({num}) * ((2 * abs({num}) + {lag}) // (2 * {lag}))"
    return f"CASE WHEN {lag} > 0 THEN CAST({q} / 10000.0 AS DECIMAL(18,4)) END"


def _vol_num(n: int) -> str:
    frame = f"OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(least(n, {n}) * sum(u * u) {frame} - sum(u) {frame} * sum(u) {frame})"


def _vol(n: int) -> str:
    return f"(sqrt(CAST({_vol_num(n)} AS DOUBLE)) / (least(n, {n}) * 10000.0))"


ROLLING_AVERAGES_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date,
       {_mean(7)} AS avg_7d, {_mean(30)} AS avg_30d, {_mean(90)} AS avg_90d
FROM units"""

PERIOD_CHANGES_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date,
       {_change(1)} AS daily_change_pct, {_change(7)} AS change_7d_pct,
       {_change(30)} AS change_30d_pct, {_change(90)} AS change_90d_pct
FROM units"""

YEARLY_LOW_HIGH_SQL = "WITH " + STAGED_CTE + """
SELECT feed_id, currency_pair, rate_date,
       min(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date)) AS ytd_low,
       max(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date)) AS ytd_high
FROM staged"""

RUNNING_YTD_RANGE_SQL = "WITH " + STAGED_CTE + """
SELECT feed_id, currency_pair, rate_date,
       min(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date) ORDER BY rate_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_low,
       max(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date) ORDER BY rate_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_high
FROM staged"""

TREND_MART_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date, rate,
       {_mean(7)} AS avg_7d, {_mean(30)} AS avg_30d, {_mean(90)} AS avg_90d,
       min(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date)) AS ytd_low,
       max(rate) OVER (PARTITION BY feed_id, currency_pair, year(rate_date)) AS ytd_high,
       {_change(1)} AS daily_change_pct, {_change(7)} AS change_7d_pct,
       {_change(30)} AS change_30d_pct, {_change(90)} AS change_90d_pct,
       CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month
FROM units"""

_LOG_RETURN = (
    "round(ln(rate / lag(rate) OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date)), 6)"
)

VOLATILITY_MART_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date, rate,
       round({_vol(30)}, 6) AS vol_30d, round({_vol(7)}, 6) AS vol_7d,
       round({_vol(30)} * sqrt(252), 6) AS annualized_vol,
       CASE WHEN {_vol_num(30)} > 22500 * 10000 * least(n, 30) * least(n, 30) THEN 'high'
            WHEN {_vol_num(30)} > 8100 * 10000 * least(n, 30) * least(n, 30) THEN 'moderate'
            ELSE 'low' END AS vol_regime,
       {_LOG_RETURN} AS log_return
FROM units"""

ROLLING_VOLATILITY_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date, round({_vol(7)}, 6) AS vol_7d, round({_vol(30)}, 6) AS vol_30d
FROM units"""

ANNUALIZED_VOLATILITY_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date, round({_vol(30)} * sqrt(252), 6) AS annualized_vol
FROM units"""

LOG_RETURNS_SQL = "WITH " + STAGED_CTE + f"""
SELECT feed_id, currency_pair, rate_date, {_LOG_RETURN} AS log_return FROM staged"""

VOLATILITY_REGIME_SQL = "WITH " + UNITS_CTE + f"""
SELECT feed_id, currency_pair, rate_date,
       CASE WHEN {_vol_num(30)} > 22500 * 10000 * least(n, 30) * least(n, 30) THEN 'high'
            WHEN {_vol_num(30)} > 8100 * 10000 * least(n, 30) * least(n, 30) THEN 'moderate'
            ELSE 'low' END AS vol_regime
FROM units"""
