"""DuckDB statements of the monthly, report and alert queries, used by the tests.

They build on the staged-series statement and use the defaults of the
queries: as-of date 2026-12-31, base month 2020-01-01, threshold 1.5%.
Rounding is done in integers (ten-thousandths of a peso, millionths for
volatility) so that it is exactly half away from zero.
"""

from ratewise.operators.series_sql import (
    DEDUP_LATEST_SQL,
    STAGED_CTE,
    TREND_MART_SQL,
    VOLATILITY_MART_SQL,
    staged_cte,
)


def _div(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero, for ``den > 0``."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


MONTHLY_CTE = STAGED_CTE + """,
monthly AS (
  SELECT feed_id, currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
         sum(CAST(rate * 10000 AS HUGEINT)) AS s, count(*) AS days
  FROM staged GROUP BY ALL
),
cpi AS (
  SELECT CAST(date_trunc('month', period_date) AS DATE) AS month, cpi_index, inflation_pct
  FROM cpi_readings WHERE source = 'psa_openstat'
)"""

_AVG8 = f"CAST({_div('s * 10000', 'days')} / 100000000.0 AS DECIMAL(16,8))"
_NOMINAL = f"CAST({_div('s', 'days')} / 10000.0 AS DECIMAL(12,4))"
_CPI_U = "CAST(cpi_index * 10000 AS HUGEINT)"
_REAL = f"CASE WHEN cpi_index > 0 THEN CAST({_div('s * 1000000', f'days * {_CPI_U}')} / 10000.0 AS DECIMAL(12,4)) END"
_GAP = (
    f"CASE WHEN cpi_index > 0 THEN CAST({_div(f's * ({_CPI_U} - 1000000)', f'days * {_CPI_U}')}"
    " / 10000.0 AS DECIMAL(12,4)) END"
)

MONTHLY_AVERAGE_SQL = "WITH " + MONTHLY_CTE + f"""
SELECT feed_id, currency_pair, month, {_AVG8} AS avg_rate, CAST(days AS INTEGER) AS days FROM monthly"""

CPI_MONTH_JOIN_SQL = "WITH " + MONTHLY_CTE + f"""
SELECT feed_id, currency_pair, month, {_AVG8} AS avg_rate, cpi_index, inflation_pct
FROM monthly LEFT JOIN cpi USING (month)"""

BASE_MONTH_ANCHOR_SQL = "WITH " + MONTHLY_CTE + f""",
avgs AS (SELECT feed_id, currency_pair, month, {_AVG8} AS avg_rate FROM monthly)
SELECT a.feed_id, a.currency_pair, a.month, a.avg_rate, b.avg_rate AS base_nominal
FROM avgs a JOIN avgs b ON a.feed_id = b.feed_id AND a.currency_pair = b.currency_pair
 AND b.month = DATE '2020-01-01'"""

REAL_RATE_MART_SQL = "WITH " + MONTHLY_CTE + f"""
SELECT feed_id, currency_pair, month, {_NOMINAL} AS nominal_rate, {_REAL} AS real_rate,
       {_GAP} AS inflation_gap, cpi_index, inflation_pct
FROM monthly LEFT JOIN cpi USING (month)"""

CPI_DEFLATE_SQL = "WITH " + MONTHLY_CTE + f"""
SELECT feed_id, currency_pair, month, cpi_index, {_REAL} AS real_rate, {_GAP} AS inflation_gap
FROM monthly LEFT JOIN cpi USING (month)"""

RECENT_REAL_RATES_SQL = "WITH " + MONTHLY_CTE + f""",
mart AS (
  SELECT feed_id, currency_pair, month, {_NOMINAL} AS nominal_rate, {_REAL} AS real_rate,
         {_GAP} AS inflation_gap, inflation_pct,
         dense_rank() OVER (PARTITION BY feed_id, currency_pair ORDER BY month DESC) AS r
  FROM monthly LEFT JOIN cpi USING (month)
)
SELECT feed_id, currency_pair, month, nominal_rate, real_rate, inflation_gap, inflation_pct
FROM mart WHERE r <= 60"""

TREND_VOLATILITY_JOIN_SQL = f"""
WITH t AS ({TREND_MART_SQL}), v AS ({VOLATILITY_MART_SQL})
SELECT t.*, v.vol_30d, v.vol_7d, v.annualized_vol, v.vol_regime, v.log_return
FROM t JOIN v USING (feed_id, currency_pair, rate_date)"""

MONTHLY_SUMMARY_SQL = f"""
WITH j AS ({TREND_VOLATILITY_JOIN_SQL}),
m AS (
  SELECT feed_id, currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month,
         sum(CAST(rate * 10000 AS HUGEINT)) AS s, count(*) AS c, min(rate) AS lo, max(rate) AS hi,
         sum(CAST(CAST(vol_30d AS DECIMAL(18,6)) * 1000000 AS HUGEINT)) AS vs
  FROM j GROUP BY ALL
)
SELECT feed_id, currency_pair, month, CAST({_div('s', 'c')} / 10000.0 AS DECIMAL(12,4)) AS avg_rate,
       lo AS min_rate, hi AS max_rate,
       CAST({_div('vs', 'c')} / 1000000.0 AS DECIMAL(18,6)) AS avg_volatility
FROM m"""

YEAR_RANGE_FILTER_SQL = f"SELECT * FROM ({TREND_MART_SQL}) WHERE year BETWEEN 2020 AND 2026"

LATEST_KPIS_SQL = f"""
SELECT feed_id, currency_pair, rate_date, rate, daily_change_pct, avg_30d, ytd_low, ytd_high, change_30d_pct
FROM ({TREND_MART_SQL}) t
QUALIFY row_number() OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date DESC) = 1"""

RECENT_DAILY_RATES_SQL = f"""
SELECT feed_id, currency_pair, rate_date, rate, avg_7d, avg_30d, ytd_low, ytd_high, daily_change_pct, change_30d_pct
FROM ({TREND_MART_SQL}) t
QUALIFY row_number() OVER (PARTITION BY feed_id, currency_pair ORDER BY rate_date DESC) <= 365"""

_TRIGGERED = "(daily_change_pct IS NOT NULL AND abs(daily_change_pct) >= 1.5)"

LATEST_MOVE_ALERT_SQL = f"""
SELECT feed_id, currency_pair, rate_date, rate, daily_change_pct, {_TRIGGERED} AS triggered,
       CASE WHEN {_TRIGGERED} AND daily_change_pct > 0 THEN 'weakened'
            WHEN {_TRIGGERED} AND daily_change_pct < 0 THEN 'strengthened' END AS direction
FROM ({LATEST_KPIS_SQL}) k"""


def _money(amount: str, price: str) -> str:
    return f"CAST(round({amount} * {price}, 2) AS DECIMAL(30,2))"


DASHBOARD_SNAPSHOT_SQL = f"""
SELECT feed_id, currency_pair, rate_date, rate, daily_change_pct, avg_30d, ytd_low, ytd_high, change_30d_pct,
       {_TRIGGERED} AS triggered,
       CASE WHEN {_TRIGGERED} AND daily_change_pct > 0 THEN 'weakened'
            WHEN {_TRIGGERED} AND daily_change_pct < 0 THEN 'strengthened' END AS direction,
       {_money('CAST(10000.00 AS DECIMAL(18,2))', 'rate')} AS value_now,
       {_money('CAST(10000.00 AS DECIMAL(18,2))', 'avg_30d')} AS value_at_avg_30d,
       {_money('CAST(10000.00 AS DECIMAL(18,2))', 'ytd_low')} AS value_at_ytd_low,
       {_money('CAST(10000.00 AS DECIMAL(18,2))', 'ytd_high')} AS value_at_ytd_high
FROM ({LATEST_KPIS_SQL}) k"""

CONTRACT_VALUATION_SQL = f"""
SELECT c.contract_id, c.feed_id, c.currency_pair, c.amount, k.rate_date,
       {_money('c.amount', 'k.rate')} AS value_now,
       {_money('c.amount', 'k.avg_30d')} AS value_at_avg_30d,
       {_money('c.amount', 'k.ytd_low')} AS value_at_ytd_low,
       {_money('c.amount', 'k.ytd_high')} AS value_at_ytd_high,
       {_money('c.amount', '(k.rate - k.avg_30d)')} AS diff_vs_avg_30d,
       {_money('c.amount', '(k.ytd_high - k.ytd_low)')} AS ytd_swing
FROM contracts c LEFT JOIN ({LATEST_KPIS_SQL}) k USING (feed_id, currency_pair)"""

STAGED_CROSS_RATES_SQL = "WITH " + staged_cte("cross_quotes", "base_currency", "php_rate") + """
SELECT feed_id, base_currency, rate_date, rate AS php_rate, source FROM staged"""

FORWARD_FILL_SHARE_SQL = "WITH " + STAGED_CTE + """,
runs AS (
  SELECT *, max(CASE WHEN source <> 'forward_fill' THEN rate_date END) OVER (
              PARTITION BY feed_id, currency_pair ORDER BY rate_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_seen
  FROM staged
)
SELECT feed_id, currency_pair, count(*) AS days,
       count(*) FILTER (WHERE source <> 'forward_fill') AS observed_days,
       count(*) FILTER (WHERE source = 'forward_fill') AS filled_days,
       CAST(coalesce(max(rate_date - last_seen), 0) AS BIGINT) AS longest_fill_run,
       min(rate_date) AS first_date,
       max(CASE WHEN source <> 'forward_fill' THEN rate_date END) AS last_observed_date
FROM runs GROUP BY feed_id, currency_pair"""

_RAW_UNITS = f"""raw AS (
  SELECT feed_id, currency_pair, rate_date, rate, CAST(rate * 10000 AS HUGEINT) AS u
  FROM ({DEDUP_LATEST_SQL}) d
)"""

ALERT_HISTORY_SQL = f"""
WITH {_RAW_UNITS},
pairs AS (
  SELECT t.feed_id, t.currency_pair, t.rate_date, t.rate AS today_rate, y.rate AS yesterday_rate,
         t.u AS tu, y.u AS yu
  FROM raw t JOIN raw y ON t.feed_id = y.feed_id AND t.currency_pair = y.currency_pair
   AND y.rate_date = t.rate_date - 1
)
SELECT feed_id, currency_pair, rate_date, today_rate, yesterday_rate,
       CAST({_div('(tu - yu) * 1000000', 'yu')} / 10000.0 AS DECIMAL(18,4)) AS change_pct,
       CASE WHEN tu > yu THEN 'weakened' ELSE 'strengthened' END AS direction
FROM pairs WHERE abs(tu - yu) * 1000 >= 15 * yu"""

DAILY_MOVE_ALERT_SQL = f"""
WITH {_RAW_UNITS},
series AS (
  SELECT feed_id, currency_pair,
         max(CASE WHEN rate_date = DATE '2026-12-31' THEN rate END) AS t,
         max(CASE WHEN rate_date = DATE '2026-12-30' THEN rate END) AS y,
         max(CASE WHEN rate_date = DATE '2026-12-31' THEN u END) AS tu,
         max(CASE WHEN rate_date = DATE '2026-12-30' THEN u END) AS yu
  FROM raw GROUP BY feed_id, currency_pair
),
c AS (
  SELECT *, t IS NOT NULL AND y IS NOT NULL AS both_days,
         abs(tu - yu) * 1000 >= 15 * yu AS hit,
         {_div('abs(tu - yu) * 10000', 'yu')} AS c2
  FROM series
)
SELECT feed_id, currency_pair, coalesce(both_days AND hit, false) AS triggered,
       CASE WHEN both_days THEN t END AS today_rate,
       CASE WHEN both_days THEN y END AS yesterday_rate,
       CASE WHEN both_days THEN CAST({_div('(tu - yu) * 1000000', 'yu')} / 10000.0 AS DECIMAL(18,4)) END AS change_pct,
       CASE WHEN NOT both_days THEN 'Insufficient data for alert check.'
            WHEN hit THEN 'ALERT: Peso ' || CASE WHEN tu > yu THEN 'weakened' ELSE 'strengthened' END
                 || ' by ' || printf('%d.%02d', c2 // 100, c2 % 100) || '% today ('
                 || CAST(y AS VARCHAR) || ' -> ' || CAST(t AS VARCHAR) || ')'
            ELSE 'No alert. Daily move: ' || CASE WHEN tu < yu THEN '-' ELSE '+' END
                 || printf('%d.%02d', c2 // 100, c2 % 100) || '%' END AS message
FROM c"""

CORRECTION_LOG_SQL = """
WITH loads AS (
  SELECT DISTINCT feed_id, currency_pair, rate_date, load_seq, rate, loaded_at FROM fx_quotes WHERE rate > 0
),
ordered AS (
  SELECT *, row_number() OVER w AS first_rn, row_number() OVER wd AS last_rn,
         count(*) OVER (PARTITION BY feed_id, currency_pair, rate_date) AS loads,
         count(DISTINCT rate) OVER (PARTITION BY feed_id, currency_pair, rate_date) AS distinct_rates
  FROM loads
  WINDOW w AS (PARTITION BY feed_id, currency_pair, rate_date ORDER BY loaded_at ASC NULLS FIRST, load_seq ASC),
         wd AS (PARTITION BY feed_id, currency_pair, rate_date ORDER BY loaded_at DESC NULLS LAST, load_seq DESC)
)
SELECT f.feed_id, f.currency_pair, f.rate_date, f.rate AS first_rate, l.rate AS last_rate,
       f.loads, f.distinct_rates, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at
FROM ordered f JOIN ordered l USING (feed_id, currency_pair, rate_date)
WHERE f.first_rn = 1 AND l.last_rn = 1 AND f.distinct_rates >= 2"""

# The daily-rate marts' statement, over cross rates under the daily-rate table's names.
CROSS_RATE_MARTS_SQL = f"""
WITH fx_quotes AS (SELECT * RENAME (base_currency AS currency_pair, php_rate AS rate) FROM cross_quotes)
SELECT * RENAME (currency_pair AS base_currency, rate AS php_rate) FROM ({TREND_VOLATILITY_JOIN_SQL})"""

# Real exchange rate from the newest home and foreign price index of each month.
CPI_DIFFERENTIAL_SQL = f"""
WITH home AS (
  SELECT date_trunc('month', period_date) AS month, cpi_index AS home_cpi FROM cpi_readings
  WHERE source = 'psa_openstat' AND cpi_index > 0
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', period_date) ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) = 1
), away AS (
  SELECT upper(trim(currency)) AS code, date_trunc('month', period_date) AS month, cpi_index AS foreign_cpi FROM foreign_cpi_readings
  WHERE cpi_index > 0
  QUALIFY row_number() OVER (PARTITION BY upper(trim(currency)), date_trunc('month', period_date)
    ORDER BY source <> 'flash_estimate' DESC, loaded_at DESC NULLS LAST, load_seq DESC) = 1
)
SELECT feed_id, currency_pair, m.month, avg_rate, foreign_cpi, home_cpi,
       CAST({_div("CAST(CAST(avg_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * CAST(foreign_cpi * 10000 AS HUGEINT)", "CAST(home_cpi * 10000 AS HUGEINT) * 10000")} / 10000.0 AS DECIMAL(12,4)) AS real_rate
FROM ({MONTHLY_AVERAGE_SQL}) m LEFT JOIN home ON home.month = m.month
LEFT JOIN away ON away.month = m.month AND code = upper(trim(split_part(currency_pair, '/', 1)))"""
