"""DuckDB statements of the audits that compare feeds and report states, used by the tests as a second opinion."""

from ratewise.plans.marts_sql import MONTHLY_AVERAGE_SQL

# Quotes 1.5 percent and more off the median of all feeds. Rates are in integer ten-thousandths, medians in half ones.
QUOTE_OUTLIERS_SQL = """
WITH loads AS (
  SELECT * REPLACE (upper(regexp_replace(currency_pair, '^\\s+|\\s+$', '', 'g')) AS currency_pair)
  FROM fx_quotes WHERE rate > 0 AND source <> 'bsp_table12'
), newest AS (
  SELECT * FROM loads WHERE regexp_full_match(currency_pair, '[A-Z]{3}/PHP')
  QUALIFY row_number() OVER (PARTITION BY feed_id, currency_pair, rate_date ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY currency_pair, rate_date ORDER BY rate) AS place,
         count(*) OVER (PARTITION BY currency_pair, rate_date) AS feeds
  FROM newest
), middle AS (
  SELECT currency_pair, rate_date, CAST(min(rate) * 10000 AS HUGEINT) + CAST(max(rate) * 10000 AS HUGEINT) AS m
  FROM ranked WHERE place IN ((feeds + 1) // 2, feeds // 2 + 1) GROUP BY ALL
), compared AS (
  SELECT *, 2 * CAST(rate * 10000 AS HUGEINT) - m AS off FROM ranked JOIN middle USING (currency_pair, rate_date)
)
SELECT feed_id, currency_pair, rate_date, rate, source, feeds, CAST(m / 20000 AS DECIMAL(14,5)) AS median_rate,
       CAST(sign(off) * ((abs(off) * 2000000 + m) // (2 * m)) / 10000 AS DECIMAL(24,4)) AS deviation_pct
FROM compared WHERE abs(off) * 1000 >= 15 * m"""

_CURRENT = MONTHLY_AVERAGE_SQL.replace("2026-12-31", "2024-12-31")
_REPORTED = _CURRENT.replace("FROM fx_quotes", "FROM known")

# Monthly averages up to 2024 that differ from what loads before 2025 gave.
RESTATED_MONTHS_SQL = f"""
WITH known AS (SELECT * FROM fx_quotes WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2025-01-01'),
both_states AS (
  SELECT feed_id, currency_pair, month, r.avg_rate AS reported_avg, c.avg_rate AS current_avg,
         CAST(CAST(c.avg_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) - CAST(CAST(r.avg_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS off, CAST(CAST(r.avg_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS base
  FROM ({_CURRENT}) c LEFT JOIN ({_REPORTED}) r USING (feed_id, currency_pair, month)
)
SELECT feed_id, currency_pair, month, reported_avg, current_avg,
       CAST(sign(off) * ((abs(off) * 2000000 + base) // (2 * base)) / 10000 AS DECIMAL(18,4)) AS change_pct
FROM both_states WHERE reported_avg IS DISTINCT FROM current_avg"""
