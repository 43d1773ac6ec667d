"""DuckDB statements of the merges and raw-table jobs, used by the tests."""

# Newest load per feed, pair (as stored) and date, with no rate check.
UPSERT_FX_RATES_SQL = """
SELECT feed_id, currency_pair, rate_date, rate, source, loaded_at, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, currency_pair, rate_date
                               ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) AS rn
  FROM fx_quotes) WHERE rn = 1"""

UPSERT_CROSS_RATES_SQL = """
SELECT feed_id, base_currency, rate_date, php_rate, source, loaded_at, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, base_currency, rate_date
                               ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) AS rn
  FROM cross_quotes) WHERE rn = 1"""

# Last load's index, inflation and time; first load's source.
UPSERT_CPI_SQL = """
WITH ordered AS (
  SELECT *,
    row_number() OVER (PARTITION BY period_date ORDER BY loaded_at DESC NULLS LAST, load_seq DESC) AS last_rn,
    row_number() OVER (PARTITION BY period_date ORDER BY loaded_at ASC NULLS FIRST, load_seq ASC) AS first_rn
  FROM cpi_readings
)
SELECT l.period_date, l.cpi_index, l.inflation_pct, f.source, l.loaded_at
FROM ordered l JOIN ordered f USING (period_date)
WHERE l.last_rn = 1 AND f.first_rn = 1"""

LATEST_CROSS_RATES_SQL = f"""
WITH stored AS ({UPSERT_CROSS_RATES_SQL})
SELECT feed_id, base_currency, php_rate, rate_date FROM stored
WHERE (feed_id, rate_date) IN (SELECT feed_id, max(rate_date) FROM stored GROUP BY feed_id)"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'fx_quotes' AS table_name, count(*) AS row_count FROM fx_quotes
UNION ALL SELECT 'cross_quotes', count(*) FROM cross_quotes
UNION ALL SELECT 'cpi_readings', count(*) FROM cpi_readings"""

CONFORM_RAW_SQL = """
SELECT 'fx_quotes' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE k) AS rows_kept, count(*) FILTER (WHERE NOT k) AS rows_rejected
FROM (SELECT coalesce(rate_date IS NOT NULL AND currency_pair IS NOT NULL AND rate IS NOT NULL
                      AND source IS NOT NULL AND length(currency_pair) <= 10 AND length(source) <= 50, false) AS k
      FROM fx_quotes)
UNION ALL
SELECT 'cross_quotes', count(*), count(*) FILTER (WHERE k), count(*) FILTER (WHERE NOT k)
FROM (SELECT coalesce(rate_date IS NOT NULL AND base_currency IS NOT NULL AND php_rate IS NOT NULL
                      AND source IS NOT NULL AND length(rtrim(base_currency, ' ')) <= 3, false) AS k
      FROM cross_quotes)
UNION ALL
SELECT 'cpi_readings', count(*), count(*) FILTER (WHERE k), count(*) FILTER (WHERE NOT k)
FROM (SELECT coalesce(period_date IS NOT NULL AND cpi_index IS NOT NULL AND source IS NOT NULL
                      AND length(source) <= 50, false) AS k
      FROM cpi_readings)"""
