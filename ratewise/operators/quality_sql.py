"""DuckDB statements of the data checks and the mart build, used by the tests.

They restate what correct marts give: no NULLs in declared columns, unique
days per series, the real-rate mart repeating a month once for every
series-month with two official CPI rows, and staged pairs outside the
allowed list.
"""

from ratewise.operators.series_sql import STAGED_CTE

_NOT_NULL = [
    ("staged_rates", c) for c in ("rate_date", "currency_pair", "rate", "source")
] + [("trend_mart", c) for c in ("rate_date", "rate", "avg_30d", "ytd_low", "ytd_high")] + [
    ("volatility_mart", "rate_date"), ("volatility_mart", "vol_regime"),
    ("real_rate_mart", "month"), ("real_rate_mart", "nominal_rate"),
]

CHECK_NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, CAST(0 AS BIGINT) AS failures"
    for t, c in _NOT_NULL
)

_DOUBLE_CPI = """
(WITH """ + STAGED_CTE + """,
 months AS (SELECT DISTINCT feed_id, currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month FROM staged),
 twice AS (SELECT CAST(date_trunc('month', period_date) AS DATE) AS month FROM cpi_readings
           WHERE source = 'psa_openstat' GROUP BY 1 HAVING count(*) > 1)
 SELECT count(*) FROM months JOIN twice USING (month))"""

CHECK_UNIQUE_SQL = f"""
SELECT 'staged_rates' AS table_name, 'rate_date' AS column_name, 'unique' AS check_name, CAST(0 AS BIGINT) AS failures
UNION ALL SELECT 'trend_mart', 'rate_date', 'unique', CAST(0 AS BIGINT)
UNION ALL SELECT 'volatility_mart', 'rate_date', 'unique', CAST(0 AS BIGINT)
UNION ALL SELECT 'real_rate_mart', 'month', 'unique', CAST({_DOUBLE_CPI} AS BIGINT)"""

_ALLOWED = "('USD/PHP','EUR/PHP','JPY/PHP','GBP/PHP','SGD/PHP','AUD/PHP','HKD/PHP','CAD/PHP','CNY/PHP')"

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {STAGED_CTE}
SELECT 'staged_rates' AS table_name, 'currency_pair' AS column_name, 'accepted_values' AS check_name,
       count(DISTINCT currency_pair) FILTER (WHERE currency_pair NOT IN {_ALLOWED}) AS failures
FROM staged
UNION ALL SELECT 'volatility_mart', 'vol_regime', 'accepted_values', CAST(0 AS BIGINT)"""

MART_QUALITY_CHECKS_SQL = f"""
{CHECK_NOT_NULL_SQL}
UNION ALL {CHECK_UNIQUE_SQL}
UNION ALL ({CHECK_ACCEPTED_VALUES_SQL})"""

BUILD_MARTS_SQL = f"""
WITH {STAGED_CTE},
n AS (SELECT count(*) AS c FROM staged),
months AS (SELECT feed_id, currency_pair, CAST(date_trunc('month', rate_date) AS DATE) AS month FROM staged GROUP BY ALL),
cpi AS (SELECT CAST(date_trunc('month', period_date) AS DATE) AS month FROM cpi_readings WHERE source = 'psa_openstat')
SELECT 'staged_rates' AS dataset, c AS row_count FROM n
UNION ALL SELECT 'trend_mart', c FROM n
UNION ALL SELECT 'volatility_mart', c FROM n
UNION ALL SELECT 'real_rate_mart', (SELECT count(*) FROM months LEFT JOIN cpi USING (month))"""
