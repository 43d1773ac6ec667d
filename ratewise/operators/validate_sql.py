"""DuckDB statements of the validators, used by the tests."""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _reasons(*rules: tuple[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, true) THEN '{name}' END" for name, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_PAIR = "upper(" + _TRIM.format(c="currency_pair") + ")"
_CODE = "upper(" + _TRIM.format(c="base_currency") + ")"

VALIDATE_FX_RATES_SQL = f"""
SELECT load_seq, feed_id, rate_date, currency_pair, rate, source, loaded_at, len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT load_seq, feed_id, rate_date, {_PAIR} AS currency_pair, rate, source, loaded_at,
         {_reasons(("missing_date", "rate_date IS NULL"),
                   ("bad_pair", f"NOT regexp_full_match({_PAIR}, '[A-Z]{{3}}/PHP')"),
                   ("bad_rate", "NOT (round(rate, 4) > 0 AND round(rate, 4) < 100000000)"),
                   ("missing_source", "source IS NULL OR source = ''"))} AS reasons
  FROM fx_quotes)"""

VALIDATE_CROSS_RATES_SQL = f"""
SELECT load_seq, feed_id, rate_date, base_currency, php_rate, source, loaded_at, len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT load_seq, feed_id, rate_date, {_CODE} AS base_currency, php_rate,
         coalesce(source, 'bsp_table13') AS source, loaded_at,
         {_reasons(("missing_date", "rate_date IS NULL"),
                   ("bad_code", f"length({_CODE}) <> 3"),
                   ("bad_rate", "NOT (round(php_rate, 4) > 0)"))} AS reasons
  FROM cross_quotes)"""

VALIDATE_CPI_SQL = f"""
SELECT period_date, cpi_index, inflation_pct, source, loaded_at, load_seq, len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT period_date, cpi_index, inflation_pct, coalesce(source, 'psa_openstat') AS source, loaded_at, load_seq,
         {_reasons(("missing_date", "period_date IS NULL"), ("bad_index", "NOT (cpi_index > 0)"))} AS reasons
  FROM cpi_readings)"""
