"""Declared schemas of the raw tables, landed payloads and contracts."""

from pyspark.sql import types as T

RATE = T.DecimalType(12, 4)
CPI_INDEX = T.DecimalType(10, 4)
INFLATION = T.DecimalType(8, 4)
AMOUNT = T.DecimalType(18, 2)
CHANGE = T.DecimalType(18, 4)
MONTH_MEAN = T.DecimalType(16, 8)
MONEY = T.DecimalType(30, 2)

FX_QUOTES = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("rate", RATE),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CROSS_QUOTES = T.StructType([
    T.StructField("load_seq", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("php_rate", RATE),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CPI_READINGS = T.StructType([
    T.StructField("period_date", T.DateType()),
    T.StructField("cpi_index", CPI_INDEX),
    T.StructField("inflation_pct", INFLATION),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_seq", T.LongType()),
])

FOREIGN_CPI_READINGS = T.StructType([
    T.StructField("period_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("cpi_index", CPI_INDEX),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_seq", T.LongType()),
])

CONTRACTS = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("amount", AMOUNT),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "fx_quotes": FX_QUOTES,
    "cross_quotes": CROSS_QUOTES,
    "cpi_readings": CPI_READINGS,
    "foreign_cpi_readings": FOREIGN_CPI_READINGS,
    "contracts": CONTRACTS,
    "payloads": PAYLOADS,
}

# Keyed tables built by the merges.
FX_RATES = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("rate", RATE),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_seq", T.LongType()),
])

CROSS_RATES = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("php_rate", RATE),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("load_seq", T.LongType()),
])

CPI_TABLE = T.StructType([
    T.StructField("period_date", T.DateType()),
    T.StructField("cpi_index", CPI_INDEX),
    T.StructField("inflation_pct", INFLATION),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
