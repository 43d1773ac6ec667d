"""Default parameters shared by the operators.

Every default can be overridden by a keyword argument of the operator that
uses it. Dates are passed in explicitly so that results repeat.
"""

from datetime import date

# Last day of every staged series unless a caller passes another one.
DEFAULT_AS_OF = date(2026, 12, 31)

# Series key of the daily-rate table and of the cross-rate table.
SERIES_KEY = ("feed_id", "currency_pair")
CROSS_SERIES_KEY = ("feed_id", "base_currency")

# Trailing window lengths, in rows of the gap-free daily series.
AVERAGE_WINDOWS = (7, 30, 90)
CHANGE_LAGS = (1, 7, 30, 90)
VOLATILITY_WINDOWS = (7, 30)

# Volatility regime limits, in pesos of 30-row standard deviation.
HIGH_VOLATILITY = 1.5
MODERATE_VOLATILITY = 0.9
# Trading days a year used to annualise volatility.
ANNUALIZATION_DAYS = 252

# Daily move alert threshold, in percent.
ALERT_THRESHOLD_PCT = 1.5

# First grid year kept from monthly-average pages.
MONTHLY_START_YEAR = 2017

# Default range of the history backfill, inclusive.
HISTORY_START = date(2015, 1, 1)
HISTORY_END = date(2026, 12, 31)

# Cross-rate currencies listed on the cross-rate page, in page order.
CROSS_CURRENCIES = ("EUR", "JPY", "GBP", "SGD", "AUD", "HKD", "CAD", "CNY")

# Pairs accepted by the staged-pair data check.
ALLOWED_PAIRS = (
    "USD/PHP", "EUR/PHP", "JPY/PHP", "GBP/PHP", "SGD/PHP",
    "AUD/PHP", "HKD/PHP", "CAD/PHP", "CNY/PHP",
)

# Volatility regimes accepted by the regime data check.
REGIMES = ("low", "moderate", "high")

# Source labels written by the extractors and the gap fill.
SOURCE_DAILY_PAGE = "bsp_rerb"
SOURCE_MONTHLY_GRID = "bsp_table12"
SOURCE_CROSS_PAGE = "bsp_table13"
SOURCE_JSON = "frankfurter"
SOURCE_FILLED = "forward_fill"
SOURCE_CPI_OFFICIAL = "psa_openstat"
SOURCE_CPI_ESTIMATE = "flash_estimate"

# Upper bound (exclusive) on any rate after rounding; decimal(12,4) holds less.
MAX_RATE = 10 ** 8

# Default dashboard notional and recent-row counts of the report.
DASHBOARD_AMOUNT = "10000.00"
RECENT_DAILY_ROWS = 365
RECENT_MONTHS = 60
