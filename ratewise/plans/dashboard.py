"""The dashboard's headline row per series."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.decimals import money
from ratewise.operators import alerts
from ratewise.operators.reports import KPI_COLUMNS


def dashboard_snapshot(
    kpis: DataFrame,
    amount: str = config.DASHBOARD_AMOUNT,
    threshold_pct: float | None = None,
    key: Sequence[str] = config.SERIES_KEY,
) -> DataFrame:
    """Latest KPIs, the move alert and a notional ``amount`` valued at the KPI rates.

    Computed from the newest row of each series only, so a year-range
    choice on the dashboard never changes it.
    """
    triggered, direction = alerts.move_flags(F.col("daily_change_pct"), threshold_pct)
    notional = F.lit(Decimal(amount)).cast("decimal(18,2)")
    return kpis.select(
        *key,
        *KPI_COLUMNS,
        triggered.alias("triggered"),
        direction.alias("direction"),
        money(notional, F.col("rate")).alias("value_now"),
        money(notional, F.col("avg_30d")).alias("value_at_avg_30d"),
        money(notional, F.col("ytd_low")).alias("value_at_ytd_low"),
        money(notional, F.col("ytd_high")).alias("value_at_ytd_high"),
    )
