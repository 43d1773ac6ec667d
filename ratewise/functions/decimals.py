"""Exact decimal arithmetic with half-away-from-zero rounding.

Spark rounds decimals half away from zero (``HALF_UP``), which is what the
marts need. The helpers keep every intermediate result exact, or at a scale
wide enough that one final rounding gives the exactly rounded value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(col: Column, scale: int, precision: int) -> Column:
    """``col`` rounded half away from zero to ``scale`` places, as ``decimal(precision, scale)``."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def pct_change_unrounded(new: Column, old: Column) -> Column:
    """``(new - old) / old * 100`` as a wide decimal; NULL unless ``old > 0``."""
    return F.when(old > 0, (new - old) * F.lit(100) / old)


def money(amount: Column, price: Column) -> Column:
    """``amount * price`` rounded to 2 places as ``decimal(30,2)``; the product is exact."""
    return round_to(amount * price, 2, 30)
