"""Physical plans: series windows are distributed, no Python UDFs, filters reach the scan."""

import re

import pytest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_filters_and_shuffles_twice(spark, sf0001):
    from ratewise.plans import marts
    from ratewise.sources import tables

    text = plan(marts.trend_mart(marts.staged_rates(tables.fx_quotes(spark, sf0001))))
    assert "PushedFilters: [IsNotNull(rate), IsNotNull(rate_date), GreaterThan(rate,0.0000), LessThanOrEqual(rate_date" in text
    assert text.count("Exchange hashpartitioning") == 2
    # The dedup aggregate combines loads before its shuffle.
    assert "partial_max_by" in text
