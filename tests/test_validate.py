"""Validators: whole-table agreement with DuckDB and the small cases of the rules."""

import datetime as dt
from decimal import Decimal

import pytest

from ratewise import schemas
from ratewise.operators import validate


def _fx(spark, rows):
    return spark.createDataFrame(rows, schemas.FX_QUOTES)


def test_fx_rules(spark):
    d = dt.date(2022, 6, 8)
    rows = [
        (1, 1, d, "USD/PHP", Decimal("47.0915"), "bsp_rerb", None),
        (2, 1, d, " usd/php", Decimal("47.0915"), "bsp_rerb", None),
        (3, 1, d, "USD/PHP", Decimal("0"), "bsp_rerb", None),
        (4, 1, d, "USD/PHP", Decimal("-1"), "bsp_rerb", None),
        (5, 1, d, "USDPHP", Decimal("56"), "bsp_rerb", None),
        (6, 1, None, "USDPHP", Decimal("0"), "", None),
    ]
    out = {r.load_seq: r for r in validate.validate_fx_rates(_fx(spark, rows)).collect()}
    assert out[1].accepted and out[1].reasons == []
    assert out[2].accepted and out[2].currency_pair == "USD/PHP"
    assert out[3].reasons == ["bad_rate"] and out[4].reasons == ["bad_rate"]
    assert out[5].reasons == ["bad_pair"]
    assert out[6].reasons == ["missing_date", "bad_pair", "bad_rate", "missing_source"]
    accepted, rejected = validate.split_valid(validate.validate_fx_rates(_fx(spark, rows)))
    assert accepted.count() == 2 and rejected.count() == 4 and "reasons" in rejected.columns


def test_cross_and_cpi_rules(spark):
    d = dt.date(2022, 6, 8)
    cross = spark.createDataFrame(
        [(1, 1, d, "gbp", Decimal("68.4072"), None, None), (2, 1, d, "POUND", Decimal("1"), "x", None),
         (3, 1, d, "FRA", Decimal("0"), "x", None)],
        schemas.CROSS_QUOTES,
    )
    out = {r.load_seq: r for r in validate.validate_cross_rates(cross).collect()}
    assert out[1].accepted and out[1].base_currency == "GBP" and out[1].source == "bsp_table13"
    assert out[2].reasons == ["bad_code"] and out[3].reasons == ["bad_rate"]
    cpi = spark.createDataFrame(
        [(dt.date(2024, 1, 1), Decimal("104.3"), Decimal("3.6"), None, None, 1),
         (dt.date(2024, 2, 1), Decimal("104.9"), None, "psa_revised", None, 2),
         (None, Decimal("0"), Decimal("-1"), "psa_openstat", None, 3)],
        schemas.CPI_READINGS,
    )
    out = {r.load_seq: r for r in validate.validate_cpi(cpi).collect()}
    assert out[1].accepted and out[1].source == "psa_openstat"
    assert out[2].accepted and out[2].inflation_pct is None
    assert out[3].reasons == ["missing_date", "bad_index"]
