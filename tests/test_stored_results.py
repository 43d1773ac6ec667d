"""Stored verdicts keep both sides apart, and every stored mart reads back in order."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ratewise import schemas
from ratewise.operators import validate
from ratewise.plans import marts
from ratewise.sinks import verdicts


@pytest.fixture()
def quotes(spark):
    # Quotes made up for the test.
    rows = [(n, feed, dt.date(2024, 3, n), pair, Decimal(rate), "board_json", None)
            for feed in (4, 2) for n, pair, rate in ((2, "EUR/PHP", "60.5"), (1, "EUR/PHP", "61"), (3, "EUR/PHP", "0"), (4, "EURPHP", "62"))]
    return spark.createDataFrame(rows, schemas.FX_QUOTES)


def test_accepted_and_rejected_rows_have_their_own_folders(spark, quotes, scratch):
    checked = validate.validate_fx_rates(quotes)
    kept = verdicts.keep_apart(checked, scratch)
    assert kept.schema.simpleString() == checked.schema.simpleString()
    assert sorted(kept.collect(), key=str) == sorted(checked.collect(), key=str)
    (version,) = os.listdir(scratch)
    rejected = spark.read.parquet(f"{scratch}/{version}/accepted=false").select("load_seq", "reasons").distinct().collect()
    assert sorted(map(tuple, rejected)) == [(3, ["bad_rate"]), (4, ["bad_pair"])]
    assert spark.read.parquet(f"{scratch}/{version}/accepted=true").count() == 4


def test_no_rows_at_all(quotes, scratch):
    assert verdicts.keep_apart(validate.validate_fx_rates(quotes.where("false")), scratch).count() == 0


def test_loads_are_read_once_for_all_marts(spark, quotes, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    loads = quotes.where("currency_pair = 'EUR/PHP'")
    marts.build_marts(spark, loads.mapInArrow(counted, loads.schema), spark.createDataFrame([], schemas.CPI_READINGS), scratch, dt.date(2024, 5, 2))
    assert read.value == loads.count()
