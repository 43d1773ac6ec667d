"""Alerts, rate history, outages, mismatches and risk against plain loops over whole tables."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from ratewise import schemas
from ratewise.operators import history
from ratewise.plans import consensus, marts
from ratewise.sources import tables
from tests import plain_history as plain


@pytest.fixture(scope="module")
def loads(spark, sf001):
    return tables.fx_quotes(spark, sf001).collect()


def test_consensus(spark, scratch):
    """Made-up quotes of eight feeds that stray by their own amounts, on days with one quote or more."""
    draw, rows = random.Random(5), []
    for pair in ("USD/PHP", "EUR/PHP"):
        for day in range(150):
            for feed in draw.sample(range(1, 9), draw.randrange(1, 9)):
                rate = Decimal(50 + day % 7) * Decimal(1 + draw.randrange(-feed, feed + 1) / 1000)
                rows.append((len(rows), feed, dt.date(2024, 1, 1) + dt.timedelta(day), pair, rate.quantize(Decimal("0.0001")), "board_html", None))
    quotes = spark.createDataFrame(rows, schemas.FX_QUOTES)
    rates, weights = plain.consensus(quotes.collect())
    found = {tuple(r) for r in consensus.consensus_rates(spark, quotes, scratch).collect()}
    # Errors are binary fractions, so a weight may round the other way.
    assert len(found) == len(rates) and len(found - rates) <= len(rates) / 100
    stored = {r.feed_id: r.weight for r in marts.read_dataset(spark, scratch, "feed_weights").collect()}
    assert stored.keys() == weights.keys() and weights[1] > 2 * weights[8]
    assert all(abs(stored[f] - w) <= 1 for f, w in weights.items())
