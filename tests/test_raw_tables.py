"""Raw-table jobs on absent tables: empty tables with their schemas, zero counts."""

from ratewise import schemas
from ratewise.sinks import conform
from ratewise.sources import tables


def test_conform_keeps_codes_padded_only_at_the_end(spark, sf001, scratch):
    import datetime as dt
    from decimal import Decimal

    d = dt.date(2024, 1, 2)
    rows = [(1, 1, d, "EUR  ", Decimal("61"), "bsp_table13", None), (2, 1, d, " EUR", Decimal("61"), "x", None),
            (3, 1, d, "EURO", Decimal("61"), "x", None), (4, 1, None, "EUR", Decimal("61"), "x", None)]
    checked = conform.conformed("cross_quotes", spark.createDataFrame(rows, schemas.CROSS_QUOTES))
    kept = {r.load_seq: r for r in checked.collect()}
    assert kept[1]._kept and kept[1].base_currency == "EUR"
    assert not kept[2]._kept and not kept[3]._kept and not kept[4]._kept
