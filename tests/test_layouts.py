"""Page layouts and their changes, on made-up pages and over whole tables."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from ratewise import schemas
from ratewise.functions.layout import table_layout
from ratewise.sources import layouts, tables

TITLES = "<tr><th>Date</th><th>Rate</th></tr>"
ROWS = "<tr><td>05/02/2024</td><td>57.1</td></tr><tr><td>May 1, 2024</td><td>-</td></tr>"


def page(rows):
    return f"<html><table>{rows}</table></html>"


@pytest.mark.parametrize(
    "rows, layout",
    [
        (TITLES + ROWS, "date:date, rate:number"),
        (ROWS, "date, number"),
        ("<tr><td>DATE</td><td>Rate&nbsp;</td></tr>" + ROWS, "date:date, rate:number"),
        ("<tr><td>Rates, in pesos</td></tr>" + TITLES + ROWS, "date:date, rate:number"),
        ("<tr><td>2024</td><td></td><td>57</td></tr><tr><td>2023</td><td>n/a</td><td>1,056.20</td></tr>", "year, number, number"),
        ("<tr><td>EUR</td><td>euro area</td><td>61.2</td></tr>", "code, text, number"),
        ("<tr><td>EUR</td><td>61.2</td></tr><tr><td>JPY</td><td>0.4</td></tr>", "code, number"),
        ("<tr><th>05/02/2024</th><td>57.1</td></tr>", "heading, number"),
        (TITLES, None),
        ("", None),
    ],
)
def test_layout_of_a_page(rows, layout):
    assert table_layout(page(rows)) == layout


def test_changes_are_reported_from_their_first_day(spark):
    """A made-up feed that adds a column, has one failed page, drops its titles for a day, and then its table."""
    wide = "<tr><th>Date</th><th>Buying</th><th>Rate</th></tr><tr><td>05/02/2024</td><td>56.9</td><td>57.1</td></tr>"
    days = [TITLES + ROWS, TITLES + ROWS, wide, "", wide, ROWS, wide, "", "", ""]
    start = dt.datetime(2024, 5, 1, 9, tzinfo=dt.timezone.utc)
    rows = [(i, i, 1, "daily_html", "USD/PHP", start + dt.timedelta(i), page(p)) for i, p in enumerate(days)]
    found = layouts.page_layout_drift(spark.createDataFrame(rows + rows[2:4], schemas.PAYLOADS)).orderBy("first_day").collect()
    old, new = "date:date, rate:number", "date:date, buying:number, rate:number"
    assert [(r["payload_id"], r["days"], r["old_layout"], r["new_layout"], r["seen_before"], r["readable"], r["ongoing"]) for r in found] == [
        (2, 2, old, new, False, True, False),
        (5, 1, new, "date, number", False, False, False),
        (6, 1, "date, number", new, True, True, False),
        (7, 3, new, None, False, False, True),
    ]


def test_changes_of_whole_tables(spark, sf001):
    """Each page of these tables either has its kind's titles or none, which a search for ``th`` tells apart."""
    payloads = tables.payloads(spark, sf001)
    series = defaultdict(dict)
    for p in payloads.where("kind = 'daily_html'").collect():
        data = re.search(r"<tr>\s*<td[^>]*>(?!\s*</?td)[^$]*?</td>\s*<td", re.sub(r"(?s)<!--.*?-->|<script.*?</script>", "", p.body), re.I)
        pair = p.currency_pair.strip().upper()
        series[p.feed_id, pair][p.fetched_at, p.payload_id] = bool(re.search("<th", p.body, re.I)) if data else None
    expected = set()
    for key, seen in series.items():
        shown = {}
        for (at, payload), titled in sorted(seen.items()):
            shown.setdefault((at.date(), titled), (payload, titled))
        order = [x for x in shown.values() if x[1] is not None]
        expected |= {(*key, payload) for (_, was), (payload, now) in zip(order, order[1:]) if was != now}
    found = layouts.page_layout_drift(payloads, silent_days=10**6).where("kind = 'daily_html'")
    assert {(r.feed_id, r.currency_pair, r.payload_id) for r in found.collect()} == expected and expected
