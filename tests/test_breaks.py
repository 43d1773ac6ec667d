"""The search for level breaks against a plain loop, over made-up feeds."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from ratewise import schemas
from ratewise.operators import breaks
from tests.plain_history import feed_quotes, rounded


def plain_breaks(loads, length, least_pct, errors):
    by_day, series = defaultdict(list), defaultdict(list)
    quotes = feed_quotes(loads)
    for (_, pair, day), rate in quotes.items():
        by_day[pair, day].append(rate)
    for (feed, pair, day), rate in sorted(quotes.items()):
        if len(by_day[pair, day]) >= 3:
            middle = median(by_day[pair, day])
            pct = rounded((rate - middle) * 100 / middle, "0.0001")
            series[feed, pair].append((day, int(max(-10, min(10, pct)) * 10000)))
    out = set()
    for key, days in series.items():
        found = {}
        for i in range(length, len(days) - length + 1):
            old, new = ([x for _, x in part] for part in (days[i - length : i], days[i : i + length]))
            step = sum(new) - sum(old)
            spread = sum(length * sum(x * x for x in part) - sum(part) ** 2 for part in (old, new))
            if abs(step) >= least_pct * 10000 * length and step**2 * (length - 1) >= errors**2 * spread:
                found[i] = (abs(step), -i, sum(old), sum(new), step)
        for i, best in found.items():
            if all(other[:2] <= best[:2] for j, other in found.items() if abs(i - j) < length):
                out.add((*key, days[i][0], *(rounded(Decimal(x) / (10000 * length), "0.0001") for x in best[2:])))
    return out


def made_up_quotes(spark, gaps=0):
    """Made-up quotes of six feeds: one moves up for good, one moves for 60 days, one has a mistyped rate."""
    draw, rows = random.Random(3), []
    for day in range(300):
        level = Decimal(50 + day % 40)
        for feed in range(1, 7):
            strayed = 5 if feed == 2 and day >= 120 or feed == 3 and 150 <= day < 210 else 0
            rate = level * (1 + Decimal(strayed + draw.randrange(-10, 11) / 10) / 1000) * (100 if (feed, day) == (4, 80) else 1)
            if draw.random() >= gaps:
                rows.append((len(rows), feed, dt.date(2024, 1, 1) + dt.timedelta(day), "USD/PHP", rate.quantize(Decimal("0.0001")), "board_html", None))
    return spark.createDataFrame(rows, schemas.FX_QUOTES)


def test_breaks_equal_a_plain_search(spark):
    quotes = made_up_quotes(spark, gaps=0.4)
    for settings in ((5, Decimal("0.02"), 2), (30, Decimal("0.2"), 6)):
        expected = plain_breaks(quotes.collect(), *settings)
        assert {tuple(r) for r in breaks.level_breaks(quotes, *settings).collect()} == expected and expected


def test_planted_breaks_are_found_and_quiet_feeds_give_none(spark):
    found = breaks.level_breaks(made_up_quotes(spark)).orderBy("feed_id", "first_day").collect()
    assert [r["feed_id"] for r in found] == [2, 3, 3]
    for row, day in zip(found, (120, 150, 210)):
        assert abs((row["first_day"] - dt.date(2024, 1, 1)).days - day) <= 2
    assert [r["step_pct"] > 0 for r in found] == [True, True, False]
