"""Plain-Python versions of the alert log, rate history, outages, mismatches and portfolio risk, loop by loop."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

DAY = dt.timedelta(days=1)
AS_OF = dt.date(2026, 12, 31)


def order(load):
    return (load.loaded_at is not None, load.loaded_at or dt.datetime.min, load.load_seq)


def rounded(value: Decimal, places: str) -> Decimal:
    return value.quantize(Decimal(places), ROUND_HALF_UP)


def move_alerts(loads, threshold=Decimal("1.5")):
    """Replay all loads one by one."""
    rates, raised, stands = defaultdict(dict), {}, {}
    for load in sorted((x for x in loads if x.rate > 0), key=order):
        series = (load.feed_id, load.currency_pair)
        own = rates[series]
        own[load.rate_date] = load.rate
        for day in (load.rate_date, load.rate_date + DAY):
            if day in own and day - DAY in own:
                change = (own[day] - own[day - DAY]) / own[day - DAY] * 100
                stands[*series, day] = abs(change) >= threshold
                if stands[*series, day] and (*series, day) not in raised:
                    direction = "weakened" if change > 0 else "strengthened"
                    raised[*series, day] = (load.load_seq, load.loaded_at, own[day], own[day - DAY], rounded(change, "0.0001"), direction)
    return {(*k, *v, stands[k]) for k, v in raised.items()}


def versions(loads):
    by_day = defaultdict(dict)
    for load in sorted((x for x in loads if x.rate > 0), key=order):
        by_day[load.feed_id, load.currency_pair, load.rate_date][load.loaded_at] = (load.rate, load.source)
    out = set()
    for key, shown in by_day.items():
        steps = []
        for at, value in shown.items():
            if not steps or steps[-1][1] != value:
                steps.append((at, value))
        ends = [at for at, _ in steps[1:]] + [None]
        out |= {(*key, i, *value, at, end) for i, ((at, value), end) in enumerate(zip(steps, ends), 1)}
    return out


def feed_quotes(loads):
    newest = {}
    for load in sorted((x for x in loads if x.rate > 0 and x.source != "bsp_table12"), key=order):
        pair = load.currency_pair.strip().upper()
        if len(pair) == 7 and pair.endswith("/PHP") and pair[:3].isascii() and pair[:3].isalpha():
            newest[load.feed_id, pair, load.rate_date] = load.rate
    return newest


def outages(loads, as_of=AS_OF, least=3):
    days = defaultdict(set)
    for feed, pair, day in feed_quotes(loads):
        if day <= as_of:
            days[feed, pair].add(day)
    out = set()
    for series, seen in days.items():
        first, last = min(seen), max(seen)
        dates = [first + i * DAY for i in range((last - first).days + 1)]
        usual = {w for w in range(7) if (own := [d in seen for d in dates if d.weekday() == w]) and 2 * sum(own) >= len(own)}
        missed = []
        for day in [first + i * DAY for i in range((as_of - first).days + 1)] + [None]:
            if day is None or day in seen:
                if len(missed) >= least:
                    out.add((*series, missed[0], missed[-1], len(missed), day is None))
                missed = []
            elif day.weekday() in usual:
                missed.append(day)
    return out


def mismatches(crosses, loads, threshold=Decimal("1.5"), reach=3):
    rates = defaultdict(list)
    for (_, pair, day), rate in feed_quotes(loads).items():
        rates[pair, day].append(rate)
    newest = {}
    for load in sorted((x for x in crosses if x.php_rate > 0), key=order):
        code = load.base_currency.strip().upper()
        if len(code) == 3 and code.isascii() and code.isalpha():
            newest[load.feed_id, code, load.rate_date] = (load.php_rate, load.source)
    out = set()
    for (feed, code, day), (rate, source) in newest.items():
        for other in sorted((day + i * DAY for i in range(-reach, reach + 1)), key=lambda d: (abs(d - day), d)):
            if own := rates.get((f"{code}/PHP", other)):
                middle = median(own)
                if abs(change := (rate - middle) / middle * 100) >= threshold:
                    out.add((feed, code, day, rate, source, other, middle, len(own), rounded(change, "0.0001")))
                break
    return out


def portfolio_risk(contracts, staged, as_of=AS_OF, horizon=30):
    rates = defaultdict(dict)
    for row in staged:
        rates[row.feed_id, row.currency_pair][row.rate_date] = row.rate
    held = defaultdict(list)
    for c in contracts:
        if c.amount is not None and (c.feed_id, c.currency_pair) in rates:
            held[c.feed_id].append((c.amount, rates[c.feed_id, c.currency_pair]))
    out = {}
    for feed, own in held.items():
        first, losses = max(min(r) for _, r in own), []
        for i in range(horizon, (as_of - first).days + 1):
            day = first + i * DAY
            losses.append(-sum(float(a * r[as_of]) * (float(r[day]) / float(r[day - horizon * DAY]) - 1) for a, r in own))
        losses.sort(reverse=True)
        value = rounded(sum(a * r[as_of] for a, r in own), "0.01")
        out[feed] = (len(own), value, len(losses), losses[math.ceil(len(losses) / 20) - 1] if losses else None, losses[0] if losses else None)
    return out


def consensus(loads, as_of=AS_OF, rounds=10):
    """The rates and final weights, with a search over each day's other quotes."""
    days = defaultdict(dict)
    for (feed, pair, day), rate in feed_quotes(loads).items():
        if day <= as_of:
            days[pair, day][feed] = rate
    weights = defaultdict(lambda: 1)

    def middle(own):
        held, half = 0, sum(weights[f] for f in own) / 2
        for feed, rate in sorted(own.items(), key=lambda x: x[1]):
            held += weights[feed]
            if held >= half:
                return rate

    for _ in range(rounds):
        errors = defaultdict(list)
        for own in days.values():
            if len(own) >= 3:
                for feed, rate in own.items():
                    m = middle({f: r for f, r in own.items() if f != feed})
                    errors[feed].append(abs(float(rate) - float(m)) / float(m))
        weights.update({f: max(1, math.floor(1 / (median(e) + 0.0001) + 0.5)) for f, e in errors.items()})
    return {(*k, middle(own), len(own)) for k, own in days.items()}, {f: weights[f] for own in days.values() for f in own}
