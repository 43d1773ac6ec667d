"""The run report agrees with a plain-Python judgement of every payload, and the scheduled run with its parts."""

import os

import pytest
from ratewise.plans import  marts
from ratewise.sources import run_report, tables
from tests import plain_parsers as ref


def _candidates(p):
    """Number of extracted records, and the reason against each other candidate."""
    kind, reasons = p["kind"], []
    if kind == "daily_html":
        for row in ref.page_rows(p["body"])[1:]:
            if len(row) < 2:
                continue
            value = ref.parse_number(row[1])
            if ref._pair(p["currency_pair"]) is None:
                reasons.append("bad_pair")
            elif ref.parse_date(row[0]) is None:
                reasons.append("bad_date")
            elif value is None or value <= 0:
                reasons.append("bad_rate")
            else:
                return 1, reasons
        return 0, reasons
    if kind == "monthly_html":
        good = len(ref.grid_rows(p))
        cells = [
            c for row in ref.page_rows(p["body"])
            if row and row[0].strip().isascii() and row[0].strip().lstrip("+-").isdigit() and 2017 <= int(row[0]) <= 9999
            for c in row[1:13] if c.strip() not in ("", "-")
        ]
        return good, ["bad_rate"] * (len(cells) - good)
    if kind == "cross_html":
        good = len(ref.cross_rows(p))
        listed = [r for r in ref.page_rows(p["body"]) if len(r) >= 2 and r[0].strip().upper() in run_report.config.CROSS_CURRENCIES]
        return good, ["bad_rate"] * (len(listed) - good)
    body = ref._load(p["body"])
    if not isinstance(body, dict):
        return 0, []
    rates = body.get("rates")
    if kind == "latest_json":
        if ref.latest_quote(p):
            return 1, []
        if ref._pair(p["currency_pair"]) is None:
            return 0, ["bad_pair"]
        return 0, ["bad_date" if ref._iso(body.get("date")) is None else "bad_rate"]
    good = {r[3] for r in ref.history_rows(p)}
    for day in rates if isinstance(rates, dict) else ():
        at = ref._iso(day)
        if at is None or not 2015 <= at.year <= 2026:
            reasons.append("bad_date")
        elif at not in good:
            reasons.append("bad_rate")
    return len(good), reasons


def test_payload_of_another_kind_is_reported(spark):
    rows = [(1, 7, 1, "notice", None, None, "x"), (1, 7, 1, "notice", None, None, "x")]
    payloads = spark.createDataFrame(rows, "payload_id long, batch_id long, feed_id long, kind string, currency_pair string, fetched_at timestamp, body string")
    assert [tuple(r) for r in run_report.ingest_run_report(payloads).collect()] == [(7, "notice", 1, 0, 0, 1, 0, 0, 0, 1)]
