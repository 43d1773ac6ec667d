"""Plain-Python versions of the page and document extractors.

They follow the same rules as the Spark code but use the standard library's
HTML parser, ``json`` with exact decimals and ``datetime``, so that the two
can be compared on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]
CROSS = {"EUR", "JPY", "GBP", "SGD", "AUD", "HKD", "CAD", "CNY"}
Q = Decimal("0.0001")


class _Rows(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.tables = 0
        self.row = None
        self.cell = None
        self.raw = 0

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.raw += 1
        elif tag == "table":
            self.tables += 1
        elif tag == "tr" and self.tables:
            self._close_row()
            self.row = []
        elif tag == "td" and self.row is not None:
            self._close_cell()
            self.cell = []
        elif tag == "th" and self.row is not None:
            self._close_cell()

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.raw = max(0, self.raw - 1)
        elif tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table" and self.tables:
            self._close_row()
            self.tables -= 1

    def handle_data(self, data):
        if self.cell is not None and not self.raw:
            self.cell.append(data.strip())


def page_rows(body: str) -> list[list[str]]:
    p = _Rows()
    p.feed(body)
    p.close()
    p._close_row()
    return p.rows


def parse_number(raw):
    if raw is None:
        return None
    s = raw.replace(",", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        v = Decimal(s).quantize(Q, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < 10 ** 8 else None


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse_date(raw):
    if raw is None:
        return None
    s = raw.strip()
    if m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s):
        return _date(m[3], m[1], m[2])
    if m := re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", s):
        if m[1].lower() in MONTHS:
            return _date(m[3], MONTHS.index(m[1].lower()) + 1, m[2])
        return None
    if m := re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s):
        return _date(m[1], m[2], m[3])
    return None


def _pair(p):
    p = (p or "").strip().upper()
    return p if re.fullmatch(r"[A-Z]{3}/PHP", p) else None


def daily_quote(payload) -> tuple | None:
    pair = _pair(payload["currency_pair"])
    if pair is None:
        return None
    for i, cells in enumerate(page_rows(payload["body"]), start=1):
        if i == 1 or len(cells) < 2:
            continue
        d, v = parse_date(cells[0]), parse_number(cells[1])
        if d is not None and v is not None and v > 0:
            return (payload["payload_id"], payload["batch_id"], payload["feed_id"], d, pair, v, "bsp_rerb")
    return None


def grid_rows(payload, start_year=2017) -> list[tuple]:
    out = []
    for i, cells in enumerate(page_rows(payload["body"]), start=1):
        first = cells[0].strip() if cells else ""
        if not re.fullmatch(r"[+-]?[0-9]+", first):
            continue
        y = int(first)
        if not start_year <= y <= 9999:
            continue
        for k, cell in enumerate(cells[1:13], start=1):
            v = parse_number(cell)
            if v is not None and v > 0:
                out.append((payload["payload_id"], i, payload["feed_id"], payload["currency_pair"].upper(),
                            dt.date(y, k, 1), v, "bsp_table12"))
    return out


def cross_rows(payload) -> list[tuple]:
    out = []
    ts = payload["fetched_at"]
    day = (ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts).date()
    for i, cells in enumerate(page_rows(payload["body"]), start=1):
        if len(cells) < 2 or cells[0].strip().upper() not in CROSS:
            continue
        v = parse_number(cells[1])
        if v is not None and v > 0:
            out.append((payload["payload_id"], i, payload["feed_id"], day, cells[0].strip().upper(), v, "bsp_table13"))
    return out


def _load(body):
    try:
        return json.loads(body, parse_float=Decimal, parse_int=Decimal)
    except (ValueError, RecursionError):
        return None


def _json_rate(x):
    if isinstance(x, bool) or not isinstance(x, Decimal):
        return None
    v = x.quantize(Q, rounding=ROUND_HALF_UP)
    return v if 0 < v < 10 ** 8 else None


def _iso(s):
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    return _date(s[:4], s[5:7], s[8:10])


def latest_quote(payload):
    doc = _load(payload["body"])
    if not isinstance(doc, dict):
        return None
    d = _iso(doc.get("date"))
    rates = doc.get("rates")
    v = _json_rate(rates.get("PHP")) if isinstance(rates, dict) else None
    pair = _pair(payload["currency_pair"])
    if d is None or v is None or pair is None:
        return None
    return (payload["payload_id"], payload["batch_id"], payload["feed_id"], d, pair, v, "frankfurter")


def history_rows(payload, start=dt.date(2015, 1, 1), end=dt.date(2026, 12, 31)) -> list[tuple]:
    doc = _load(payload["body"])
    if not isinstance(doc, dict) or not isinstance(doc.get("rates"), dict):
        return []
    out = []
    for key, entry in doc["rates"].items():
        d = _iso(key)
        if d is None or not start <= d <= end or not isinstance(entry, dict):
            continue
        v = _json_rate(entry.get("PHP"))
        if v is not None:
            out.append((payload["payload_id"], payload["feed_id"], (payload["currency_pair"] or "").upper(), d, v,
                        "frankfurter"))
    return out
