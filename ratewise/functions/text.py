"""Parsing of text cells: white space, numbers, dates, pairs and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise import config, schemas

# Characters that count as white space when trimming cell text: ASCII and
# Unicode spaces, including the non-breaking space and the information
# separators that Python's str.strip also removes.
WHITESPACE = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Date layouts of the daily page, tried in this order.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june", "july",
    "august", "september", "october", "november", "december",
)
LONG_PATTERN = r"^(?i)(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})\z"
ISO_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

# A quoted pair: three letters, a slash and the peso.
PAIR_PATTERN = r"^[A-Z]{3}/PHP\z"


def strip(col: Column) -> Column:
    """``col`` without leading and trailing white space."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+\\z", "")


def normalize_code(col: Column) -> Column:
    """Trimmed, upper-cased pair or currency code."""
    return F.upper(strip(col))


def is_pair(col: Column) -> Column:
    """True when ``col`` is three letters A-Z followed by ``/PHP``."""
    return F.coalesce(col.rlike(PAIR_PATTERN), F.lit(False))


def parse_number(col: Column) -> Column:
    """A text cell as ``decimal(12,4)``, or NULL.

    Commas are dropped and outer white space trimmed; what is left must be a
    decimal number. It is rounded once, half away from zero, to 4 places and
    must be below 10^8 in size. Blanks, dashes, ``n/a``, ``nan`` and ``inf``
    give NULL.
    """
    text = strip(F.regexp_replace(col, ",", ""))
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,4)"))
    return F.when(F.abs(exact) < F.lit(config.MAX_RATE), exact.cast(schemas.RATE))


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date ``year-month-day`` if it is a real calendar date, else NULL."""
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year.cast("int") >= 1, text.try_cast("date"))


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    expr = F.lit(None).cast("string")
    for number, month in reversed(list(enumerate(MONTH_NAMES, start=1))):
        expr = F.when(lowered == month, F.lit(str(number))).otherwise(expr)
    return expr


def parse_date(col: Column) -> Column:
    """A mixed-format date cell as a date, or NULL.

    The trimmed text is tried as ``M/D/YYYY``, then ``Month D, YYYY`` (full
    English month name, any case), then ``YYYY-M-D``. Only a real calendar
    date counts.
    """
    text = strip(col)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(text, pattern, idx)

    mdy = F.when(
        text.rlike(MDY_PATTERN),
        _date_from_parts(part(MDY_PATTERN, 3), part(MDY_PATTERN, 1), part(MDY_PATTERN, 2)),
    )
    long_form = F.when(
        text.rlike(LONG_PATTERN),
        _date_from_parts(
            part(LONG_PATTERN, 3), _month_number(part(LONG_PATTERN, 1)), part(LONG_PATTERN, 2)
        ),
    )
    iso = F.when(
        text.rlike(ISO_PATTERN),
        _date_from_parts(part(ISO_PATTERN, 1), part(ISO_PATTERN, 2), part(ISO_PATTERN, 3)),
    )
    return F.coalesce(mdy, long_form, iso)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
