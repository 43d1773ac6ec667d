"""The layout of an HTML page's rate table as a Spark column.

A layout lists the columns of the table, each with its title, if the table has a
row of titles, and with what it holds: ``date:date, rate:number``, or ``date, number``
without titles. It says nothing of the values, so it stays the same from day to day
until the publisher changes the page.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from itertools import zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.html import table_cells

# The code travels with each job, so that workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cells that stand for a missing value.
_MISSING = re.compile(r"(?:-+|n/?a|nan|inf|x)?", re.I)
_HOLDS = {
    "year": re.compile(r"(?:19|20)\d\d"),
    "number": re.compile(r"[+-]?[\d,]*\.?\d+"),
    "date": re.compile(r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?|[a-z]+ \d\d?, \d{4}", re.I),
    "code": re.compile(r"[a-z]{3}", re.I),
}
_WORDS = ("code", "text", "heading")


def _holds(heading: bool, text: str) -> str | None:
    """What a cell holds; None if its value is missing. Extraction does not read ``th`` cells, so they are headings."""
    if heading:
        return "heading"
    text = text.strip()
    if _MISSING.fullmatch(text):
        return None
    return next((name for name, form in _HOLDS.items() if form.fullmatch(text)), "text")


def table_layout(page: str) -> str | None:
    """The layout of a page's table rows; None without a row of data.

    Rows with one cell are notes and do not count. A column holds what most of
    its cells hold, and numbers if all its values are missing.
    """
    rows = [row for row in table_cells(page) if len(row) > 1]
    held = [[_holds(*cell) for cell in row] for row in rows]
    titles: list[str] = []
    if held and all(h is None or h in _WORDS for h in held[0]) and any(held[0]):
        titles = [" ".join(re.findall(r"\w+", text.lower())) for _, text in rows[0]]
        held = held[1:]
    if not held:
        return None
    columns = []
    for cells in zip_longest(*held):
        counts = Counter(h for h in cells if h)
        columns.append(min(counts, key=lambda h: (-counts[h], h)) if counts else "number")
    return ", ".join(f"{title}:{column}" if titles else column for title, column in zip_longest(titles, columns, fillvalue=""))


def page_layout(body: Column) -> Column:
    """The layout of each page's table, as ``table_layout`` gives it."""

    @F.arrow_udf("string")
    def layouts(bodies: pa.Array) -> pa.Array:
        return pa.array((None if b is None else table_layout(b) for b in bodies.to_pylist()), pa.string())

    return layouts(body)
