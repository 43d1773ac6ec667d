"""Changes in the layout of publishers' rate pages.

Extraction finds its cells by their place in a row. When a publisher adds,
drops or moves a column, it reads other cells, and may do so without an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.layout import page_layout
from ratewise.functions.text import normalize_code, utc_date
from ratewise.sources.pages import html_payloads

#: The layouts from which extraction reads the right cells. On daily pages it skips the first row, which must hold titles.
READABLE = {
    "daily_html": r"^[^,:]*:date, [^,:]*:number",
    "monthly_html": r"^([^,:]*:)?year(, ([^,:]*:)?number){12}",
    "cross_html": r"^([^,:]*:)?code, ([^,:]*:)?number",
}


def page_layout_drift(payloads: DataFrame, silent_days: int = 3) -> DataFrame:
    """One row for each time that a feed's pages of one kind and pair took on another layout.

    ``payload_id`` is the first page of the new layout, ``first_day`` and
    ``last_day`` (by UTC fetch time) and ``days`` tell how long it held, and
    ``ongoing`` whether the newest page still has it. ``seen_before`` marks the
    return of an earlier layout. ``readable`` tells whether extraction still finds
    its cells.

    A page without data rows is normally a passing error and is left out. Once
    there is nothing else for ``silent_days`` days on end, the table itself is gone:
    that is reported with a NULL ``new_layout``.

    Pages are reduced to one row per day and layout before the shuffle, so that a
    series has few rows however many pages it has.
    """
    series = ["feed_id", "kind", "currency_pair"]
    pages = html_payloads(payloads).select(
        "feed_id", "kind", normalize_code(F.col("currency_pair")).alias("currency_pair"), utc_date(F.col("fetched_at")).alias("day"),
        F.struct("fetched_at", "payload_id").alias("page"), page_layout(F.col("body")).alias("layout"),
    )
    days = pages.groupBy(*series, "day", "layout").agg(F.min("page").alias("page"))
    in_order = Window.partitionBy(*series).orderBy("page")

    # Days without a table since the last page with one.
    days = days.withColumn("_tables", F.count("layout").over(in_order))
    silent = F.count_if(F.col("layout").isNull()).over(Window.partitionBy(*series, "_tables"))
    days = days.withColumn("_silent", silent).where(F.col("layout").isNotNull() | (F.col("_silent") >= silent_days))

    before = F.lag("layout").over(in_order)
    changed = (F.row_number().over(in_order) > 1) & ~F.col("layout").eqNullSafe(before)
    earlier = F.row_number().over(Window.partitionBy(*series, "layout").orderBy("page")) > 1
    days = days.select("*", before.alias("_before"), changed.cast("int").alias("_changed"), earlier.alias("_earlier"))
    days = days.withColumn("_stretch", F.sum("_changed").over(in_order))
    days = days.withColumn("_last", F.max("_stretch").over(Window.partitionBy(*series)))
    stretches = days.where("_stretch > 0").groupBy(*series, "_stretch", "_last", "layout").agg(
        F.min_by(F.struct("_before", "_earlier", "page.payload_id"), "page").alias("_first"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.countDistinct("day").alias("days"),
    )
    readable = F.coalesce(*[F.when(F.col("kind") == kind, F.col("layout").rlike(form)) for kind, form in READABLE.items()], F.lit(False))
    return stretches.select(
        *series, "_first.payload_id", "first_day", "last_day", "days", (F.col("_stretch") == F.col("_last")).alias("ongoing"),
        F.col("_first._before").alias("old_layout"), F.col("layout").alias("new_layout"),
        F.col("_first._earlier").alias("seen_before"), readable.alias("readable"),
    )
