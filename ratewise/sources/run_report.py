"""What became of every record of an ingest run, per payload kind.

Each payload's records are judged by the rules of its extractor and gathered
as small outcomes, never as page text. A record is either extracted or counted
under the first reason against it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.html import page_rows
from ratewise.functions.text import is_pair, normalize_code, parse_date, parse_number, strip
from ratewise.sources import documents
from ratewise.sources.fallback import RUN_KEY
from ratewise.sources.pages import YEAR_PATTERN

EXTRACTED = "extracted"
REASONS = ("bad_pair", "bad_date", "bad_rate")
KINDS = ("daily_html", "monthly_html", "cross_html", "latest_json", "history_json")
PAYLOAD = ("payload_id", "batch_id", "feed_id", "kind", "currency_pair")


def _outcome(pair_ok: Column | None, date_ok: Column | None, rate_ok: Column) -> Column:
    """``extracted``, or the first reason against a record; None stands for a check that its extractor does not make."""
    out = F.when(F.lit(False), F.lit(""))
    for ok, reason in zip((pair_ok, date_ok, rate_ok), REASONS):
        if ok is not None:
            out = out.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
    return out.otherwise(F.lit(EXTRACTED))


def _records(rows: DataFrame, counts: Column, row_no: Column, part: Column, outcome: Column) -> DataFrame:
    """One outcome for each row for which ``counts`` holds; the others keep their payload in the report."""
    record = F.struct(row_no.cast("int").alias("row_no"), part.cast("string").alias("part"), outcome.alias("outcome"))
    return rows.select(*PAYLOAD, F.when(counts, record).alias("record"))


def _page_rows(payloads: DataFrame, kind: str) -> DataFrame:
    pages = payloads.where(F.col("kind") == kind)
    return pages.select(*PAYLOAD, F.posexplode_outer(page_rows(F.col("body"))).alias("row_no", "cells"))


def _daily(payloads: DataFrame) -> DataFrame:
    rows, cells = _page_rows(payloads, "daily_html"), F.col("cells")
    outcome = _outcome(
        is_pair(normalize_code(F.col("currency_pair"))), parse_date(F.get(cells, 0)).isNotNull(), parse_number(F.get(cells, 1)) > 0
    )
    return _records(rows, (F.col("row_no") >= 1) & (F.size(cells) >= 2), F.col("row_no"), F.lit(""), outcome)


def _monthly(payloads: DataFrame, start_year: int) -> DataFrame:
    rows = _page_rows(payloads, "monthly_html")
    first = strip(F.get(F.col("cells"), 0))
    year = F.when(first.rlike(YEAR_PATTERN), first.try_cast("decimal(38,0)"))
    months = F.when(year.between(start_year, 9999), F.slice("cells", 2, 12))
    cells = rows.select(*PAYLOAD, "row_no", F.posexplode_outer(months).alias("month", "cell"))
    filled = ~strip(F.col("cell")).isin("", "-")
    return _records(cells, filled, F.col("row_no"), F.col("month"), _outcome(None, None, parse_number(F.col("cell")) > 0))


def _cross(payloads: DataFrame) -> DataFrame:
    rows, cells = _page_rows(payloads, "cross_html"), F.col("cells")
    listed = (F.size(cells) >= 2) & normalize_code(F.get(cells, 0)).isin(list(config.CROSS_CURRENCIES))
    return _records(rows, listed, F.col("row_no"), F.lit(""), _outcome(None, None, parse_number(F.get(cells, 1)) > 0))


def _latest(payloads: DataFrame) -> DataFrame:
    docs = payloads.where(F.col("kind") == "latest_json").select(*PAYLOAD, documents.parsed_body(payloads).alias("v"))
    v = F.col("v")
    outcome = _outcome(
        is_pair(normalize_code(F.col("currency_pair"))),
        documents._iso_date(documents._field(v, "$.date")).isNotNull(),
        documents._rate(documents._field(v, "$.rates.PHP")).isNotNull(),
    )
    return _records(docs, documents._is_object(v), F.lit(0), F.lit(""), outcome)


def _history(payloads: DataFrame, start_date: date, end_date: date) -> DataFrame:
    docs = payloads.where(F.col("kind") == "history_json").select(*PAYLOAD, documents.parsed_body(payloads).alias("v"))
    v, entry = F.col("v"), F.col("entry")
    rates = documents._field(v, "$.rates")
    entries = F.when(documents._is_object(v) & documents._is_object(rates), F.try_variant_get(v, "$.rates", "map<string,variant>"))
    rows = docs.select(*PAYLOAD, F.explode_outer(entries).alias("day", "entry"))
    rate = F.when(documents._is_object(entry), documents._rate(documents._field(entry, "$.PHP")))
    outcome = _outcome(None, documents._iso_key(F.col("day")).between(F.lit(start_date), F.lit(end_date)), rate.isNotNull())
    return _records(rows, F.col("day").isNotNull(), F.lit(0), F.col("day"), outcome)


def ingest_run_report(
    payloads: DataFrame,
    start_year: int = config.MONTHLY_START_YEAR,
    start_date: date = config.HISTORY_START,
    end_date: date = config.HISTORY_END,
) -> DataFrame:
    """Payloads, extracted, merged and rejected records per ``batch_id`` and ``kind``, with the reasons.

    A payload landed twice counts once. ``merged`` leaves out fallback quotes
    of runs that have a daily-page quote, and history documents, which only a
    backfill merges. ``rejected`` is the sum of the three reasons and of
    ``no_record``, the payloads without any record to judge. Rows after a daily
    page's chosen quote are not judged.
    """
    records = payloads.where(~F.col("kind").isin(*KINDS)).select(*PAYLOAD)
    records = _daily(payloads).unionByName(records, allowMissingColumns=True)
    for more in (_monthly(payloads, start_year), _cross(payloads), _latest(payloads), _history(payloads, start_date, end_date)):
        records = records.unionByName(more)
    # A set holds one payload's records, so it is no longer than one page, and repeats of the payload add nothing to it.
    landed = records.groupBy(*PAYLOAD).agg(F.collect_set("record").alias("records"))
    chosen = F.array_min(F.transform(F.filter("records", lambda r: r["outcome"] == EXTRACTED), lambda r: r["row_no"]))
    judged = F.when(
        (F.col("kind") == "daily_html") & chosen.isNotNull(), F.filter("records", lambda r: r["row_no"] <= chosen)
    ).otherwise(F.col("records"))
    landed = landed.withColumn("records", judged)

    def number(outcome: str) -> Column:
        return F.size(F.filter("records", lambda r: r["outcome"] == outcome)).cast("long")

    counted = landed.select(
        "batch_id", "feed_id", "kind", normalize_code(F.col("currency_pair")).alias("currency_pair"),
        *[number(o).alias(o) for o in (EXTRACTED, *REASONS)], (F.size("records") == 0).cast("long").alias("no_record"),
    )
    answered = F.max((F.col("kind") == "daily_html") & (F.col(EXTRACTED) > 0)).over(Window.partitionBy(*RUN_KEY))
    unmerged = (F.col("kind") == "history_json") | ((F.col("kind") == "latest_json") & answered)
    counted = counted.withColumn("merged", F.when(unmerged, F.lit(0)).otherwise(F.col(EXTRACTED)))
    report = counted.groupBy("batch_id", "kind").agg(
        F.count(F.lit(1)).alias("payloads"), *[F.sum(c).alias(c) for c in (EXTRACTED, "merged", *REASONS, "no_record")]
    )
    rejected = sum((F.col(c) for c in REASONS), F.col("no_record"))
    return report.select("batch_id", "kind", "payloads", EXTRACTED, "merged", rejected.alias("rejected"), *REASONS, "no_record")
