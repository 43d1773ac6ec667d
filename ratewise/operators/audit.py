"""Audits of the raw loads and of the staged series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.decimals import round_to
from ratewise.functions.text import is_pair, normalize_code
from ratewise.operators.dedup import load_order, newest_load
from ratewise.operators.monthly import monthly_average
from ratewise.operators.series import stage_series


def correction_log(quotes: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Keys whose valid loads disagree, with the first and last loaded rate.

    Exact repeats (same ``load_seq``) are first combined, map side, into one
    load. A second aggregate per key then orders loads by ``loaded_at`` (NULL
    first) and ``load_seq`` and counts loads and distinct rates; both
    aggregates combine partially before their shuffles.
    """
    k = [*key, "rate_date"]
    loads = (
        quotes.where(F.col("rate") > 0)
        .groupBy(*k, "load_seq")
        .agg(F.first("rate").alias("rate"), F.first("loaded_at").alias("loaded_at"))
    )
    picked = F.struct("rate", "loaded_at")
    order = load_order()
    agg = loads.groupBy(*k).agg(
        F.min_by(picked, order).alias("_first"),
        F.max_by(picked, order).alias("_last"),
        F.count(F.lit(1)).alias("loads"),
        F.countDistinct("rate").alias("distinct_rates"),
    )
    return agg.where(F.col("distinct_rates") >= 2).select(
        *k,
        F.col("_first.rate").alias("first_rate"),
        F.col("_last.rate").alias("last_rate"),
        "loads",
        "distinct_rates",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
    )


def forward_fill_share(staged: DataFrame, key: Sequence[str] = config.SERIES_KEY) -> DataFrame:
    """Per series: staged days, observed and filled days, longest filled run, first and last observed day.

    A running maximum of the last observed day gives every row its distance
    into a filled run; the aggregate that follows groups on the window's own
    partitioning, so it adds no shuffle.
    """
    observed = F.col("source") != F.lit(config.SOURCE_FILLED)
    w = Window.partitionBy(*key).orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    runs = staged.select(
        *key, "rate_date", observed.alias("_observed"),
        F.max(F.when(observed, F.col("rate_date"))).over(w).alias("_last_seen"),
    )
    return runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("_observed")).alias("observed_days"),
        F.count_if(~F.col("_observed")).alias("filled_days"),
        F.coalesce(F.max(F.datediff("rate_date", "_last_seen")), F.lit(0)).cast("long").alias("longest_fill_run"),
        F.min("rate_date").alias("first_date"),
        F.max(F.when(F.col("_observed"), F.col("rate_date"))).alias("last_observed_date"),
    )


def feed_quotes(quotes: DataFrame) -> DataFrame:
    """Each feed's quote for a pair and day, by its newest load: ``feed_id``, ``currency_pair``, ``rate_date``, ``rate``, ``source``.

    Pairs are trimmed and in upper case; monthly averages and rates that are not
    positive are no quotes.
    """
    loads = quotes.where((F.col("rate") > 0) & (F.col("source") != config.SOURCE_MONTHLY_GRID))
    loads = loads.withColumn("currency_pair", normalize_code(F.col("currency_pair"))).where(is_pair(F.col("currency_pair")))
    return newest_load(loads, ["feed_id", "currency_pair", "rate_date"], ["rate", "source"])


def daily_medians(newest: DataFrame) -> DataFrame:
    """The exact median of all feeds' quotes per pair and day, ``median_rate``, and their number, ``feeds``.

    Equal rates are counted together before the shuffle.
    """
    return newest.groupBy("currency_pair", "rate_date").agg(
        F.count("*").alias("feeds"), round_to(F.median("rate").cast("decimal(20,8)"), 5, 14).alias("median_rate")
    )


def quote_outliers(quotes: DataFrame, threshold_pct: Decimal = Decimal("1.5")) -> DataFrame:
    """Quotes at least ``threshold_pct`` percent off the median of all feeds for the same pair and day.

    A lone feed never strays, and of two that disagree both are listed.
    """
    newest = feed_quotes(quotes)
    middle = daily_medians(newest)
    off = (F.col("rate") - F.col("median_rate")) * 100
    strayed = newest.join(middle.where("feeds > 1"), ["currency_pair", "rate_date"]).where(F.abs(off) >= F.col("median_rate") * F.lit(threshold_pct))
    return strayed.select(
        "feed_id", "currency_pair", "rate_date", "rate", "source", "feeds", "median_rate", round_to(off / F.col("median_rate"), 4, 24).alias("deviation_pct")
    )


def cross_rate_mismatches(cross_quotes: DataFrame, quotes: DataFrame, threshold_pct: Decimal = Decimal("1.5"), max_days: int = 3) -> DataFrame:
    """Cross rates at least ``threshold_pct`` percent off the median daily quote of the nearest day.

    The nearest day with a quote is at most ``max_days`` away; of two equally
    near, the earlier counts. Each cross rate asks for all days it may be
    compared with, which makes the search an equality join.
    """
    code = normalize_code(F.col("base_currency"))
    loads = cross_quotes.where(F.col("php_rate") > 0).withColumn("base_currency", code).where(F.col("base_currency").rlike(r"^[A-Z]{3}\z"))
    newest = newest_load(loads, ["feed_id", "base_currency", "rate_date"], ["php_rate", "source"])
    medians = daily_medians(feed_quotes(quotes)).withColumnRenamed("rate_date", "daily_date")
    asked = newest.select(
        "*", F.concat("base_currency", F.lit("/PHP")).alias("currency_pair"),
        F.explode(F.sequence(F.date_sub("rate_date", max_days), F.date_add("rate_date", max_days))).alias("daily_date"),
    )
    answers = asked.join(medians, ["currency_pair", "daily_date"])
    distance = F.struct(F.abs(F.datediff("daily_date", "rate_date")), "daily_date")
    near = answers.groupBy("feed_id", "base_currency", "rate_date", "php_rate", "source").agg(F.min_by(F.struct("daily_date", "median_rate", "feeds"), distance).alias("_n"))
    found = near.select("feed_id", "base_currency", "rate_date", "php_rate", "source", "_n.*")
    off = (F.col("php_rate") - F.col("median_rate")) * 100
    strayed = found.where(F.abs(off) >= F.col("median_rate") * F.lit(threshold_pct))
    return strayed.withColumn("deviation_pct", round_to(off / F.col("median_rate"), 4, 24))


def feed_outages(quotes: DataFrame, as_of: date = config.DEFAULT_AS_OF, min_days: int = 3) -> DataFrame:
    """Stretches without a quote on at least ``min_days`` days on which the feed normally publishes the pair.

    A weekday is a publishing day of a series if at least half of its dates
    between first and last quote have one. Every stretch between two quotes, and
    from the last to ``as_of``, is one row, so a series needs one pass.
    """
    series = ["feed_id", "currency_pair"]
    seen = feed_quotes(quotes).where(F.col("rate_date") <= F.lit(as_of)).select(*series, "rate_date")
    whole = Window.partitionBy(*series)
    first, last = F.min("rate_date").over(whole), F.max("rate_date").over(whole)

    def publishes(day: int) -> Column:
        # Dates on this weekday from the first quote to the last.
        ahead = F.pmod(F.lit(day) - F.weekday(first), F.lit(7))
        dates = F.floor((F.datediff(last, first) - ahead) / 7) + 1
        return (dates > 0) & (2 * F.count_if(F.weekday("rate_date") == day).over(whole) >= dates)

    after = F.lead("rate_date").over(whole.orderBy("rate_date"))
    gaps = seen.select(*series, F.date_add("rate_date", 1).alias("start"), after.alias("next"), F.array(*[publishes(d) for d in range(7)]).alias("usual"))
    gaps = gaps.withColumn("end", F.coalesce(F.date_sub("next", 1), F.lit(as_of))).where(F.datediff("end", "start") >= min_days - 1)
    missed = gaps.withColumn("missed", F.filter(F.sequence("start", "end"), lambda d: F.get(F.col("usual"), F.weekday(d))))
    return missed.where(F.size("missed") >= min_days).select(
        *series, F.get("missed", F.lit(0)).alias("first_missed"), F.element_at("missed", -1).alias("last_missed"),
        F.size("missed").cast("long").alias("missed_days"), F.col("next").isNull().alias("ongoing"),
    )


def restated_months(
    quotes: DataFrame,
    reported_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
    key: Sequence[str] = config.SERIES_KEY,
) -> DataFrame:
    """Months whose average rate is no longer what a report made at ``reported_at`` said.

    Both averages cover the days before the report. ``reported_avg`` knows
    only loads from before ``reported_at`` (a load without a time counts as
    known); it is NULL where the month had no average then. The two states are
    staged side by side in one pass over the loads.
    """
    as_of = reported_at.astimezone(timezone.utc).date() - timedelta(days=1)
    known = F.col("loaded_at").isNull() | (F.col("loaded_at") < F.lit(reported_at))
    states = quotes.withColumn("_then", F.explode(F.when(known, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    averages = monthly_average(stage_series(states, as_of, [*key, "_then"]), [*key, "_then"])
    months = averages.groupBy(*key, "month").agg(
        F.max(F.when(F.col("_then"), F.col("avg_rate"))).alias("reported_avg"), F.max(F.when(~F.col("_then"), F.col("avg_rate"))).alias("current_avg")
    )
    change = (F.col("current_avg") - F.col("reported_avg")) * 100 / F.col("reported_avg")
    return months.where(~F.col("reported_avg").eqNullSafe(F.col("current_avg"))).withColumn("change_pct", round_to(change, 4, 18))
