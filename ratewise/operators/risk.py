"""What portfolios of contracts could lose."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.decimals import round_to
from ratewise.operators.series import UNITS, as_rate, days_with_past


def contract_portfolio_risk(contracts: DataFrame, obs: DataFrame, as_of: date = config.DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    """Per feed, the loss on its contracts that past moves over ``horizon_days`` would bring at today's values.

    A scenario is a day for which all series of the portfolio have a staged
    rate, and one ``horizon_days`` earlier. ``loss_95`` is exceeded in at most one of
    twenty scenarios. ``obs`` are the observations behind the staged series. Contracts are
    summed per series and joined to them before the days between are filled, so that the
    filled days are neither sorted nor multiplied.
    """
    key = ["feed_id", "currency_pair"]
    held = contracts.where("amount is not null").groupBy(*key).agg(F.count("*").alias("contracts"), F.sum("amount").alias("amount"))
    # A series has one holding, which can thus be part of its key and reach every day.
    exposed = days_with_past(obs.join(held, key), as_of, [*key, "contracts", "amount"])

    def pesos(units: Column) -> Column:
        return units / F.lit(float(UNITS))

    # Series have every day up to ``as_of``, so an offset in position is a number of days.
    exposed = exposed.select(
        "feed_id", "rate_date", "contracts", "amount", F.get("_units", F.col("_at") - horizon_days).alias("earlier"),
        F.get("_units", "_at").alias("units"), as_rate(F.element_at("_units", -1)).alias("now"),
    )
    value = F.col("amount").cast("decimal(26,2)") * F.col("now")
    moved = value.cast("double") * (pesos(F.col("units")) / pesos(F.col("earlier")) - 1)
    today = F.col("rate_date") == F.lit(as_of)
    days = exposed.groupBy("feed_id", "rate_date").agg(
        (-F.sum(moved)).alias("loss"), F.count("earlier").alias("series"),
        F.sum(F.when(today, value)).alias("value"), F.sum(F.when(today, F.col("contracts"))).alias("contracts"), F.count(F.when(today, 1)).alias("held"),
    )
    feed = Window.partitionBy("feed_id")
    whole = days.withColumn("held", F.max("held").over(feed)).withColumn("loss", F.when(F.col("series") == F.col("held"), F.col("loss")))
    ranked = whole.select("*", F.count("loss").over(feed).alias("scenarios"), F.row_number().over(feed.orderBy(F.desc_nulls_last("loss"))).alias("place"))
    return ranked.groupBy("feed_id").agg(
        F.max("contracts").alias("contracts"), round_to(F.max("value"), 2, 38).alias("value_now"), F.max("scenarios").alias("scenarios"),
        F.max(F.when(F.col("place") == F.ceil(F.col("scenarios") / 20), F.col("loss"))).alias("loss_95"), F.max("loss").alias("worst_loss"),
    )
