"""Hold the raw tables to their declared types, lengths and not-null rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.sinks import versioned
from ratewise.sources.tables import read_table


def _fx_rule() -> Column:
    return (
        F.col("rate_date").isNotNull() & F.col("currency_pair").isNotNull() & F.col("rate").isNotNull()
        & F.col("source").isNotNull() & (F.length("currency_pair") <= 10) & (F.length("source") <= 50)
    )


def _cross_code() -> Column:
    """The code without trailing spaces, as a three-character column stores it."""
    return F.rtrim(F.col("base_currency"))


def _cross_rule() -> Column:
    return (
        F.col("rate_date").isNotNull() & F.col("base_currency").isNotNull() & F.col("php_rate").isNotNull()
        & F.col("source").isNotNull() & (F.length(_cross_code()) <= 3)
    )


def _cpi_rule() -> Column:
    return (
        F.col("period_date").isNotNull() & F.col("cpi_index").isNotNull() & F.col("source").isNotNull()
        & (F.length("source") <= 50)
    )


RULES = {"fx_quotes": _fx_rule, "cross_quotes": _cross_rule, "cpi_readings": _cpi_rule}


def conformed(name: str, rows: DataFrame) -> DataFrame:
    """``rows`` of raw table ``name`` with a ``_kept`` flag, codes stored as declared."""
    out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])
    if name == "cross_quotes":
        out = out.withColumn("base_currency", _cross_code())
    return out.withColumn("_kept", F.coalesce(RULES[name](), F.lit(False)))


def conform_raw(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the kept rows of each raw table under ``out_root`` and count kept and rejected rows.

    An absent table reads as empty with its declared schema, so an empty
    table with that schema is written for it. Returns one row per table.
    """
    frames = []
    for name in RULES:
        checked = conformed(name, read_table(spark, tables_dir, name))
        versioned.write_version(checked.where("_kept").drop("_kept"), f"{out_root.rstrip('/')}/{name}")
        frames.append(checked.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("_kept")).alias("rows_kept"),
            F.count_if(~F.col("_kept")).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_in", "rows_kept", "rows_rejected"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
