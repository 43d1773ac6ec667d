"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    This cuts the lineage: what follows reads the files, also after an
    executor is lost, and an expensive step runs once however often it is used.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
