"""Read the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewise import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may hold wildcards, names anything on the file system that Spark would read it from."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; an absent path reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the raw tables (``fx_quotes``, ``cross_quotes``, ``cpi_readings``,
    ``contracts`` or ``payloads``), with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name])


def fx_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_quotes")


def cross_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cross_quotes")


def cpi_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cpi_readings")


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contracts")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")
