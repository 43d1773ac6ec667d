"""Dataset folders that are replaced only after a successful write.

Each write goes to a new version folder under the dataset root. Spark marks
a folder with ``_SUCCESS`` when its job commits, and readers take the newest
marked version, so a failed or half-written rebuild never replaces the
previous data and a path being read is never overwritten. Old versions stay
until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str) -> str:
    """A fresh, sortable version folder under ``root``."""
    return f"{root.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version of the dataset at ``root``; return its folder."""
    path = new_version_path(root)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The distinct rows of all committed versions at ``root``, for a dataset that grows by one version a run."""
    fs, _ = _fs(spark, root)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{_PREFIX}*/_SUCCESS"))
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[str(s.getPath().getParent().toString()) for s in found]).distinct()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version under ``root``, or None."""
    fs, _ = _fs(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{_PREFIX}*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    versions = sorted(str(status.getPath().getParent().toString()) for status in found)
    return versions[-1]


def read_current(
    spark: SparkSession, root: str, schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The newest committed version at ``root``; empty with ``schema`` when there is none."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
