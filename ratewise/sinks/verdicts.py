"""Checked rows kept in two folders, accepted and rejected ones apart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.sinks import versioned


def keep_apart(checked: DataFrame, root: str) -> DataFrame:
    """Write validated rows under ``root`` in one pass and return them all as stored.

    Rows go to ``accepted=true`` or, with their reasons, to ``accepted=false``
    of a new version, so that a reader who filters on ``accepted`` opens the
    files of one side only.
    """
    path = versioned.new_version_path(root)
    checked.write.partitionBy("accepted").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(checked.columns)
