"""Pages and documents with markup and JSON that simple patterns get wrong, and the rejects kept of them."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import monthly
from ratewise.session import checkpoint_root
from ratewise.sources import  tables


def payloads(spark, kind, *bodies):
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, 1, 1, kind, "USD/PHP", t, b) for i, b in enumerate(bodies, 1)], schemas.PAYLOADS)


@pytest.mark.parametrize("total, cpi, gap", [("260.8216", "101.7727", "0.1465"), ("232.7418", "114.8447", "0.9704")])
def test_inflation_gap_is_rounded_once(spark, total, cpi, gap):
    row = spark.createDataFrame([(Decimal(total), 31, Decimal(cpi))], "_sum decimal(22,4), days long, cpi_index decimal(10,4)")
    assert row.select(monthly._real_parts(F.lit(True))[1].alias("gap")).first()["gap"] == Decimal(gap)


def test_paths_belong_to_the_file_system_that_spark_reads(spark, sf0001, scratch):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.rates.link./data", f"file://{os.path.abspath(sf0001)}")
    conf.set("fs.defaultFS", "viewfs://rates/")
    try:
        assert tables.fx_quotes(spark, "/data").count() == spark.read.parquet("/data/fx_quotes.parquet").count() > 0
        assert tables.fx_quotes(spark, "/absent").count() == 0
    finally:
        conf.set("fs.defaultFS", before or "file:///")
    assert tables.fx_quotes(spark, f"{os.path.dirname(sf0001)}/sf0.00*").count() > 0


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="share"):
        checkpoint_root(Session())
