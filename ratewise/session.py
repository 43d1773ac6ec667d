"""Session setup and the shared work folder of jobs.

Jobs that write datasets, checkpoints or merged tables put them under the
folder that the cluster names in ``spark.checkpoint.dir``, which must be on
shared storage. Only in a local run, where one machine does all the work, is a
fresh local folder created and set when it is unset.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ratewise", **conf: str) -> SparkSession:
    """A session with the settings the operators expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; the session time zone is
    UTC because all stored timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only in a local run with none configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return str(current)
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="ratewise-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return str(spark.sparkContext.getCheckpointDir() or configured)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ratewise-runs/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
