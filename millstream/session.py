"""Session helpers: a tuned SparkSession for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled.

    On a cluster, pass the master and size ``shuffle_partitions`` so that a
    shuffle partition holds roughly 128-256 MB of the input.
    """
    builder = SparkSession.builder.master(master).appName("millstream")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Folder for streaming checkpoints, streamed tables and lineage cuts.

    Uses the cluster's shared ``spark.checkpoint.dir``. Only when the session
    has none (local runs and tests) a fresh local folder is created and
    registered as the session's checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    current = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    local = tempfile.mkdtemp(prefix="millstream-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of a job."""
    base = work_dir(spark)
    if base.startswith("/") or base.startswith("file:"):
        path = tempfile.mkdtemp(prefix=f"{name}-", dir=base.replace("file:", ""))
        return path
    import uuid
    return f"{base}/{name}-{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under the data folder ``base``."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"
