"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC instants, adaptive execution with skew
#: splitting, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "citylens", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and outputs below it,
    so every executor sees them. The session must name it; see
    :func:`ensure_checkpoint_dir` for local use.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # a single-machine session: its own disk is the shared folder
        import tempfile
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="citylens-"))
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a folder every executor can read")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``spark.checkpoint.dir`` when the session names one, else ``default``.

    Only for single-machine runs (tests, local tools): on a cluster the
    setting comes from the cluster configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        os.makedirs(default, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", default)
        path = default
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Written as a reliable checkpoint in the shared folder named by
    ``spark.checkpoint.dir``, so later stages (and retries after a lost
    executor) read the stored result instead of recomputing a long plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)
