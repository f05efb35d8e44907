"""Session helpers: sensible defaults and the shared work folder.

Jobs that write layers, snapshots or stream progress put them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage (HDFS, S3, ...).  Only a local session
without the setting gets a fresh scratch folder, so tests and laptops work
out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "headway", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session is local, a new scratch folder is created and registered;
    a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="headway-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a fresh folder under the shared work root and read it back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
