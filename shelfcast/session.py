"""Session helpers: a local session for development and the shared job folder.

Jobs that write tables, exports or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster), one fresh
sub-folder per run, so reruns never collide and nothing is ever deleted."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfcast"
                  ) -> SparkSession:
    """A local session with the settings the jobs are written for: UTC session time, AQE,
    Arrow transfers for the grouped model fits, and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the root named by ``spark.checkpoint.dir`` (also
    registered as the RDD checkpoint folder). When the session names none (a local run or
    a test), the context's checkpoint folder is used, or a private one is created. On a cluster
    a private folder would be another one on each machine, so that is an error."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-checkpoints-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside :func:`shared_dir`."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
