"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "rillflow",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  event_log_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, Arrow for
    pandas exchange, and no web UI. On a cluster, use the cluster's own session
    with the same settings instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if event_log_dir:
        builder = (builder.config("spark.eventLog.enabled", "true")
                   .config("spark.eventLog.dir", event_log_dir))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their output tables, stream checkpoints and lineage cuts there,
    so every executor and a restarted Spark driver see the same files. On a local
    master with no folder set, a fresh temporary folder is chosen once; on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not spark.sparkContext.getCheckpointDir():
        # the setting was given after the context started: apply it to DataFrame checkpoints too
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="rillflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same input always uses the same folder, so a rerun
    overwrites its tables and a restarted stream resumes from its checkpoint.
    The library version is part of the name, so a release with a different
    state layout never resumes from an older one's checkpoint.
    """
    from rillflow import __version__

    digest = hashlib.sha1("\0".join([__version__, *inputs]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/rillflow/{job}/{digest}"
