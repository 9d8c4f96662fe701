"""Session helpers: a tuned local session for tests and scripts, and the shared work folder.

Jobs that materialise intermediate results (fixed marks, staged deltas, copies of a target)
write them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "panelflow",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the panel jobs are tuned for.

    ``master=None`` leaves the master to spark-submit or the cluster defaults, and so does
    ``shuffle_partitions=None`` for the number of shuffle partitions.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses the folder already set on the context or in ``spark.checkpoint.dir``. A local
    session with neither gets a fresh private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="panelflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one job's own output."""
    return f"{checkpoint_root(spark).rstrip('/')}/panelflow/{uuid.uuid4().hex}/{name}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    The result no longer depends on its inputs: later writes to a source table do not
    change it, and a lost executor re-reads files instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
