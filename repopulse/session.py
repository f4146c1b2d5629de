"""Session helpers: the shared work folder and a ready-made local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write there, so every
    executor can read what another wrote and a lost executor loses nothing.
    When a session on one machine names no folder, a private one is created
    and registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="repopulse-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder for one run's output."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    With ``by``, rows lie in a folder for each value of that column, so a step that filters by it reads no others.

    This cuts the lineage: later steps read files that every executor sees, so
    a lost executor costs its own tasks and nothing before them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def local_session(master: str = "local[*]", app: str = "repopulse") -> SparkSession:
    """A session for running the jobs on one machine."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark
