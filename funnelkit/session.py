"""Session helpers: a recommended builder and the shared work folder.

Jobs that write tables (clean outputs, streaming sinks and checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.  A job keeps one folder for
each data folder: a rerun replaces its output, and a stream goes on where it was.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "funnelkit", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and skew handling on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's configuration."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to run jobs that write tables")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/funnelkit/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of ``job`` for the tables in ``data_dir``."""
    return f"{shared_folder(spark)}/funnelkit/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
