"""Where jobs keep the tables, reports and checkpoints they write.

Jobs write under the folder the session names in ``spark.checkpoint.dir`` (on a
cluster, a shared file system every executor can reach).  A local session with
no such setting gets a fresh temporary folder; a cluster session without one is
an error, because a machine-local folder would lose data when an executor goes.
Each run takes its own uniquely named subfolder, so runs never overwrite each
other's outputs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="hackney-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
