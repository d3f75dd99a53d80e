"""Where jobs write their tables.

Jobs that persist results (the ingest, the stored award table, streaming
sinks and checkpoints) write below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder, so tests and notebooks run unconfigured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; set to a new private folder
    only for a local session that lacks it."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="grantlake-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` below the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
