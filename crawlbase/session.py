"""Where jobs put intermediate and output tables.

Lineage is cut with reliable checkpoints or written tables in the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor does not lose the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When neither is set and Spark runs in local mode (a single machine, as in
    tests), a fresh temporary folder is used. On a cluster an unset folder is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="crawlbase-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A folder that no earlier run used, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/crawlbase/{kind}/{uuid.uuid4().hex}"
