"""Where jobs put the files they write when the caller names no location.

Jobs that write (exports, staging, table versions, backups, streaming
checkpoints) default to a fresh folder under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="propsales-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared root for one run."""
    return f"{shared_root(spark)}/propsales/{label}-{uuid.uuid4().hex[:12]}"
