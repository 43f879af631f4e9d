"""Where jobs keep the tables they write.

Stored tables and stream checkpoints must live on storage every executor and
a restarted driver can reach.  The cluster names that place in
``spark.checkpoint.dir``; jobs create a fresh sub-folder of it per run.  Only
a local-mode session without the setting gets a private temporary folder,
which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions that lack one).

    Also makes it the context's checkpoint directory, so ``DataFrame.checkpoint``
    writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a fresh folder and read back, for steps that read it several times."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
