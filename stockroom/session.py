"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``, which is shared by all
executors.  A session without that setting (a laptop or a test) gets a fresh
local folder, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="stockroom-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/stockroom/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and cut its lineage.

    The result survives the loss of executors, unlike a cached copy, and every
    later action reads the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
