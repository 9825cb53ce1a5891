"""Session helpers: where to checkpoint and where to put intermediate tables.

Lineage is cut with reliable checkpoints or written tables in the shared folder
named by ``spark.checkpoint.dir``, so a lost executor never forces a rerun of a
long chain and recomputation can never see different data. In local mode,
where every task runs in this process, a private folder under the system
temporary directory is used when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). Only a local-mode session without that setting gets a fresh
    private folder; on a cluster the setting is required.
    """
    root = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF} to a folder every executor can reach before running cohort jobs"
            )
        root = tempfile.mkdtemp(prefix="cohortwise-")
        spark.conf.set(_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    The data is persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the files.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
