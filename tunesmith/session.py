"""Session settings and shared storage locations.

Every job here runs on whatever SparkSession the caller supplies. This module
only reads from that session: where the cluster keeps reliable checkpoints,
and which settings the jobs rely on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. A deployment sets them in its own
# spark-defaults; ``recommended_settings`` lets a launcher apply them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def recommended_settings() -> dict[str, str]:
    """Settings a launcher should put on the session before running jobs."""
    return dict(RECOMMENDED_SETTINGS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for reliable checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that must cut lineage or keep intermediate tables write below it, so
    the data survives the loss of any executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # Local mode runs on one machine, so a folder of its own is shared by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunesmith-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tunesmith/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used before iterative jobs grow long plans and before a result is both
    read and rewritten. Unlike a local checkpoint it survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
