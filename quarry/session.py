"""Session helpers: the shared working folder and lineage cuts.

Jobs that write intermediate or final tables put them under the shared folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every executor
(HDFS, S3, a shared mount); machine-local temporary folders are never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``).

    Raises ``RuntimeError`` when the session has none: callers must configure it, because
    a job that silently fell back to a local folder would lose data when an executor dies.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used by iterative operators so that their plans stay short and a lost executor only
    costs recomputation from the last checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/quarry/checkpoints")
    return df.checkpoint(eager=True)
