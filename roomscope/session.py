"""Session-level helpers: where a job may write.

Jobs never write to a machine-local temporary folder.  They write below the
shared folder that the cluster names in ``spark.checkpoint.dir`` (or that was
set with ``SparkContext.setCheckpointDir``), in a fresh sub-folder per run, or
below a folder that the caller passes explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job outputs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/roomscope/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, eagerly.

    When only the session setting names the folder, the context is pointed at
    it first; a session with neither raises.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
