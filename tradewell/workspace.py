"""Where jobs put what they write when the caller names no location.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees the same files and a lost executor loses nothing.
Each call gets a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/tradewell/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tradewell/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()
