"""Where jobs keep their outputs, logs and streaming checkpoints.

Jobs write every result as a new folder under a shared root. The root is the
cluster's checkpoint folder (``spark.checkpoint.dir`` or the SparkContext's
checkpoint directory), which every executor can reach. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder jobs write under, setting one up only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "itemflow writes its snapshots, logs and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="itemflow-")
    sc.setCheckpointDir(os.path.join(root, "rdd"))
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Return a folder path that no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/itemflow/{job}/{uuid.uuid4().hex}"
