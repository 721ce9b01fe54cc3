"""Shared-storage locations for job outputs, checkpoints and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  When it is unset and
    Spark runs in local mode (tests, a laptop), a fresh local folder is created
    and registered on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}/{uuid.uuid4().hex}"
