"""Where jobs write: under the shared folder the cluster names as its checkpoint folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

APP_FOLDER = "kpiloom"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (spark.checkpoint.dir), as set for the cluster.

    Falls back to the folder given to SparkContext.setCheckpointDir. Raises if neither is
    set, because outputs must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def job_root(spark: SparkSession, job: str, base_dir: str) -> str:
    """A stable folder for one job over one export folder, so reruns replace or resume it."""
    source = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{APP_FOLDER}/{job}/{tag}"
