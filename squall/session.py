"""Session settings the jobs rely on: UTC time and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read and write offset-free timestamps as UTC, as the producers write them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (`spark.checkpoint.dir` or
    `SparkContext.setCheckpointDir`).  Only a local-mode session without one
    gets a fresh temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="squall-work-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of job `name`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
