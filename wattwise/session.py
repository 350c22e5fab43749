"""Session settings the jobs rely on, and the shared folder they write tables into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: times are UTC, adaptive execution re-plans joins and
# aggregates from runtime sizes, splits skewed join partitions and coalesces small ones.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet tables take about ten times their file size in memory; without this, tables that
    # grow with the households are broadcast through the driver.
    "spark.sql.sources.fileCompressionFactor": "10.0",
    # Tasks stay small however large the tables: each reads at most so much of them, and rows are
    # shuffled into many partitions, of which the small ones are then joined up to this size.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Tables with many partition folders are listed by this many tasks, not one a folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session (idempotent)."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as the session names it in spark.checkpoint.dir.

    Only a local session without that setting gets a fresh folder of its own, which is
    then also registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="wattwise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/wattwise/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as spark-submit --py-files does).

    Needed by steps that run Python in tasks. Done once per session; a package already
    installed on the cluster's workers makes it unnecessary but harmless.
    """
    key = "spark.wattwise.shipped"
    if spark.conf.get(key, None) == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="wattwise-pyfiles-")
    archive = shutil.make_archive(os.path.join(stage, "wattwise"), "zip", os.path.dirname(pkg_dir), "wattwise")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(key, "true")
