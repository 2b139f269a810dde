"""Spark session defaults for catalog jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the catalog's defaults (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one gets a
    fresh folder of its own, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; catalog jobs need a shared folder "
            "for intermediate tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    token = os.urandom(6).hex()
    return f"{root.rstrip('/')}/{label}-{token}"
