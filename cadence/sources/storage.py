"""Where jobs keep their tables.

Published tables, history logs, stored failures and stream checkpoints live in
a shared folder that every executor can reach. It is taken from the session:
``cadence.warehouse.dir`` if set, else a ``cadence`` folder inside Spark's
``spark.checkpoint.dir``. Only a local-mode session with neither setting gets
a fresh folder of its own; on a cluster the settings are required.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = spark.conf.get("cadence.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if checkpoint:
        return checkpoint.rstrip("/") + "/cadence"
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="cadence-")
        spark.sparkContext.setCheckpointDir(local + "/checkpoints")
        spark.conf.set("cadence.warehouse.dir", local)
        return local
    raise RuntimeError(
        "Set spark.checkpoint.dir or cadence.warehouse.dir to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or shared_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def table_path(spark: SparkSession, area: str, name: str, run_id: str | None = None) -> str:
    """Folder of one table: ``<root>/<area>[/<run_id>]/<name>``."""
    parts = [shared_root(spark), area] + ([run_id] if run_id else []) + [name]
    return "/".join(parts)
