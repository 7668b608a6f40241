"""Manage the shared folder that stores intermediate results so they survive executor loss.

This module never deletes files. Each run creates new folders, and retention is left to the
cluster's storage policy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablelab.sources.files import qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A temporary folder stands in only when the setting is absent and Spark runs on one machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablelab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
