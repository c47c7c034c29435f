"""Cutting lineage by writing a table to the checkpoint folder.

A table written under the session's checkpoint folder (shared storage on a
cluster) survives executor loss, and plans built on it start from a plain
scan instead of repeating the work that produced it.  One job writes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def scratch_path(df: DataFrame) -> str:
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/kcloak/tables/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return it read back."""
    path = scratch_path(df)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
