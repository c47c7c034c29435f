"""Where jobs keep their outputs and progress.

Outputs and progress live under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
survives executor loss.  The folder is read from the session, never assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """``<checkpoint root>/kcloak/<job>[/<run>]``: a stable folder per job (and run)."""
    base = f"{checkpoint_root(spark)}/kcloak/{job}"
    return f"{base}/{run}" if run else base


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return job_folder(spark, job, uuid.uuid4().hex)


def input_key(data_dir: str) -> str:
    """A short stable name for an input folder, so progress of one input is never reused for another."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def current_report(spark: SparkSession, folder: str) -> DataFrame | None:
    """The report of the newest version published in ``folder``, with the ``location`` of its release; None before the first."""
    try:
        reports = spark.read.option("basePath", f"{folder}/reports").parquet(f"{folder}/reports")
    except AnalysisException:
        return None
    newest = reports.agg(F.max("version")).first()[0]
    return reports.filter(F.col("version") == newest)


def publish(spark: SparkSession, folder: str, release: DataFrame, report) -> DataFrame:
    """Write ``release`` as the next version in ``folder`` and return it read back.

    ``report`` makes the report from the written release.  It is written last and names the release's
    location, so a version counts only once it is whole: a run that stops half-way leaves the version
    before it in place, and a rerun replaces that version, never adding to it.  Nothing is deleted.
    """
    location = f"{folder}/releases/{uuid.uuid4().hex}"
    release.write.parquet(location)
    written = spark.read.parquet(location)
    before = current_report(spark, folder)
    version = 0 if before is None else before.first()["version"] + 1
    report(written).withColumn("location", F.lit(location)).coalesce(1).write.parquet(f"{folder}/reports/version={version}")
    return written
