"""Bringing a published release up to date without a new search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kcloak.functions.joins import StoredTable
from kcloak.functions.lineage import materialize
from kcloak.operators.measure import complete, compress
from kcloak.operators.recode import recode
from kcloak.plans.anonymization import census_space
from kcloak.plans.census import CENSUS_QIDS, RELEASE_K, SENSITIVE, census
from kcloak.plans.workspace import current_report, input_key, job_folder, publish

# Rows received before this moment make up the first release.
FIRST_RELEASE_BEFORE = "2026-07-01 00:00:00"
KEYS = [*CENSUS_QIDS, SENSITIVE]


def first_release_labels(spark: SparkSession, data_dir: str, out_dir: str, k: int = RELEASE_K) -> DataFrame:
    """attribute, node, label of the first release's cut: searched for once, then read from ``out_dir/labels``."""
    path = f"{out_dir}/labels"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        rows = census(spark, data_dir)
        before = F.lit(FIRST_RELEASE_BEFORE).cast(rows.schema["received_at"].dataType)
        space = census_space(spark, data_dir, rows.filter(F.col("received_at") < before))
        try:
            space.cut_label_table(space.search(k).accepted_steps).df.write.mode("overwrite").parquet(path)
        finally:
            space.close()
        return spark.read.parquet(path)


def tallied(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Label combinations and incomes with ``row_count``, incomplete ones included."""
    return compress(recode(compress(rows, KEYS, out="w"), StoredTable(labels), CENSUS_QIDS), KEYS, weight="w")


def with_status(counts: DataFrame, k: int = RELEASE_K) -> DataFrame:
    """Label combinations and incomes with ``row_count`` and ``status``.

    ``published``: at least ``k`` complete rows share the labels.  ``held_back``: fewer do so far.
    ``suppressed``: a label or the income is missing.
    """
    whole = complete(KEYS)
    # A combination has one row per income here, so no window is long.
    size = F.sum(F.when(whole, F.col("row_count"))).over(Window.partitionBy(*CENSUS_QIDS))
    return counts.withColumn("size", size).select(
        *KEYS, "row_count", F.when(~whole, "suppressed").when(F.col("size") >= k, "published").otherwise("held_back").alias("status"))


def counted_by_status(rows: DataFrame, labels: DataFrame, k: int = RELEASE_K) -> DataFrame:
    """``rows`` counted anew, with the status of every combination."""
    return with_status(tallied(rows, labels), k)


def tallied_to_date(rows: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """``tallied`` over all of ``rows``, a table read from files, without reading again the files that earlier calls have counted.

    ``folder`` keeps the counts with the files that they cover.  If one of these has changed or gone, all are
    counted anew.  The driver learns the names of new files only.
    """
    spark = rows.sparkSession
    stamp = ["file_path", "file_modification_time", "file_size"]
    files = materialize(rows.select(*[f"_metadata.{c}" for c in stamp]).distinct())
    before = current_report(spark, folder)
    if before is None or before.isEmpty() or not before.join(files, stamp, "left_anti").isEmpty():
        counts = tallied(rows, labels)
        return counts if files.isEmpty() else publish(spark, folder, counts, lambda _: files)
    counted = spark.read.parquet(before.first()["location"])
    new = [r["file_path"] for r in files.join(before, stamp, "left_anti").collect()]
    if not new:
        return counted
    # Spark leaves out the files that this filter excludes.
    more = tallied(rows.filter(F.col("_metadata.file_path").isin(new)), labels)
    return publish(spark, folder, compress(counted.unionByName(more), KEYS, weight="row_count"), lambda _: files)


def release_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release of all census rows under the first release's labels.

    Only files that have come since the last update are read; their counts are added to those kept from before,
    held-back combinations included.  Writes ``counts``, every combination with its status, and ``report``, the rows by
    status.  A rerun replaces both and gives the same release.
    """
    out = job_folder(spark, "release_update", input_key(data_dir))
    labels = first_release_labels(spark, data_dir, out)
    tallies = tallied_to_date(census(spark, data_dir), labels, f"{out}/tallies")
    with_status(tallies).write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    counts.groupBy("status").agg(F.sum("row_count").alias("rows")).write.mode("overwrite").parquet(f"{out}/report")
    return counts.filter("status = 'published'").drop("status")
