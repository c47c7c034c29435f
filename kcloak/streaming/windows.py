"""k over sliding windows of interviews, kept up to date while records arrive, some of them late.

Spark's state store holds one count per window and label combination.  A record counts
in a window if it was received within a grace period after the window's last day, which
depends on the record alone; so neither batches nor restarts change a result.  Once a
window's grace period is over for all records that can still come, its counts leave the
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.functions.joins import StoredTable
from kcloak.operators.measure import complete
from kcloak.operators.recode import level_labels, recode
from kcloak.plans.anonymization import GENERALIZATION_LEVEL
from kcloak.plans.census import CENSUS_QIDS, SENSITIVE, standard_edges
from kcloak.plans.workspace import input_key, job_folder
from kcloak.streaming.jobs import table_stream

WEEKS = 4
GRACE_DAYS = 60
# How far records may arrive out of order by the time they were received.
DISORDER_DAYS = 60


def windowed(records: DataFrame, labels: StoredTable, qids=CENSUS_QIDS, sensitive: str = SENSITIVE) -> DataFrame:
    """window_start, closes, complete and labels of every record, once for each window that it counts in."""
    rows = recode(records.select("interview_date", "received_at", *qids, sensitive), labels, qids)
    monday = F.trunc("interview_date", "week")
    start = F.explode(F.array(*[F.date_sub(monday, 7 * n) for n in range(WEEKS)]))
    placed = rows.withColumn("window_start", start).withColumn("received", F.to_date("received_at"))
    last_count = F.date_add("window_start", 7 * WEEKS - 1 + GRACE_DAYS)
    whole = complete([*qids, sensitive])
    # A record whose interview lies after its receipt must not make others late.
    closes = F.least(last_count, F.date_add("received", 7 * WEEKS + GRACE_DAYS))
    return placed.filter(F.col("received") <= last_count).select(
        "window_start", closes.cast("timestamp").alias("closes"), whole.alias("complete"), *[F.when(whole, F.col(q)).alias(q) for q in qids])


def window_k(spark: SparkSession, records: DataFrame, labels: StoredTable, out: str, qids=CENSUS_QIDS, sensitive: str = SENSITIVE) -> DataFrame:
    """Process what is available of the stream ``records``; window_start, window_end, rows, complete_rows and k so far.

    State and progress stay in ``out``, where the next call goes on.
    """
    keys = ["window_start", "closes", "complete", *qids]
    # A window closes at most this long after its records are received.
    delay = f"{7 * WEEKS + GRACE_DAYS + DISORDER_DAYS} days"
    counts = windowed(records, labels, qids, sensitive).withWatermark("closes", delay).groupBy(*keys).agg(F.count("*").alias("n"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/counts/batch={batch}")

    counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out}/_checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    # Counts only grow, so the greatest is the latest.
    latest = spark.read.parquet(f"{out}/counts").groupBy(*keys).agg(F.max("n").alias("n"))
    sizes = latest.groupBy("window_start", "complete", *qids).agg(F.sum("n").alias("n"))
    found = sizes.groupBy("window_start").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("complete"), F.col("n"))), F.lit(0)).alias("complete_rows"),
        F.min(F.when(F.col("complete"), F.col("n"))).alias("k"))
    return found.select("window_start", F.date_add("window_start", 7 * WEEKS - 1).alias("window_end"), "rows", "complete_rows", "k")


def stream_window_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k of the census at hierarchy level one over four-week windows that start every Monday."""
    labels = StoredTable(level_labels(standard_edges(spark, data_dir), GENERALIZATION_LEVEL))
    return window_k(spark, table_stream(spark, data_dir, "census_records"), labels, job_folder(spark, "stream_window_k", input_key(data_dir)))
