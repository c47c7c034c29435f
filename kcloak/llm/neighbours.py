"""Each row beside the next one in ascending order of a key, without one task seeing all rows."""

from __future__ import annotations

import json

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside_next(df: DataFrame, id_col: str, parts: int) -> DataFrame:
    """``df`` dealt into ranges of ``id_col`` over ``parts`` partitions, each range followed by a copy of the row after it.

    Adds ``range_no`` and ``is_guest``.  Within a task, rows are sorted by range, with the guest rows (those
    copies) last; the first guest is the row that follows the range.  The last range is followed by the
    first row of all.  Nulls come first; the order of equal keys is that of their other columns.
    """
    ranges = 8 * parts  # several to a partition, so that partitions are alike in size
    key = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    keyed = df.withColumn("range_key", key)
    # The key column alone is scanned for the range limits: a few per partition, whatever the row count.
    cuts = sorted({c for c in keyed.select("range_key").filter("range_key > double('-infinity')")
                  .approxQuantile("range_key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)})
    limits = [float("-inf"), *cuts, float("inf")] if cuts else [float("-inf"), 0.0, float("inf")]
    ranged = Bucketizer(splits=limits, inputCol="range_key", outputCol="range_no").transform(keyed)
    firsts = ranged.groupBy("range_no").agg(F.min("range_key").alias("first")).orderBy("range_no").collect()
    before = {int(row["range_no"]): int(firsts[i - 1]["range_no"]) for i, row in enumerate(firsts)}
    host = F.get(F.from_json(F.lit(json.dumps([before.get(n) for n in range(len(limits))])), "array<int>"), F.col("range_no").cast("int"))
    own = F.struct(F.col("range_no").cast("int").alias("range_no"), F.lit(False).alias("is_guest"))
    guest = F.struct(host.alias("range_no"), F.lit(True).alias("is_guest"))
    starts = F.col("range_key").isin([row["first"] for row in firsts]) if firsts else F.lit(False)
    placed = ranged.withColumn("place", F.explode(F.when(starts, F.array(own, guest)).otherwise(F.array(own))))
    return placed.select(*[placed[c] for c in df.columns], "place.range_no", "place.is_guest") \
        .repartition(parts, "range_no").sortWithinPartitions("range_no", "is_guest", id_col, *[c for c in df.columns if c != id_col])
