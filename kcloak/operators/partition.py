"""Local recoding of numbers: rows are cut into parts, each published as the ranges of its values.

All rows start as one part.  A part is split at the median of one column, as long as
both sides keep enough rows; of the columns that allow this, the one with the widest
range relative to the whole table is taken.  Every round decides for all open parts in
one job and ends with a table of its own, so a lost executor costs a round at most.

Equal rows are counted first and stay one row throughout.  Medians are found over the
distinct values of a part and column, after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.operators.measure import complete, compress
from kcloak.operators.search import InfeasibleError


def _splits(rows: DataFrame, columns: Sequence[str], k: int, widths: Sequence[int]) -> DataFrame:
    """part, number (of the column to split) and median, for every part that can be split."""
    values = F.inline(F.array(*[F.struct(F.lit(n).alias("number"), F.col(c).cast("long").alias("value")) for n, c in enumerate(columns)]))
    counts = rows.select("part", "w", values).groupBy("part", "number", "value").agg(F.sum("w").alias("w"))
    column = Window.partitionBy("part", "number")
    running = counts.withColumn("upto", F.sum("w").over(column.orderBy("value"))).withColumn("all", F.sum("w").over(column))
    middle = F.min(F.when(2 * F.col("upto") >= F.col("all"), F.struct("value", "upto")))
    parts = running.groupBy("part", "number").agg(
        middle.alias("middle"), F.max("all").alias("all"), (F.max("value") - F.min("value")).alias("width"))
    fits = (F.col("middle.upto") >= k) & (F.col("all") - F.col("middle.upto") >= k)
    share = F.col("width") / F.get(F.lit([float(max(w, 1)) for w in widths]), F.col("number"))
    best = F.max(F.struct(share.alias("share"), (-F.col("number")).alias("first"), F.col("middle.value").alias("median")))
    return parts.filter(fits).groupBy("part").agg(best.alias("best")).select("part", (-F.col("best.first")).alias("number"), "best.median")


def partitioned(df: DataFrame, columns: Sequence[str], sensitive: str, k: int, weight: str | None = None) -> DataFrame:
    """``columns``, ``sensitive``, ``w`` (equal rows) and ``part`` of all complete rows, in parts of at least ``k`` that cannot be split.

    Columns must hold whole numbers.  ``weight`` names a column of row counts when equal rows are collapsed already.  Ties between columns go to the one named first.
    """
    keys = [*columns, sensitive]
    rows = materialize(compress(df.filter(complete(keys)), keys, weight=weight, out="w").withColumn("part", F.lit("")))
    whole = rows.agg(F.coalesce(F.sum("w"), F.lit(0)).alias("rows"), *[(F.max(c) - F.min(c)).alias(c) for c in columns]).first()
    if whole["rows"] < k:
        raise InfeasibleError(f"complete rows ({whole['rows']}) are fewer than k = {k}")
    widths, done = [whole[c] for c in columns], []
    while True:
        value = F.get(F.array(*[F.col(c).cast("long") for c in columns]), F.col("number"))
        side = F.when(value <= F.col("median"), "0").otherwise("1")
        decided = materialize(rows.join(_splits(rows, columns, k, widths), "part", "left").withColumn("side", F.when(F.col("number").isNotNull(), side)))
        done.append(decided.filter("side is null").select(*keys, "w", "part"))
        rows = decided.filter("side is not null").select(*keys, "w", F.concat("part", "side").alias("part"))
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)


def as_ranges(parts: DataFrame, columns: Sequence[str], sensitive: str) -> DataFrame:
    """Each part and sensitive value: smallest (``_from``) and greatest (``_to``) value of every column in the part, and ``row_count``."""
    ends = [end for c in columns for end in (F.min(c).alias(f"{c}_from"), F.max(c).alias(f"{c}_to"))]
    found = parts.groupBy("part", sensitive).agg(F.sum("w").cast("long").alias("row_count"), *ends)
    # A part has one row per sensitive value by now.
    part = Window.partitionBy("part")
    whole = [end for c in columns for end in (F.min(f"{c}_from").over(part).alias(f"{c}_from"), F.max(f"{c}_to").over(part).alias(f"{c}_to"))]
    return found.select(*whole, sensitive, "row_count")
