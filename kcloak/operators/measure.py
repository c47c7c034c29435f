"""Equivalence classes and k.

k counts rows (or summed weights), not people: it is the size of the smallest
group of complete rows sharing every generalized quasi-identifier.  A row is
complete when all its labels and its sensitive value are non-null; other rows
count in no class.  All measures are hash aggregates with map-side partial
aggregation, so a hot class costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(cols: Sequence[str]) -> Column:
    """True where every listed column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def compress(df: DataFrame, cols: Sequence[str], weight: str | None = None, out: str = "row_count") -> DataFrame:
    """Collapse identical combinations of ``cols`` into one weighted row.

    Nulls group together.  With ``weight`` the weights are summed, otherwise
    rows are counted.
    """
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*cols).agg(w.cast("long").alias(out))


def with_row_ids(df: DataFrame, partitions: int | None = None, id_col: str = "row_id") -> DataFrame:
    """Give every row a unique (not consecutive) id and hash-partition on it.

    Ids come from ``monotonically_increasing_id`` (partition index in the high
    bits), so no task sees more than its own rows; repartitioning on the id
    spreads weighted tuples evenly whatever their original layout.
    """
    out = df.withColumn(id_col, F.monotonically_increasing_id())
    return out.repartition(partitions, id_col) if partitions else out.repartition(id_col)


def equivalence_classes(
    df: DataFrame, qids: Sequence[str], sensitive: str | None = None, weight: str | None = None,
    out: str = "class_size",
) -> DataFrame:
    """Class sizes over complete rows: one row per combination of ``qids``."""
    need = list(qids) + ([sensitive] if sensitive else [])
    return compress(df.filter(complete(need)), qids, weight, out)


def k_summary(classes: DataFrame, size: str = "class_size") -> DataFrame:
    """One row: k (smallest class, null if none), classes, complete_rows."""
    return classes.agg(
        F.min(size).cast("long").alias("k"),
        F.count(F.lit(1)).cast("long").alias("classes"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("complete_rows"),
    )


def k_anonymity(df: DataFrame, qids: Sequence[str], sensitive: str | None = None, weight: str | None = None):
    """k of ``df`` over ``qids`` as a Python int (None when no complete row)."""
    return k_summary(equivalence_classes(df, qids, sensitive, weight)).first()["k"]


def class_size_histogram(release: DataFrame, qids: Sequence[str], weight: str = "row_count") -> DataFrame:
    """class_size, classes, rows: how released classes are distributed by size."""
    sizes = release.groupBy(*qids).agg(F.sum(weight).cast("long").alias("class_size"))
    return sizes.groupBy("class_size").agg(F.count(F.lit(1)).cast("long").alias("classes")).select(
        "class_size", "classes", (F.col("class_size") * F.col("classes")).cast("long").alias("rows")
    )
