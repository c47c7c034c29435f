"""Hierarchies of intervals for numeric quasi-identifiers, built from the data.

The top node covers all values.  A node with several distinct values is split at
its median: the smallest value that at least half of its rows do not exceed, or
the next smaller one where that is the node's greatest value.  Splitting goes on
down to single values.

Rows are counted per distinct value first, by one aggregation.  The tree has about
two nodes for each distinct value, and like every hierarchy it is small enough for
the driver; a column with more distinct values than that should be rounded first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP = "Any"
MOST_VALUES = 100_000


def interval_tree(attribute: str, counts: Sequence[tuple[int, int]]) -> list[tuple]:
    """Edge rows (attribute, node, parent, ordinal, depth, path, n_children) from ascending (value, rows) pairs."""
    values, before = [v for v, _ in counts], [0, *accumulate(n for _, n in counts)]

    def label(a: int, b: int) -> str:
        return f"{values[a]}-{values[b - 1]}"

    def halves(a: int, b: int) -> list[tuple[int, int]]:
        if b - a < 2:
            return []
        # The first value up to which half of the rows lie.
        middle = bisect_left(before, before[a] + (before[b] - before[a] + 1) // 2, a + 1, b)
        middle = min(middle, b - 1)
        return [(a, middle), (middle, b)]

    whole = (0, len(values))
    children = halves(*whole) or ([whole] if values else [])
    rows, open_nodes = [(attribute, TOP, None, 0, 0, [TOP], len(children))], [(TOP, [TOP], children)]
    while open_nodes:
        parent, path, parts = open_nodes.pop()
        for ordinal, (a, b) in enumerate(parts):
            node, below = label(a, b), halves(a, b)
            rows.append((attribute, node, parent, ordinal, len(path), [*path, node], len(below)))
            open_nodes.append((node, [*path, node], below))
    return rows


def interval_edges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The hierarchies of integer ``columns``, as an edge table; see :func:`as_leaves` for the values."""
    spark, rows = df.sparkSession, []
    for column in columns:
        counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("value")).agg(F.count("*").alias("n"))
        counts = counted.orderBy("value").limit(MOST_VALUES + 1).collect()
        if len(counts) > MOST_VALUES:
            raise ValueError(f"{column} has more than {MOST_VALUES} distinct values; round it first")
        rows += interval_tree(column, [(r["value"], r["n"]) for r in counts])
    return spark.createDataFrame(rows, "attribute string, node string, parent string, ordinal int, depth int, path array<string>, n_children int")


def as_leaves(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with each number as the label of the interval that holds only it; nulls stay."""
    number = {c: F.col(c).cast("long").cast("string") for c in columns}
    return df.withColumns({c: F.concat(n, F.lit("-"), n) for c, n in number.items()})
