"""Lookup tables that many later plans join.

Tables made from hierarchies (edges, label maps, counts per node) are needed
again and again.  :class:`StoredTable` works such a table out once and writes
it to the checkpoint folder.  Later plans scan the files, whose size Spark
knows, so it broadcasts the table or shuffles both sides as that size demands,
and a lost executor never brings the original work back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kcloak.functions.lineage import materialize


class StoredTable:
    def __init__(self, df: DataFrame):
        self.df = materialize(df)
