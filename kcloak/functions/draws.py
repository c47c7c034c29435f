"""Seeded, partition-independent pseudo-random draws as column expressions.

``rand(seed)`` depends on how rows are split into partitions.  These draws
hash (seed, stream name, row id) instead, so the same seed and id always give
the same value on any cluster layout, and everything stays in generated JVM
code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hash(seed: int, stream: str, row_id: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), row_id)


def uniform_int(seed: int, stream: str, row_id: Column, lo: int, hi: int) -> Column:
    """Uniform integer in the inclusive range [lo, hi]."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.pmod(_hash(seed, stream, row_id), F.lit(span))).cast("int")


def uniform_choice(seed: int, stream: str, row_id: Column, values: Sequence[str] | Column) -> Column:
    """Uniform pick from a list of strings or from an array column."""
    arr = values if isinstance(values, Column) else F.array(*[F.lit(v) for v in values])
    idx = F.pmod(_hash(seed, stream, row_id), F.size(arr).cast("long")) + F.lit(1)
    return F.element_at(arr, idx.cast("int"))
