"""Full-domain generalization: the most detailed hierarchy levels at which a table is still k-anonymous.

Each quasi-identifier is published at one level of its tree for the whole table: a value becomes its
ancestor at that depth, or stays its own node if that lies higher.  Going a level deeper in one column only
splits classes, so k never rises.  Combinations of levels are therefore tried from the top nodes down, by the sum of
their levels, and one is measured only if k is reached at every combination one level above it.

Rows are collapsed to weighted tuples of tree paths once.  A job then measures many combinations: tuples are collapsed to
the deepest levels among these, and only the classes found there are counted again for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize
from kcloak.operators.measure import complete, compress
from kcloak.operators.recode import lookup_table, recode

# Combinations measured by one job.
COMBINATIONS_PER_JOB = 128

Levels = tuple[int, ...]


def path_tuples(df: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str) -> DataFrame:
    """Complete rows as distinct tuples of tree paths (top node first), one per quasi-identifier, with their number ``w``."""
    raw = compress(df.select(*qids, F.col(sensitive).isNotNull().alias("__answered")).filter("__answered"), qids, out="w")
    paths = recode(raw, lookup_table(edges).select("attribute", "node", F.col("path").alias("label")), qids)
    return compress(paths.filter(complete(qids)), qids, weight="w", out="w")


def measure_levels(tuples: DataFrame, qids: Sequence[str], combinations: Sequence[Levels]) -> dict[Levels, tuple[int, int]]:
    """k and the number of classes at each combination of levels."""
    found = {}
    for at in range(0, len(combinations), COMBINATIONS_PER_JOB):
        batch = combinations[at : at + COMBINATIONS_PER_JOB]
        deepest = [max(levels) for levels in zip(*batch)]
        classes = compress(tuples.select(*[F.slice(q, 1, n + 1).alias(q) for q, n in zip(qids, deepest)], "w"), qids, weight="w", out="w")
        each = classes.select("*", F.posexplode(F.lit([list(levels) for levels in batch])).alias("__at", "__levels"))
        labels = [F.element_at(q, F.least(F.get("__levels", F.lit(i)) + 1, F.size(q))).alias(q) for i, q in enumerate(qids)]
        sizes = compress(each.select("__at", *labels, "w"), ["__at", *qids], weight="w", out="w")
        for row in sizes.groupBy("__at").agg(F.min("w").alias("k"), F.count("*").alias("classes")).collect():
            found[batch[row["__at"]]] = row["k"], row["classes"]
    return found


def _changed(levels: Levels, by: int) -> list[Levels]:
    return [(*levels[:i], n + by, *levels[i + 1 :]) for i, n in enumerate(levels)]


def most_detailed_levels(df: DataFrame, edges: DataFrame, qids: Sequence[str], sensitive: str, k: int) -> DataFrame:
    """A level per quasi-identifier, ``k`` and ``classes`` of every combination that reaches ``k`` while no more detailed one does.

    Levels go from 0 (the top node) to the depth of the tree.  Rows with an unknown or missing value count nowhere; with
    fewer than ``k`` others there are no combinations.
    """
    depths = {r["attribute"]: r["depth"] for r in edges.groupBy("attribute").agg(F.max("depth").alias("depth")).collect()}
    if missing := [q for q in qids if q not in depths]:
        raise ValueError(f"no hierarchy for {missing}")
    tuples = materialize(path_tuples(df, edges, qids, sensitive))
    reached: dict[Levels, tuple[int, int]] = {}
    layer = [(0,) * len(qids)]
    while layer:
        now = {levels: found for levels, found in measure_levels(tuples, qids, layer).items() if found[0] >= k}
        reached |= now
        deeper = {d for levels in now for d in _changed(levels, 1) if all(n <= depths[q] for n, q in zip(d, qids))}
        layer = sorted(d for d in deeper if all(up in now for up in _changed(d, -1) if min(up) >= 0))
    last = [(*levels, *found) for levels, found in sorted(reached.items()) if not any(d in reached for d in _changed(levels, 1))]
    return df.sparkSession.createDataFrame(last, ", ".join([*(f"`{q}` int" for q in qids), "k bigint", "classes bigint"]))
